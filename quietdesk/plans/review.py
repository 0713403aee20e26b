"""A help desk's persistent state and the end-to-end review pipeline, from exports to recommendations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from quietdesk.functions.times import utc_now
from quietdesk.models.base import DEFAULT_POLICY, CallPolicy, Model
from quietdesk.operators.cleaning import MAIL_AND_PHISHING, NoiseRule
from quietdesk.operators.patterns import DEFAULT_TOP_N
from quietdesk.operators.prompts import DEFAULT_TEMPLATE, PromptTemplate
from quietdesk.operators.reports import row_counts
from quietdesk.periods import ReviewWindow
from quietdesk.plans.analysis import Analysis, analyze
from quietdesk.plans.imports import ImportResult, import_exports
from quietdesk.plans.recommendation import (
    FAILURE_SCHEMA,
    RecommendationResult,
    recommend,
)
from quietdesk.runtime.scratch import checkpoint
from quietdesk.schemas import TIMESTAMP_NTZ, schema
from quietdesk.sources.answer_cache import AnswerCache
from quietdesk.sources.csv_exports import FAILED_FILE_SCHEMA, ExportFiles
from quietdesk.sources.tables import Table
from quietdesk.sources.ticket_store import TicketStore


@dataclass(frozen=True)
class ReviewResult:
    """The results of a review. ``imported`` is None without exports; ``recommendations`` is None without a model."""

    imported: ImportResult | None
    analysis: Analysis
    recommendations: RecommendationResult | None

    def tables(self) -> dict[str, DataFrame]:
        """Return the review's output tables, keyed by name, in display order."""
        tables = (
            {}
            if self.imported is None
            else {"import_report": self.imported.report.orderBy("file_id")}
        )
        tables["overview"] = self.analysis.overview()
        tables["top_accounts"] = self.analysis.top_accounts()
        tables["top_issue_types"] = self.analysis.top_issue_types()
        tables["patterns"] = self.analysis.pattern_table().orderBy("rank")
        if self.recommendations is not None:
            tables["recommendations"] = self.recommendations.report().orderBy("rank")
            tables["failures"] = self.recommendations.failures()
            tables["run_summary"] = self.recommendations.summary()
        return tables


class Desk:
    """A directory containing the ticket store, the answer cache, and logs of failed files and patterns.

    Each table is created on first write.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.store = TicketStore(spark, f"{path}/tickets")
        self.cache = AnswerCache(spark, f"{path}/recommendation_cache")
        self.quarantine = Table(
            spark,
            f"{path}/quarantine",
            schema(FAILED_FILE_SCHEMA, found_at=TIMESTAMP_NTZ),
        )
        self.failures = Table(
            spark, f"{path}/failures", schema(FAILURE_SCHEMA, found_at=TIMESTAMP_NTZ)
        )

    def import_exports(
        self,
        files: ExportFiles | Sequence[str],
        noise: NoiseRule = MAIL_AND_PHISHING,
        time_formats: Sequence[str] = (),
    ) -> ImportResult:
        """Import exports into the store and record failed files in ``quarantine``."""
        return import_exports(
            self.store,
            files,
            noise,
            time_formats=time_formats,
            quarantine=self.quarantine,
        )

    def log_failures(self, recommendations: RecommendationResult) -> DataFrame:
        """Append a run's failed patterns to ``failures`` and return the written rows."""
        written = self.failures.append(
            recommendations.failures().withColumn("found_at", utc_now())
        )
        self.failures.tidy()
        return written

    def compact(self) -> None:
        """Compact the store and the cache, sorting each by key. Both stay readable, even after an interruption."""
        self.store.table.compact()
        self.cache.table.compact()

    def status(self) -> DataFrame:
        """Return a single row with the counts of stored tickets and cached recommendations."""
        return row_counts(
            ticket_count=self.store.read(), cached_recommendations=self.cache.answers()
        )

    def review(
        self,
        window: ReviewWindow,
        *,
        exports: ExportFiles | Sequence[str] = (),
        noise: NoiseRule = MAIL_AND_PHISHING,
        time_formats: Sequence[str] = (),
        top: int | None = DEFAULT_TOP_N,
        model: Model | None = None,
        max_patterns: int | None = DEFAULT_TOP_N,
        force_refresh: bool = False,
        policy: CallPolicy = DEFAULT_POLICY,
        template: PromptTemplate = DEFAULT_TEMPLATE,
    ) -> ReviewResult:
        """Import any ``exports``, list the ``top`` patterns and, if a ``model`` is given, get recommendations.

        ``max_patterns`` limits how many of the listed patterns can be sent to the model, so a longer
        list need not cost more model calls. Either limit may be None.
        """
        imported = (
            self.import_exports(exports, noise, time_formats) if exports else None
        )
        tickets = self.store.read()
        analysis = analyze(tickets, window, top)
        if model is None:
            return ReviewResult(imported, analysis, None)
        analysis = replace(analysis, patterns=checkpoint(analysis.patterns))
        recommendations = recommend(
            tickets,
            window,
            model,
            self.cache,
            max_patterns=max_patterns,
            force_refresh=force_refresh,
            policy=policy,
            template=template,
            ranked_patterns=analysis.patterns,
        )
        self.log_failures(recommendations)
        return ReviewResult(imported, analysis, recommendations)
