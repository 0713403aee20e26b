"""Get a recommendation for each significant pattern from the cache, falling back to a model on a miss."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from quietdesk.functions.numbers import safe_sum
from quietdesk.models.base import DEFAULT_POLICY, CallPolicy, Model
from quietdesk.operators.answers import (
    BAD_IMPACT,
    HIT,
    look_up_cache,
    is_convertible,
    parse_answers,
)
from quietdesk.operators.evidence import project_evidence_columns
from quietdesk.operators.fingerprints import compute_fingerprints
from quietdesk.operators.inference import CALL_METADATA_COLUMNS, request_json
from quietdesk.operators.members import (
    collect_ticket_numbers,
    paginate_dated_ticket_numbers,
    explode_member_pages,
)
from quietdesk.operators.patterns import (
    DEFAULT_TOP_N,
    detect_patterns,
    is_significant,
    get_top_patterns,
)
from quietdesk.operators.prompts import DEFAULT_TEMPLATE, PromptTemplate, build_prompts
from quietdesk.operators.reports import rank_recommendations, build_recommendation_table
from quietdesk.operators.skew import SkewAwareGroups
from quietdesk.periods import ReviewWindow
from quietdesk.plans.run_log import log_problems, log_summary
from quietdesk.runtime.scratch import materialize
from quietdesk.schemas import (
    ANSWER_FIELDS,
    IMPACT_COLUMN,
    LONG,
    PATTERN_KEY,
    PATTERN_KEY_SCHEMA,
    STRING,
    schema,
)
from quietdesk.sources.answer_cache import AnswerCache

log = logging.getLogger(__name__)

# Values of the ``source`` column: where a pattern's answer came from, or why it has none.
SOURCE_CACHE = "cache"
SOURCE_MODEL = "model"
SOURCE_FAILED = "failed"
SOURCE_SKIPPED = "skipped"

_FAILURE_DETAILS_SCHEMA = schema(
    cause=STRING, attempts=LONG, last_status=LONG, service_reason=STRING, error=STRING
)
FAILURE_SCHEMA = schema(
    PATTERN_KEY_SCHEMA, schema(ticket_count=LONG), _FAILURE_DETAILS_SCHEMA
)


@dataclass(frozen=True)
class RecommendationResult:
    """The result of a recommendation run. Reading its tables never calls the model or rescans the tickets.

    ``outcomes`` has one row per selected pattern, with its scores, ``cache_key``, ``source``, answer
    fields and failure details. ``pages`` holds the paginated ticket numbers of the significant patterns.
    """

    outcomes: DataFrame
    pages: SkewAwareGroups
    max_patterns: int | None

    def candidates(self) -> DataFrame:
        """Return the outcomes of the significant patterns."""
        return self.outcomes.filter(col("source") != SOURCE_SKIPPED)

    def answered(self) -> DataFrame:
        """Return both cached and new recommendations, with a ``from_cache`` flag."""
        answered = self.outcomes.filter(col("source").isin(SOURCE_CACHE, SOURCE_MODEL))
        return answered.withColumn("from_cache", col("source") == SOURCE_CACHE).drop(
            "source", *_FAILURE_DETAILS_SCHEMA.names
        )

    def ranked(self) -> DataFrame:
        """Return the recommendations with their ``rank``, most urgent first."""
        return rank_recommendations(self.answered(), self.max_patterns)

    def ranked_with_tickets(self) -> DataFrame:
        """Return ``ranked`` with each pattern's full list of ``ticket_numbers``, oldest first."""
        return self.ranked().join(collect_ticket_numbers(self.pages), list(PATTERN_KEY))

    def source_tickets(self) -> DataFrame:
        """Return one row per recommendation and source ticket, which scales to patterns of any size."""
        return explode_member_pages(self.pages, self.answered())

    def report(self) -> DataFrame:
        """Return the ranked recommendations formatted for display."""
        return build_recommendation_table(
            materialize(self.ranked(), "ranked"), self.source_tickets()
        )

    def failures(self) -> DataFrame:
        """Return the significant patterns that got no answer, with failure details. The next run retries them.

        ``cause`` is ``no_reply``, ``refused`` (with the ``service_reason``), ``exhausted``, ``bad_shape``,
        ``unrepaired`` or ``bad_impact``. ``attempts`` and ``last_status`` exclude repair requests.
        """
        return self.outcomes.filter(col("source") == SOURCE_FAILED).select(
            *FAILURE_SCHEMA.names
        )

    def summary(self) -> DataFrame:
        """Return a single row with pattern counts by outcome and the total impact, not adjusted for overlaps."""
        source = col("source")
        return self.outcomes.agg(
            count_if(source == SOURCE_SKIPPED).alias("skipped_count"),
            count_if(source != SOURCE_SKIPPED).alias("candidate_count"),
            count_if(source == SOURCE_CACHE).alias("cache_hits"),
            count_if(source == SOURCE_MODEL).alias("model_answers"),
            count_if(source == SOURCE_FAILED).alias("failed_count"),
            safe_sum(col(IMPACT_COLUMN)).alias("total_impact"),
        )


def recommend(
    tickets: DataFrame,
    window: ReviewWindow,
    model: Model,
    cache: AnswerCache | None = None,
    *,
    max_patterns: int | None = DEFAULT_TOP_N,
    force_refresh: bool = False,
    policy: CallPolicy = DEFAULT_POLICY,
    template: PromptTemplate = DEFAULT_TEMPLATE,
    ranked_patterns: DataFrame | None = None,
) -> RecommendationResult:
    """Get recommendations for the significant patterns among the window's top ``max_patterns`` (None for all).

    ``tickets`` is the full store, which provides history for the prompts. The model is called only for
    cache misses, or for every candidate with ``force_refresh``. New answers are cached after each batch,
    so an interrupted run keeps the answers already paid for. Only answers that parse successfully are
    cached, so an invalid one cannot affect later runs. A failed pattern does not stop the others.

    Pass ``ranked_patterns`` from an analysis of the same window to skip pattern detection.
    """
    window_tickets = window.select(tickets)
    # Five steps read the window. Materialize it unless the run is limited (reads little) or all-time (the full store).
    if max_patterns is None and not window.is_all_time:
        window_tickets = materialize(project_evidence_columns(window_tickets), "window")
    patterns = materialize(
        _select_patterns(window_tickets, max_patterns, ranked_patterns).drop("rank"),
        "patterns",
    )
    candidates = patterns.filter(is_significant())

    ticket_pages = paginate_dated_ticket_numbers(
        window_tickets, candidates
    ).materialized()
    fingerprinted = candidates.join(
        compute_fingerprints(ticket_pages, model.name), list(PATTERN_KEY)
    )
    cached_answers = None if cache is None or force_refresh else cache.answers()
    cache_results = materialize(
        look_up_cache(fingerprinted, cached_answers), "candidates"
    )
    misses = cache_results.filter(col("cache_state") != HIT).select(
        *fingerprinted.columns
    )

    def parse_and_cache(
        responses: DataFrame, batch_pages: DataFrame | None
    ) -> DataFrame:
        answers = materialize(
            _replies_to_outcomes(responses, misses.columns), "answers"
        )
        if cache is not None:
            cache.upsert(answers.filter(col("source") == SOURCE_MODEL), batch_pages)
        return answers

    hits = cache_results.filter(col("cache_state") == HIT).withColumn(
        "source", lit(SOURCE_CACHE)
    )
    skipped = patterns.filter(~is_significant()).withColumn(
        "source", lit(SOURCE_SKIPPED)
    )
    null_failure_columns = {
        field.name: lit(None).cast(field.dataType) for field in _FAILURE_DETAILS_SCHEMA
    }
    outcomes = hits.unionByName(skipped, allowMissingColumns=True).withColumns(
        null_failure_columns
    )
    if not misses.isEmpty():
        request_id = col("cache_key").alias("request_id")
        prompts = build_prompts(misses, tickets, window, template, window_tickets)
        requests = prompts.select(*misses.columns, "prompt", request_id)
        pages = None if cache is None else ticket_pages.union().drop("times")
        model_outcomes = request_json(
            requests, model, policy, template.system, parse_and_cache, companions=pages
        )
        outcomes = outcomes.unionByName(model_outcomes, allowMissingColumns=True)
        if cache is not None:
            cache.table.tidy()

    outcomes = outcomes.select(
        *patterns.columns,
        "cache_key",
        "source",
        *ANSWER_FIELDS,
        *_FAILURE_DETAILS_SCHEMA.names,
    )
    result = RecommendationResult(outcomes, ticket_pages, max_patterns)
    log_problems(
        log,
        result.failures().select(*PATTERN_KEY, "error"),
        "no recommendation for %s at %r, %r: %s",
    )
    log_summary(log, "recommendations", result.summary)
    return result


def _select_patterns(
    tickets: DataFrame, limit: int | None, ranked: DataFrame | None
) -> DataFrame:
    if ranked is None:
        return (
            detect_patterns(tickets)
            if limit is None
            else get_top_patterns(tickets, limit)
        )
    return ranked if limit is None else ranked.filter(col("rank") <= limit)


def _replies_to_outcomes(responses: DataFrame, pattern_columns: list[str]) -> DataFrame:
    impact_error = when(
        col("answer_state") == BAD_IMPACT, f"{IMPACT_COLUMN} is not an integer"
    )
    outcome = col("outcome")
    cause = when(outcome == "call_failed", col("call_outcome")).when(
        outcome == "unrepaired", outcome
    )
    return parse_answers(responses, col("json_text")).select(
        *pattern_columns,
        when(is_convertible(), SOURCE_MODEL).otherwise(SOURCE_FAILED).alias("source"),
        col("json_text").alias("result_json"),
        *ANSWER_FIELDS,
        when(~is_convertible(), cause.otherwise(BAD_IMPACT)).alias("cause"),
        *CALL_METADATA_COLUMNS,
        coalesce("error", impact_error).alias("error"),
    )
