"""Import ticket exports into the store, or merge them into a single table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from quietdesk.functions.times import utc_now
from quietdesk.operators.cleaning import (
    MAIL_AND_PHISHING,
    NoiseRule,
    clean,
    keep_last_versions,
    filter_storable,
)
from quietdesk.plans.run_log import log_problems, log_summary
from quietdesk.sources.csv_exports import ExportFiles, ParsedExports, read_exports
from quietdesk.sources.tables import Table
from quietdesk.sources.ticket_store import SOURCE_ORDER, TicketStore

log = logging.getLogger(__name__)

COUNT_COLUMNS = ("new_count", "skipped_count", "excluded_count", "rejected_count")


@dataclass(frozen=True)
class ImportResult:
    """The tickets ``added`` by an import, and a ``report`` with one row per export.

    The report counts each record once, in the first matching category: excluded (noise), rejected (no
    ticket number), skipped (duplicate or already stored) or new. File imports also report the ``outcome``,
    the ``error`` for failed files, and the ``undated_count`` among the new tickets.
    """

    added: DataFrame
    report: DataFrame

    def summary(self) -> DataFrame:
        """Return a single row with the report's totals."""
        return self.report.agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS)
        )


@dataclass(frozen=True)
class MergeResult:
    """The merged ``tickets``, and the input ``files`` with their acceptance status and any failure reason."""

    tickets: DataFrame
    files: DataFrame


def import_exports(
    store: TicketStore,
    files: ExportFiles | Sequence[str],
    noise: NoiseRule = MAIL_AND_PHISHING,
    *,
    time_formats: Sequence[str] = (),
    quarantine: Table | None = None,
) -> ImportResult:
    """Import CSV exports in the given order, storing the first record for each new ticket number.

    Files that are missing, unreadable, empty or lack required headers are skipped, reported and recorded
    in ``quarantine``; the remaining files are still imported. The import is atomic and idempotent, so
    it is safe to rerun after an interruption. ``time_formats`` are Spark datetime patterns to try after
    the default formats.
    """
    exports = _read(store.spark, files)
    if quarantine is not None:
        quarantine.append(exports.failed_files().withColumn("found_at", utc_now()))
        quarantine.tidy()
    added, counts = _import_records(store, clean(exports.records, time_formats), noise)
    report = exports.files.join(counts, "source_id", "left").select(
        col("source_id").alias("file_id"),
        "file_name",
        col("accepted").alias("imported"),
        "missing_headers",
        *COUNT_COLUMNS,
        "undated_count",
        "outcome",
        "error",
    )
    return _finalize_import(added, report.fillna(0, [*COUNT_COLUMNS, "undated_count"]))


def import_staged_rows(
    store: TicketStore, staged: DataFrame, noise: NoiseRule = MAIL_AND_PHISHING
) -> ImportResult:
    """Import exports staged as rows of raw strings, ordered by ``export_id`` and ``row_no``."""
    records = staged.withColumns(
        {"source_id": col("export_id"), "source_path": lit(None).cast("string")}
    )
    added, counts = _import_records(store, clean(records), noise)
    return _finalize_import(
        added, counts.select(col("source_id").alias("export_id"), *COUNT_COLUMNS)
    )


def merge_exports(
    spark: SparkSession,
    files: ExportFiles | Sequence[str],
    noise: NoiseRule = MAIL_AND_PHISHING,
    *,
    time_formats: Sequence[str] = (),
) -> MergeResult:
    """Clean and deduplicate overlapping exports. Unlike the store, this keeps each ticket's last version."""
    exports = _read(spark, files)
    tickets = filter_storable(clean(exports.records, time_formats), noise)
    return MergeResult(keep_last_versions(tickets, SOURCE_ORDER), exports.files)


def _finalize_import(added: DataFrame, report: DataFrame) -> ImportResult:
    result = ImportResult(added, report)
    log_summary(log, "import", result.summary)
    return result


def _read(spark: SparkSession, files: ExportFiles | Sequence[str]) -> ParsedExports:
    exports = read_exports(
        files if isinstance(files, ExportFiles) else ExportFiles.at(spark, files)
    )
    log_problems(
        log, exports.failed_files().select("file_name", "error"), "passed over %r: %s"
    )
    return exports


def _import_records(
    store: TicketStore, tickets: DataFrame, noise: NoiseRule
) -> tuple[DataFrame, DataFrame]:
    added = store.add(filter_storable(tickets, noise))
    status = (
        when(noise.matches(), "excluded")
        .when(isnull("ticket_number"), "rejected")
        .otherwise("offered")
    )
    statuses = tickets.select(
        "source_id", status.alias("fate"), lit(False).alias("is_undated")
    )
    statuses = statuses.union(added.select("source_id", lit("new"), isnull("created")))
    new_count, valid_count, excluded_count, rejected_count = (
        count_if(col("fate") == name)
        for name in ("new", "offered", "excluded", "rejected")
    )
    counts = statuses.groupBy("source_id").agg(
        new_count.alias("new_count"),
        (valid_count - new_count).alias("skipped_count"),
        excluded_count.alias("excluded_count"),
        rejected_count.alias("rejected_count"),
        count_if("is_undated").alias("undated_count"),
    )
    return added, counts
