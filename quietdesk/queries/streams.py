"""Queries that replay a table through a streaming job in several micro-batches and return the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quietdesk.queries.snapshot import FORTNIGHTLY_CALENDAR, LAST_30_DAYS, Snapshot
from quietdesk.schemas import TICKET_FIELDS
from quietdesk.streaming.alerts import SignificanceAlerts, StaleAnswers
from quietdesk.streaming.counts import PatternScores, ReviewCounts, SameDayBursts
from quietdesk.streaming.exports import ExportImporter
from quietdesk.streaming.job import StreamJob
from quietdesk.streaming.latest import LatestAnswers, LatestTickets
from quietdesk.streaming.replay import (
    assign_unordered_batches,
    assign_range_batches,
    replay_exports,
    replay_rows,
)

# Free-text ticket columns are excluded from the replay because no streaming job reads them.
_EVENT_COLUMNS = (
    "ticket_number",
    "account",
    "issue_type",
    "resources",
    "created",
    "imported_at",
)


def stream_import_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickets inserted into the store as export files arrive in a watched directory."""
    snapshot = Snapshot(spark, folder)
    job = ExportImporter(
        snapshot.desk().store, snapshot.scratch("inbox"), snapshot.scratch("importer")
    )
    return replay_exports(job, snapshot.export_files()).select(
        *TICKET_FIELDS, col("source_id").alias("file_id")
    )


def stream_merge_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each ticket from staged rows that arrive out of order."""
    snapshot = Snapshot(spark, folder)
    job = LatestTickets(spark, snapshot.scratch("latest-tickets"))
    return replay_rows(
        job, snapshot.export_rows(), assign_unordered_batches(["export_id", "row_no"])
    )


def stream_answer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid answer per model and pattern from logged requests that arrive out of order."""
    snapshot = Snapshot(spark, folder)
    job = LatestAnswers(spark, snapshot.scratch("latest-answers"))
    return replay_rows(
        job, snapshot.reply_log(), assign_unordered_batches(["reply_id"])
    )


def stream_same_day_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect same-day bursts in tickets that arrive out of order."""
    snapshot = Snapshot(spark, folder)
    return _replay_tickets(SameDayBursts(spark, snapshot.scratch("bursts")), snapshot)


def stream_review_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count tickets per account in each fortnightly review period."""
    snapshot = Snapshot(spark, folder)
    return _replay_tickets(
        ReviewCounts(spark, snapshot.scratch("review-counts"), FORTNIGHTLY_CALENDAR),
        snapshot,
    )


def stream_pattern_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return pattern scores for the last 30 days, updated incrementally as tickets arrive."""
    snapshot = Snapshot(spark, folder)
    job = PatternScores(spark, snapshot.scratch("pattern-scores"), LAST_30_DAYS)
    return _replay_tickets(job, snapshot).drop("issue_type")


def stream_stale_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Find cached answers made stale by later tickets for the same account and issue type."""
    snapshot = Snapshot(spark, folder)
    return _replay_tickets(
        StaleAnswers(spark, snapshot.scratch("stale-answers"), snapshot.cache()),
        snapshot,
    )


def stream_significance_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per group in the last 30 days, triggered when its third ticket is imported."""
    snapshot = Snapshot(spark, folder)
    job = SignificanceAlerts(spark, snapshot.scratch("alerts"), LAST_30_DAYS)
    batch_assignment = assign_range_batches("imported_at", snapshot.recent_tickets())
    return replay_rows(
        job, snapshot.tickets().select(*_EVENT_COLUMNS), batch_assignment
    )


def _replay_tickets(job: StreamJob, snapshot: Snapshot) -> DataFrame:
    return replay_rows(
        job,
        snapshot.tickets().select(*_EVENT_COLUMNS),
        assign_unordered_batches(["ticket_number"]),
    )
