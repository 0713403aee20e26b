"""Queries over stored tickets: summaries, volumes, estimates and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quietdesk.functions.text import extract_primary_contact
from quietdesk.operators import estimates, evidence, quality, reports, volume
from quietdesk.queries.snapshot import Snapshot
from quietdesk.schemas import TICKET_FIELDS


def window_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickets from the last 30 days."""
    return Snapshot(spark, folder).recent_tickets().select(*TICKET_FIELDS)


def window_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tickets and distinct accounts in the last 30 days."""
    return reports.overview(Snapshot(spark, folder).recent_tickets())


def top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten accounts by ticket count in the last 30 days."""
    return reports.get_top_values(Snapshot(spark, folder).recent_tickets(), "account")


def top_issue_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten issue types by ticket count in the last 30 days."""
    return reports.get_top_values(
        Snapshot(spark, folder).recent_tickets(), "issue_type"
    )


def primary_resource(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary technician for each ticket."""
    contact = extract_primary_contact(col("resources")).alias("contact")
    return Snapshot(spark, folder).tickets().select("ticket_number", contact)


def ticket_excerpts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's prompt evidence line and short description."""
    tickets_df = Snapshot(spark, folder).tickets()
    return tickets_df.select(
        "ticket_number",
        evidence.format_evidence_line().alias("evidence_line"),
        evidence.short_description().alias("short_description"),
    )


def weekly_top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three accounts by ticket count for each week."""
    return volume.weekly_top_accounts(Snapshot(spark, folder).tickets())


def ticket_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly ticket counts by account and issue type, with subtotals."""
    return volume.monthly_rollup(Snapshot(spark, folder).tickets())


def cross_account_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which an issue type affected far more accounts than its baseline."""
    return volume.cross_account_spikes(Snapshot(spark, folder).tickets())


def incident_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize tickets by account with a maximum gap of two hours, keeping episodes of three or more tickets."""
    return volume.incident_episodes(Snapshot(spark, folder).tickets())


def account_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts stored under multiple spellings."""
    return quality.find_account_name_variants(Snapshot(spark, folder).tickets())


def hours_logging_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how consistently each technician logs time."""
    return quality.audit_hours_logging(Snapshot(spark, folder).tickets())


def approx_issue_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct accounts and resource lists per issue type."""
    return estimates.estimate_issue_reach(Snapshot(spark, folder).tickets())


def approx_heavy_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Find the (account, issue type) pairs with at least 0.1% of all categorized tickets."""
    return estimates.find_heavy_hitters(Snapshot(spark, folder).tickets())


def approx_recurrence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the time between recurrences of each issue type within an account."""
    return estimates.estimate_recurrence_gaps(Snapshot(spark, folder).tickets())
