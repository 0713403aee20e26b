"""Queries that detect, score, rank and describe patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quietdesk.operators import history, lifecycle, members, patterns
from quietdesk.operators.patterns import SCORE_COLUMNS
from quietdesk.periods import ReviewWindow
from quietdesk.plans.analysis import analyze
from quietdesk.plans.backfill import backfill_pattern_history
from quietdesk.queries.snapshot import (
    ALL_TIME,
    AS_OF,
    FORTNIGHTLY_CALENDAR,
    LAST_30_DAYS,
    Snapshot,
)
from quietdesk.schemas import (
    PATTERN_KEY,
    RECURRING_ISSUE,
    REPEAT_CONTACT,
    SAME_DAY_BURST,
)


def analyze_window(spark: SparkSession, folder: str) -> DataFrame:
    """Build the pattern table for the standard 30-day review."""
    return analyze(Snapshot(spark, folder).tickets(), LAST_30_DAYS).pattern_table()


def top_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 patterns in the last 30 days, with unformatted keys and scores."""
    return analyze(Snapshot(spark, folder).tickets(), LAST_30_DAYS).patterns


def significant_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the top 20 patterns to those with enough tickets to send to a model."""
    return (
        top_patterns(spark, folder)
        .filter(patterns.is_significant())
        .select("rank", *PATTERN_KEY, "ticket_count")
    )


def analyze_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 patterns across all stored tickets, with their scores."""
    return analyze(Snapshot(spark, folder).tickets(), ALL_TIME).patterns


def pattern_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the all-time pattern table with no row limit."""
    return analyze(
        Snapshot(spark, folder).tickets(), ALL_TIME, top=None
    ).pattern_table()


def import_and_analyze(spark: SparkSession, folder: str) -> DataFrame:
    """Import the export files and rank the top 15 year-to-date patterns."""
    snapshot = Snapshot(spark, folder)
    year_to_date = ReviewWindow.of(since=AS_OF.replace(month=1, day=1), as_of=AS_OF)
    return (
        snapshot.desk()
        .review(year_to_date, exports=snapshot.csv_files(), top=15)
        .analysis.patterns
    )


def recurring_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Find recurring issue types per account, across all stored tickets."""
    detected = patterns.detect_patterns(
        Snapshot(spark, folder).tickets(), [RECURRING_ISSUE]
    )
    return detected.select("account", "issue_type", *SCORE_COLUMNS)


def repeat_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Find technicians who are repeatedly an account's primary contact, across all stored tickets."""
    detected = patterns.detect_patterns(
        Snapshot(spark, folder).tickets(), [REPEAT_CONTACT]
    )
    return detected.select("account", col("group_key").alias("contact"), *SCORE_COLUMNS)


def same_day_burst(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which an account raised three or more tickets, across all stored tickets."""
    detected = patterns.detect_patterns(
        Snapshot(spark, folder).tickets(), [SAME_DAY_BURST]
    )
    return detected.select(
        "account", col("group_key").cast("date").alias("burst_date"), *SCORE_COLUMNS
    )


def all_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank all patterns in the last 30 days."""
    ranked = patterns.get_top_patterns(
        Snapshot(spark, folder).recent_tickets(), top=None
    )
    return ranked.select(*PATTERN_KEY, "issue_type", *SCORE_COLUMNS, "rank")


def cluster_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pattern's ticket count, unique contacts, age and weekly rate, across all stored tickets."""
    return patterns.cluster_stats(Snapshot(spark, folder).tickets())


def account_noise_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pattern's all-time share of its account's tickets."""
    tickets = Snapshot(spark, folder).tickets()
    sizes = patterns.group_sizes(tickets).filter(patterns.is_pattern())
    return patterns.with_noise_ratio(sizes, patterns.account_totals(tickets))


def account_top_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 patterns per account in the last 30 days, with their trends."""
    snapshot = Snapshot(spark, folder)
    top_per_account = patterns.get_top_patterns_per_account(snapshot.recent_tickets())
    with_trends = history.attach_history(
        top_per_account, snapshot.tickets(), LAST_30_DAYS
    )
    return with_trends.select(
        "account", "rank", "pattern_type", "group_key", *SCORE_COLUMNS, "trend"
    )


def pattern_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the member tickets of each pattern in the last 30 days, numbered chronologically."""
    tickets = Snapshot(spark, folder).recent_tickets()
    text_columns = ("title", "description", "resources")
    category_columns = ("issue_type", "sub_issue_type")
    numbered = members.numbered_members(tickets, *text_columns, *category_columns)
    selected = numbered.select(
        *PATTERN_KEY,
        "ticket_number",
        "position",
        *text_columns,
        "created",
        *category_columns,
    )
    return selected.withColumnRenamed("issue_type", "ticket_issue_type")


def pattern_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count tickets by category for each pattern in the last 30 days, ranked by descending count."""
    return members.breakdown(Snapshot(spark, folder).recent_tickets())


def history_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all-time, recent and prior-period ticket counts for each account and each of its issue types."""
    return history.compute_history_counts(
        Snapshot(spark, folder).tickets(), LAST_30_DAYS
    )


def trend_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the trend of each account and each of its issue types relative to the prior 30 days."""
    return history.classify_trends(
        history_counts(spark, folder).drop("all_time_count", "first_seen"), LAST_30_DAYS
    )


def attach_history(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich significant patterns in the last 30 days with the history and trend of their account or issue type."""
    snapshot = Snapshot(spark, folder)
    significant = patterns.group_sizes(snapshot.recent_tickets()).filter(
        patterns.is_significant()
    )
    with_issue_type = significant.withColumn(
        "issue_type", patterns.pattern_issue_type()
    )
    with_history = history.attach_history(
        with_issue_type, snapshot.tickets(), LAST_30_DAYS
    )
    return with_history.drop("issue_type", "trend_pct", "trend_label")


def pattern_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the pattern history for all past fortnightly reviews."""
    snapshot = Snapshot(spark, folder)
    return backfill_pattern_history(
        snapshot.tickets(), FORTNIGHTLY_CALENDAR, snapshot.scratch("pattern-history")
    )


def pattern_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each pattern from the fortnightly reviews as new, ongoing, returned or likely resolved."""
    return lifecycle.pattern_lifecycle(
        Snapshot(spark, folder).tickets(), FORTNIGHTLY_CALENDAR
    )
