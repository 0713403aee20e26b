"""Backfill the pattern history table with the patterns for each past review."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quietdesk.functions.times import midnight
from quietdesk.operators.lifecycle import patterns_by_review
from quietdesk.periods import ReviewCalendar, ReviewWindow
from quietdesk.schemas import DATE, LONG, PATTERN_KEY_SCHEMA, schema
from quietdesk.sources.tables import PartitionedTable

PATTERN_HISTORY_SCHEMA = schema(
    schema(review_date=DATE),
    PATTERN_KEY_SCHEMA,
    ticket_count=LONG,
    unique_contacts=LONG,
    account_ticket_count=LONG,
)


def pattern_history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the pattern history table at ``path``, partitioned by review date."""
    return PartitionedTable(spark, path, PATTERN_HISTORY_SCHEMA, "review_date")


def backfill_pattern_history(
    tickets: DataFrame,
    calendar: ReviewCalendar,
    path: str,
    review_dates: Sequence[date] = (),
) -> DataFrame:
    """Backfill ``review_dates``, or all reviews up to the calendar's anchor, and return the full table.

    Recomputing a date, e.g. after a late import, overwrites only that date's partition, even if the
    new result is empty.
    """
    for review_date in review_dates:
        if (
            review_date > calendar.anchor
            or (calendar.anchor - review_date).days % calendar.every_days
        ):
            raise ValueError(f"no review was held on {review_date}")
    if review_dates:
        start_date = min(review_dates) - timedelta(days=calendar.length_days)
        tickets = ReviewWindow(start_date, calendar.anchor).select(tickets)
        tickets = tickets.filter(col("created") < midnight(max(review_dates)))
    patterns = patterns_by_review(tickets, calendar)
    table = pattern_history_table(tickets.sparkSession, path)
    if review_dates:
        table.replace_partitions(
            patterns.filter(col("review_date").isin(*review_dates)), review_dates
        )
    else:
        table.replace(patterns)
    return table.read()
