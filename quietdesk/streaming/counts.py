"""Compute bursts, review counts and pattern scores from a stream of tickets.

Each job is a stateful streaming aggregation: Spark pre-aggregates a micro-batch, merges it into the
state, and emits updated totals for the groups that changed. Earlier tickets are never reprocessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quietdesk.operators.patterns import (
    MIN_BURST_TICKETS,
    explode_memberships,
    merge_partial_aggregates,
    compute_partial_aggregates,
    with_noise_ratio,
)
from quietdesk.periods import ReviewCalendar, ReviewWindow
from quietdesk.schemas import (
    DATE,
    LONG,
    PATTERN_KEY,
    PATTERN_KEY_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from quietdesk.streaming.job import StreamJob

# Sentinel pattern type used to compute account totals in the same aggregation as the groups.
_WHOLE_ACCOUNT = "whole_account"


class SameDayBursts(StreamJob):
    """Tracks the days on which an account reached the burst threshold, updating them as late tickets arrive."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        table_schema = schema(
            account=STRING,
            burst_date=DATE,
            ticket_count=LONG,
            first_created=TIMESTAMP_NTZ,
            last_created=TIMESTAMP_NTZ,
        )
        self.bursts = self._table("bursts", table_schema, ["account", "burst_date"])

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(col("created").isNotNull())
            .groupBy("account", col("created").cast("date").alias("burst_date"))
            .agg(
                count("*").alias("ticket_count"),
                F.min("created").alias("first_created"),
                F.max("created").alias("last_created"),
            )
            .filter(col("ticket_count") >= MIN_BURST_TICKETS)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bursts.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.bursts.read()


class ReviewCounts(StreamJob):
    """Maintains per-account ticket counts for every past and future review in the calendar."""

    def __init__(
        self, spark: SparkSession, path: str, calendar: ReviewCalendar
    ) -> None:
        super().__init__(spark, path)
        self.calendar = calendar
        table_schema = schema(
            review_date=DATE,
            account=STRING,
            ticket_count=LONG,
            last_created=TIMESTAMP_NTZ,
        )
        self.counts = self._table("counts", table_schema, ["review_date", "account"])

    def updates(self, stream_df: DataFrame) -> DataFrame:
        review_groups = self.calendar.assign(stream_df).groupBy(
            "review_date", "account"
        )
        return review_groups.agg(
            count("*").alias("ticket_count"), F.max("created").alias("last_created")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.counts.read()


class PatternScores(StreamJob):
    """Maintains the patterns in a review window and their scores.

    One new ticket changes the noise ratio of every pattern in its account, so the job stores partial
    aggregates and computes scores on read.
    """

    def __init__(self, spark: SparkSession, path: str, window: ReviewWindow) -> None:
        super().__init__(spark, path)
        self.window = window
        table_schema = schema(
            PATTERN_KEY_SCHEMA,
            resources=STRING,
            ticket_count=LONG,
            first_created=TIMESTAMP_NTZ,
            last_created=TIMESTAMP_NTZ,
        )
        self.tallies = self._table("tallies", table_schema, [*PATTERN_KEY, "resources"])

    def updates(self, stream_df: DataFrame) -> DataFrame:
        tickets_df = self.window.select(stream_df)
        members_df = explode_memberships(tickets_df, "resources", "created")
        sentinel_cols = {
            "pattern_type": lit(_WHOLE_ACCOUNT),
            "group_key": lit(""),
            "resources": lit(""),
        }
        return compute_partial_aggregates(
            members_df.unionByName(
                tickets_df.withColumns(sentinel_cols).select(*members_df.columns)
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tallies.upsert(batch_df)

    def read(self) -> DataFrame:
        partials_df = self.tallies.read()
        is_total = col("pattern_type") == _WHOLE_ACCOUNT
        totals_df = partials_df.filter(is_total).select(
            "account", col("ticket_count").alias("account_ticket_count")
        )
        return with_noise_ratio(
            merge_partial_aggregates(partials_df.filter(~is_total)), totals_df
        )
