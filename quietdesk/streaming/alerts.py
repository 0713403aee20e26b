"""Streaming alerts for ticket groups that become significant and cached answers that become stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    current_timestamp,
    explode,
    get,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.internal import InternalFunction

from quietdesk.operators.cache_checks import find_stale_entries
from quietdesk.operators.history import SCOPE_KEY
from quietdesk.operators.patterns import MIN_SIGNIFICANT_TICKETS, explode_memberships
from quietdesk.periods import ReviewWindow
from quietdesk.runtime.scratch import materialize
from quietdesk.runtime.storage import escape_glob_path
from quietdesk.schemas import (
    CACHE_SCHEMA,
    LONG,
    PATTERN_KEY,
    PATTERN_KEY_SCHEMA,
    RECURRING_ISSUE,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from quietdesk.streaming.job import StreamJob


class SignificanceAlerts(StreamJob):
    """Emit one alert per group in the review window when it reaches the significance threshold.

    Tickets arrive ordered by ``imported_at``, then ticket number. Spark's state store keeps each group's
    first three tickets and their batch timestamps. The alert is written in the batch containing the third.
    """

    def __init__(self, spark: SparkSession, path: str, window: ReviewWindow) -> None:
        super().__init__(spark, path)
        self.window = window
        alerts_schema = schema(
            PATTERN_KEY_SCHEMA,
            first_ticket=STRING,
            trigger_ticket=STRING,
            alerted_at=TIMESTAMP_NTZ,
        )
        self.alerts = self._table("alerts", alerts_schema, PATTERN_KEY)

    def updates(self, stream: DataFrame) -> DataFrame:
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        batch_ts = current_timestamp()
        memberships = explode_memberships(
            self.window.select(stream), "imported_at", "ticket_number"
        ).withColumn("batch", batch_ts)
        arrival = struct("imported_at", "ticket_number", "batch")
        # Unlike collect_list, this aggregate keeps state bounded for hot keys. Spark has no public equivalent.
        earliest_arrivals = InternalFunction.collect_top_k(
            arrival, MIN_SIGNIFICANT_TICKETS, True
        )
        groups = memberships.groupBy(*PATTERN_KEY).agg(
            sort_array(earliest_arrivals).alias("earliest")
        )
        trigger_ticket = get("earliest", MIN_SIGNIFICANT_TICKETS - 1)
        return groups.filter(trigger_ticket["batch"] == batch_ts).select(
            *PATTERN_KEY,
            get("earliest", 0)["ticket_number"].alias("first_ticket"),
            trigger_ticket["ticket_number"].alias("trigger_ticket"),
            trigger_ticket["imported_at"].alias("alerted_at"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.alerts.read()


class StaleAnswers(StreamJob):
    """Track cached recurring-issue answers invalidated by newly imported tickets.

    A ticket invalidates an entry with the same account and issue type if it was imported after the entry
    was stored and isn't in its ticket list. The job snapshots the cache when first created. The lists are
    loaded into Spark's state store once, keyed by ticket number, so a batch looks up only its own tickets.
    """

    def __init__(self, spark: SparkSession, path: str, cache_df: DataFrame) -> None:
        super().__init__(spark, path)
        self.entries = self._table("entries", CACHE_SCHEMA, [*SCOPE_KEY, "cache_key"])
        if not self.entries.live_folders():
            self.entries.append(cache_df.filter(col("pattern_type") == RECURRING_ISSUE))
        outdated_schema = schema(
            cache_key=STRING,
            account=STRING,
            issue_type=STRING,
            new_ticket_count=LONG,
            stale_since=TIMESTAMP_NTZ,
            batch_id=LONG,
        )
        self.outdated = self._table(
            "outdated", outdated_schema, ["cache_key"], _compact_earlier_batches
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        entries = self.spark.readStream.schema(CACHE_SCHEMA).parquet(
            escape_glob_path(self.entries.live_folders()[0])
        )
        ticket_number = explode(array_distinct("ticket_numbers")).alias("ticket_number")
        cached_tickets = entries.select(*SCOPE_KEY, ticket_number, "cache_key")
        combined = cached_tickets.unionByName(
            stream.select(*SCOPE_KEY, "ticket_number", "imported_at"),
            allowMissingColumns=True,
        )
        tickets = combined.groupBy(*SCOPE_KEY, "ticket_number").agg(
            F.max("imported_at").alias("imported_at"),
            collect_list("cache_key").alias("listed_in"),
        )
        return tickets.filter(col("imported_at").isNotNull())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stale_entries = find_stale_entries(
            self.entries.read(), materialize(batch_df, "arrivals")
        )
        self.outdated.upsert(stale_entries.withColumn("batch_id", lit(batch_id)))

    def read(self) -> DataFrame:
        return _aggregate_ticket_counts(self.outdated.read()).drop("batch_id")


def _compact_earlier_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate and merge batches. Only an entry's latest batch can still be replayed, so it stays separate."""
    is_latest = col("batch_id") == F.max("batch_id").over(
        Window.partitionBy("cache_key")
    )
    return _aggregate_ticket_counts(
        rows.withColumn("is_latest", is_latest).distinct(), "is_latest"
    )


def _aggregate_ticket_counts(rows: DataFrame, *extra_group_cols: str) -> DataFrame:
    return rows.groupBy("cache_key", *SCOPE_KEY, *extra_group_cols).agg(
        F.sum("new_ticket_count").alias("new_ticket_count"),
        F.min("stale_since").alias("stale_since"),
        F.max("batch_id").alias("batch_id"),
    )
