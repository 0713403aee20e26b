"""Ticket volume over time: weekly rankings, monthly rollups, spikes and incident episodes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from quietdesk.functions.times import (
    interval_literal,
    time_bucket,
    week_start,
    year_month,
)
from quietdesk.operators.skew import SkewAwareGroups, attach, top_per_group

ALL_LABEL = "(all)"
UNDATED_LABEL = "undated"


def weekly_top_accounts(tickets: DataFrame, top: int = 3) -> DataFrame:
    """Return each week's top accounts by ticket count, with their most frequent issue type and prior-week count."""
    dated = tickets.filter(col("created").isNotNull())
    by_issue = dated.groupBy(
        week_start(col("created")).alias("week_start"), "account", "issue_type"
    ).agg(count("*").alias("tickets"))
    # Emit each count for the following week as well, to avoid a self-join.
    is_current_week = col("days_later") == 0
    weekly_counts = (
        by_issue.withColumn("days_later", explode(lit([0, 7])))
        .groupBy(date_add("week_start", "days_later").alias("week_start"), "account")
        .agg(
            F.sum(when(is_current_week, col("tickets")).otherwise(0)).alias(
                "ticket_count"
            ),
            F.sum(when(is_current_week, 0).otherwise(col("tickets"))).alias(
                "previous_count"
            ),
            _most_frequent_issue(is_current_week).alias("top_issue_type"),
        )
        .filter(col("ticket_count") > 0)
    )
    ranked = top_per_group(
        weekly_counts, ["week_start"], [desc("ticket_count"), "account"], top, "rank"
    )
    return ranked.select(
        "week_start",
        "rank",
        "account",
        "ticket_count",
        "previous_count",
        "top_issue_type",
    )


def monthly_rollup(tickets: DataFrame) -> DataFrame:
    """Return monthly ticket counts by account and issue type, by each separately, and in total."""
    month = coalesce(year_month(col("created")), lit(UNDATED_LABEL)).alias("year_month")
    by_account_issue = tickets.groupBy(month, "account", "issue_type").agg(
        count("*").alias("ticket_count")
    )
    by_account = by_account_issue.groupBy("year_month", "account").agg(
        F.sum("ticket_count").alias("ticket_count")
    )
    # Both inputs have one row per account in each group, so a row count avoids a distinct count.
    totals = [
        F.sum("ticket_count").alias("ticket_count"),
        count("*").alias("account_count"),
    ]
    levels = {
        "account_issue": by_account_issue.withColumn("account_count", lit(1)),
        "account": by_account.withColumn("account_count", lit(1)),
        "issue": by_account_issue.groupBy("year_month", "issue_type").agg(*totals),
        "total": by_account.groupBy("year_month").agg(*totals),
    }
    rollup, *remaining_levels = (
        df.withColumn("level", lit(level)) for level, df in levels.items()
    )
    for df in remaining_levels:
        rollup = rollup.unionByName(df, allowMissingColumns=True)
    return rollup.fillna(ALL_LABEL, ["account", "issue_type"]).select(
        "year_month", "level", "account", "issue_type", "ticket_count", "account_count"
    )


def cross_account_spikes(
    tickets: DataFrame, baseline_days: int = 28, factor: int = 3, min_accounts: int = 3
) -> DataFrame:
    """Find days on which an issue type affected more than ``factor`` times its baseline number of accounts.

    A spike suggests a shared root cause that per-account patterns miss. Days without tickets count as 0.
    """
    valid_tickets = tickets.filter(
        col("created").isNotNull() & (col("issue_type") != "")
    )
    daily = valid_tickets.groupBy(
        "issue_type", col("created").cast("date").alias("spike_date")
    ).agg(
        count_distinct("account").alias("account_count"),
        count("*").alias("ticket_count"),
    )
    # Window partitions stay small: each issue type has at most one row per day.
    window = Window.partitionBy("issue_type").orderBy(unix_date("spike_date"))
    baseline_sum = F.sum("account_count").over(window.rangeBetween(-baseline_days, -1))
    account_count = col("account_count")
    return daily.withColumn(
        "baseline_accounts", coalesce(baseline_sum, lit(0)) / baseline_days
    ).filter(
        (account_count >= min_accounts)
        & (account_count > factor * col("baseline_accounts"))
    )


def incident_episodes(
    tickets: DataFrame, max_gap: timedelta = timedelta(hours=2), min_tickets: int = 3
) -> DataFrame:
    """Sessionize each account's tickets into episodes, with consecutive tickets at most ``max_gap`` apart.

    Unlike a same-day burst, an episode can span midnight, and two episodes on the same day stay separate.
    """

    def sessionize_by_ticket(df: DataFrame) -> DataFrame:
        spans = df.withColumns(
            {"first": col("created"), "last": col("created"), "tickets": lit(1)}
        )
        return _aggregate_episodes(_with_episode_start(spans, max_gap))

    def sessionize_by_bucket(df: DataFrame) -> DataFrame:
        # Tickets in a bucket of width max_gap share an episode, so a hot account reduces to one row per bucket.
        bucketed = df.withColumn("slot", time_bucket(col("created"), max_gap))
        bounds = [F.min("created").alias("first"), F.max("created").alias("last")]
        buckets = _with_episode_start(
            bucketed.groupBy("account", "slot").agg(*bounds), max_gap
        )
        spans = bucketed.groupBy("account", "slot", "issue_type").agg(
            *bounds, count("*").alias("tickets")
        )
        return _aggregate_episodes(
            attach(spans, buckets.drop("first", "last"), ["account", "slot"])
        )

    dated = tickets.filter(col("created").isNotNull()).select(
        "account", "created", "issue_type"
    )
    episodes = (
        SkewAwareGroups.of(dated, ["account"])
        .apply(sessionize_by_ticket, sessionize_by_bucket)
        .union()
    )
    return episodes.filter(col("ticket_count") >= min_tickets)


def _with_episode_start(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    window = Window.partitionBy("account").orderBy("first")
    is_same_episode = col("first") - lag("last").over(window) <= interval_literal(
        max_gap
    )
    with_starts = spans.withColumn(
        "started", when(is_same_episode, None).otherwise(col("first"))
    )
    return with_starts.withColumn("started", F.max("started").over(window))


def _aggregate_episodes(spans: DataFrame) -> DataFrame:
    by_issue = spans.groupBy("account", "started", "issue_type").agg(
        F.max("last").alias("last"), F.sum("tickets").alias("tickets")
    )
    return by_issue.groupBy("account", "started").agg(
        F.max("last").alias("ended"),
        F.sum("tickets").alias("ticket_count"),
        count("*").alias("issue_type_count"),
        _most_frequent_issue(lit(True)).alias("top_issue_type"),
    )


def _most_frequent_issue(condition: Column) -> Column:
    """Return the issue type with the most ``tickets`` among rows matching ``condition``; ties go to the smallest."""
    return F.min(when(condition, struct(-col("tickets"), "issue_type")))["issue_type"]
