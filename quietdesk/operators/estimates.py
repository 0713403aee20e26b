"""Approximate statistics over the full ticket history, computed with bounded-size sketches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from quietdesk.functions.times import elapsed, year_month
from quietdesk.operators.history import SCOPE_KEY
from quietdesk.operators.skew import SkewAwareGroups

ALL_MONTHS = "all"

# 2**14 registers give distinct counts a standard error of about 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# Frequent-item sketches are pre-aggregated into this many groups so that no single task merges all of them.
_MERGE_GROUPS = 256


def estimate_issue_reach(tickets: DataFrame) -> DataFrame:
    """Estimate the distinct accounts and resource lists for each issue type, per month and overall.

    The all-months row merges the monthly sketches instead of rescanning the tickets.
    """
    metric_columns = {"approx_accounts": "account", "approx_contacts": "resources"}
    dated_tickets = tickets.filter(col("created").isNotNull())
    monthly_sketches = dated_tickets.groupBy(
        "issue_type", year_month(col("created")).alias("year_month")
    ).agg(
        count("*").alias("tickets"),
        # Hash values first because the sketch ignores empty strings.
        *(
            hll_sketch_agg(xxhash64(column), _HLL_PRECISION).alias(name)
            for name, column in metric_columns.items()
        ),
    )
    return (
        monthly_sketches.withColumn(
            "year_month", explode(array("year_month", lit(ALL_MONTHS)))
        )
        .groupBy("issue_type", "year_month")
        .agg(
            F.sum("tickets").alias("ticket_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_columns
            ),
        )
    )


def find_heavy_hitters(tickets: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find the (account, issue type) pairs that make up at least ``1 / one_in`` of categorized tickets.

    Only frequent-item sketches are shuffled. They never undercount, and overcount by less than a fifth
    of the threshold, so there are no false negatives and any false positive is close to the threshold.
    """
    max_items_tracked = lit(20 * one_in)
    pairs = tickets.filter(col("issue_type") != "").select(
        to_json(struct(*SCOPE_KEY)).alias("pair"),
        (spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    sketches = pairs.groupBy("group").agg(
        call_function("approx_top_k_accumulate", "pair", max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("tickets"),
    )
    # Without a grouping key, a task that has no sketch to merge would emit an empty one and fail.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("tickets").alias("total_count"),
    )
    top_items = call_function("approx_top_k_estimate", "sketch", lit(2 * one_in))
    return (
        merged.select(inline(top_items), "total_count")
        .filter(col("count") * one_in >= col("total_count"))
        .withColumn("pair", from_json("item", "account string, issue_type string"))
        .select("pair.*", col("count").alias("approx_count"), "total_count")
    )


def estimate_recurrence_gaps(tickets: DataFrame) -> DataFrame:
    """Estimate, per issue type, quantiles of the seconds between an account's consecutive tickets of that type."""
    valid_tickets = tickets.filter(
        col("created").isNotNull() & (col("issue_type") != "")
    )
    order_by = ["created", "ticket_number"]
    lagged = SkewAwareGroups.of(
        valid_tickets.select(*SCOPE_KEY, *order_by), SCOPE_KEY
    ).with_previous(order_by, "previous")
    gap = elapsed(col("previous"), col("created"), timedelta(seconds=1))
    quantiles = percentile_approx(gap, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        lagged.filter(col("previous").isNotNull())
        .groupBy("issue_type")
        .agg(
            count("*").alias("gap_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
