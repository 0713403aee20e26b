"""Compare a review window with the prior period and the full ticket history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    map_from_arrays,
    replace,
    try_divide,
    when,
)

from quietdesk.functions.numbers import format_fixed, round_exactly
from quietdesk.functions.times import midnight
from quietdesk.operators.skew import attach
from quietdesk.periods import ReviewWindow
from quietdesk.schemas import MULTIPLE_ISSUES

SCOPE_KEY = ("account", "issue_type")

# Changes of up to this percentage, in either direction, are classified as stable.
STABLE_PERCENT = 10

# Trend label templates used in prompts and reports.
TREND_LABELS = {
    "INCREASING": "+{percent}% vs prior {days}-day period (INCREASING)",
    "DECREASING": "{percent}% vs prior period (DECREASING)",
    "STABLE": "{percent}% vs prior period (STABLE)",
    "NEW": "No data in prior period (new or recently emerged pattern)",
}


def compute_history_counts(tickets: DataFrame, window: ReviewWindow) -> DataFrame:
    """Compute all-time, recent and prior-period counts and the first-seen date for each scope.

    A scope is an (account, issue type) pair, or an account-level rollup labelled ``(multiple)``.
    Undated tickets are included only in the all-time count.
    """
    created = col("created")
    issue_type = col("issue_type")
    prior_since = midnight(window.prior_since)
    since = midnight(window.since)
    counts = tickets.groupingSets([SCOPE_KEY, ["account"]], *SCOPE_KEY).agg(
        count("*").alias("all_time_count"),
        F.min(created).cast("date").alias("first_seen"),
        count_if(created >= since).alias("recent_count"),
        count_if((created >= prior_since) & (created < since)).alias("prior_count"),
    )
    scopes = counts.filter(issue_type.isNull() | ~issue_type.isin("", MULTIPLE_ISSUES))
    return scopes.fillna({"issue_type": MULTIPLE_ISSUES})


def classify_trends(counts: DataFrame, window: ReviewWindow) -> DataFrame:
    """Add ``trend_pct``, ``trend`` and ``trend_label`` to rows with recent and prior counts."""
    recent = col("recent_count")
    prior = col("prior_count")
    percent = col("trend_pct")
    trend = (
        when(percent.isNull(), "NEW")
        .when(percent > STABLE_PERCENT, "INCREASING")
        .when(percent < -STABLE_PERCENT, "DECREASING")
        .otherwise("STABLE")
    )
    templates = [
        label.replace("{days}", str(window.length_days))
        for label in TREND_LABELS.values()
    ]
    template = map_from_arrays(lit(list(TREND_LABELS)), lit(templates))[col("trend")]
    signed_percent = concat_ws(
        "", when(recent < prior, "-"), format_fixed(F.abs(percent), 1)
    )
    return (
        counts.withColumn(
            "trend_pct", round_exactly(try_divide(recent - prior, prior) * 100, 1)
        )
        .withColumn("trend", trend)
        .withColumn("trend_label", replace(template, lit("{percent}"), signed_percent))
    )


def attach_history(
    patterns: DataFrame, tickets: DataFrame, window: ReviewWindow
) -> DataFrame:
    """Join each pattern to its scope's history counts and trend, computed over all stored ``tickets``."""
    return classify_trends(
        attach(patterns, compute_history_counts(tickets, window), SCOPE_KEY), window
    )
