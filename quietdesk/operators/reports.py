"""Build the report tables used in review meetings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    lit,
    map_from_arrays,
    substring,
    try_element_at,
    upper,
    when,
)

from quietdesk.functions.numbers import format_percent, format_rate, safe_sum
from quietdesk.operators.answers import priority_level
from quietdesk.operators.members import collect_oldest_ticket_numbers
from quietdesk.operators.patterns import pattern_order
from quietdesk.operators.skew import rank
from quietdesk.schemas import IMPACT_COLUMN, PATTERN_KEY

# Display limits: rows per summary, pattern table column widths in characters, and tickets cited per recommendation.
SUMMARY_ROWS = 10
ACCOUNT_WIDTH = 35
ISSUE_WIDTH = 25
MAX_CITED_TICKETS = 8

# Priorities from most to least urgent, and display labels for the recommendation report.
PRIORITIES = ("high", "medium", "low")
HIGH_PRIORITY_LABEL = "*** HIGH ***"
TYPE_LABELS = {
    "automation": "Automation",
    "training": "User Training",
    "process_change": "Process Change",
    "sales_opportunity": "Sales Opportunity",
}


def overview(tickets: DataFrame) -> DataFrame:
    """Return a single row with the ticket count and distinct account count."""
    return tickets.agg(
        count("*").alias("ticket_count"),
        count_distinct("account").alias("account_count"),
    )


def get_top_values(
    tickets: DataFrame, column: str, limit: int = SUMMARY_ROWS
) -> DataFrame:
    """Return the most frequent values of ``column``, ranked by ticket count."""
    counts = tickets.groupBy(column).agg(count("*").alias("ticket_count"))
    return rank(counts, [desc("ticket_count"), column], limit)


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count in a column named after its keyword argument."""
    counts = [
        table.agg(count("*")).scalar().alias(name) for name, table in tables.items()
    ]
    return (
        next(iter(tables.values()))
        .sparkSession.range(1, numPartitions=1)
        .select(*counts)
    )


def pattern_table(ranked_patterns: DataFrame) -> DataFrame:
    """Format ranked patterns for display, truncating names to column width and rendering scores as text."""
    return ranked_patterns.select(
        "rank",
        "pattern_type",
        substring("account", 1, ACCOUNT_WIDTH).alias("account"),
        substring("issue_type", 1, ISSUE_WIDTH).alias("issue_type"),
        "ticket_count",
        "unique_contacts",
        concat(format_rate(col("recurrence_rate")), lit("/wk")).alias("rate"),
        format_percent(col("account_noise_ratio")).alias("account_share"),
    )


def rank_recommendations(
    recommendations: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank by priority, then impact. Break ties by preferring cached responses, then larger patterns."""
    priority_order = array_position(lit(list(PRIORITIES)), priority_level())
    return rank(
        recommendations,
        [priority_order, desc(IMPACT_COLUMN), desc("from_cache"), *pattern_order()],
        limit,
    )


def build_recommendation_table(ranked: DataFrame, members: DataFrame) -> DataFrame:
    """Format ranked recommendations with display labels, their oldest ticket numbers and the total impact.

    ``total_impact`` is not adjusted for overlapping patterns. Materialize ``ranked`` first, as it is read
    several times.
    """
    priority = col("priority")
    truncation_marker = when(col("ticket_count") > MAX_CITED_TICKETS, "...")
    return ranked.join(
        collect_oldest_ticket_numbers(members, MAX_CITED_TICKETS), list(PATTERN_KEY)
    ).select(
        "rank",
        when(priority == "high", HIGH_PRIORITY_LABEL)
        .otherwise(upper(priority))
        .alias("priority_label"),
        _map_labels(col("recommendation_type"), TYPE_LABELS).alias("type_label"),
        "account",
        concat_ws(" ", array_join("ticket_numbers", ", "), truncation_marker).alias(
            "ticket_list"
        ),
        col(IMPACT_COLUMN).alias("impact"),
        "pattern_summary",
        "root_cause",
        "recommended_action",
        ranked.agg(safe_sum(col(IMPACT_COLUMN))).scalar().alias("total_impact"),
    )


def _map_labels(value: Column, labels: dict[str, str]) -> Column:
    label_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return coalesce(try_element_at(label_map, value), value)
