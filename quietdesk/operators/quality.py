"""Report data quality issues that imports and reviews silently ignore."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    nanvl,
    nullif,
    struct,
    when,
)

from quietdesk.functions.numbers import parse_number
from quietdesk.functions.text import (
    fill_missing,
    is_missing,
    normalize_name,
    extract_primary_contact,
)
from quietdesk.functions.times import parse_timestamp_ntz
from quietdesk.operators.cleaning import clean_text, keep_last_versions
from quietdesk.operators.skew import SkewAwareGroups, attach
from quietdesk.runtime.scratch import checkpoint

# Fields that determine a ticket's pattern membership, plus its status.
MONITORED_FIELDS = ("account", "issue_type", "sub_issue_type", "resources", "status")


def profile_export_quality(staged_rows: DataFrame) -> DataFrame:
    """Count the rows in each staged export that an import would fill with defaults, null out or drop."""

    def is_unparseable(field: str, parse: Callable[[Column], Column]) -> Column:
        return ~is_missing(col(field)) & parse(col(field)).isNull()

    checks = {
        "missing_number": is_missing(col("ticket_number")),
        "missing_account": is_missing(col("account")),
        "missing_created": is_missing(col("created")),
        "bad_created": is_unparseable("created", parse_timestamp_ntz),
        "bad_hours": is_unparseable("total_hours", parse_number)
        | is_unparseable("billed_hours", parse_number),
    }
    keyed = staged_rows.withColumn("number", fill_missing(col("ticket_number"), None))
    counts_per_ticket = keyed.groupBy("export_id", "number").agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )
    first_exports = (
        keyed.dropna(subset="number")
        .groupBy("number")
        .agg(F.min("export_id").alias("first_id"))
    )

    duplicate_count = when(col("number").isNotNull(), col("row_count") - 1).otherwise(0)
    previously_seen_count = when(
        col("first_id") < col("export_id"), col("row_count")
    ).otherwise(0)
    return (
        attach(counts_per_ticket, first_exports, ["number"], "left")
        .groupBy("export_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", *checks)),
            F.sum(duplicate_count).alias("repeated_in_export"),
            F.sum(previously_seen_count).alias("seen_in_earlier_export"),
        )
    )


def find_ignored_corrections(staged_rows: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one row per ticket and field whose stored value differs from the ticket's latest staged export."""
    valid_rows = clean_text(staged_rows).filter(col("ticket_number").isNotNull())
    latest = keep_last_versions(valid_rows, ["export_id", "row_no"])
    exported = latest.select(
        "ticket_number", "export_id", struct(*MONITORED_FIELDS).alias("exported")
    )
    comparisons = [
        struct(
            lit(field).alias("field"),
            col(field).alias("stored_value"),
            col("exported")[field].alias("exported_value"),
        )
        for field in MONITORED_FIELDS
    ]
    return (
        tickets.select("ticket_number", *MONITORED_FIELDS)
        .join(exported, "ticket_number")
        .select("ticket_number", inline(array(*comparisons)), "export_id")
        .filter(~col("stored_value").eqNullSafe(col("exported_value")))
    )


def find_account_name_variants(tickets: DataFrame) -> DataFrame:
    """Find account names that differ only in case, spacing or punctuation, with their most common spelling."""
    variants = tickets.groupBy("account").agg(count("*").alias("ticket_count"))
    variants = variants.withColumn("name_key", normalize_name(col("account")))
    name_groups = variants.groupBy("name_key").agg(
        F.min(struct(-col("ticket_count"), "account"))["account"].alias("main_account"),
        F.sum("ticket_count").alias("group_ticket_count"),
        count_if(col("name_key") != "").alias("spellings"),
    )
    return attach(
        variants, name_groups.filter(col("spellings") > 1), ["name_key"]
    ).select(
        "account", "name_key", "main_account", "ticket_count", "group_ticket_count"
    )


def audit_hours_logging(tickets: DataFrame) -> DataFrame:
    """Report how consistently each contact logs time, with the exact median of their positive logged hours."""
    worked, billed = (
        nanvl(field, lit(0.0)) for field in ("total_hours", "billed_hours")
    )
    by_hours = tickets.groupBy(
        extract_primary_contact(col("resources")).alias("contact"),
        worked.alias("hours"),
    )
    histogram = checkpoint(
        by_hours.agg(
            count("*").alias("tickets"), count_if(billed > worked).alias("over")
        )
    )

    logged_count = when(col("hours") > 0, col("tickets")).otherwise(0)
    totals = histogram.groupBy("contact").agg(F.sum(logged_count).alias("logged"))
    cumulative = SkewAwareGroups.of(histogram, ["contact"]).running_totals(
        ["hours"], logged_so_far=logged_count
    )

    midpoint = nullif(col("logged"), lit(0)) / 2
    running_count = col("logged_so_far")
    lower_median = F.min(when(running_count >= midpoint, col("hours")))
    upper_median = F.min(when(running_count > midpoint, col("hours")))
    return (
        attach(cumulative, totals, ["contact"])
        .groupBy("contact")
        .agg(
            F.sum("tickets").alias("ticket_count"),
            F.sum(logged_count).alias("logged_count"),
            (F.sum(logged_count) / F.sum("tickets")).alias("logged_share"),
            F.sum("over").alias("overbilled_count"),
            (lower_median / 2 + upper_median / 2).alias("median_hours"),
        )
    )
