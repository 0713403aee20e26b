"""Pattern membership, represented as one row per ticket because pattern size is unbounded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    inline,
    isnull,
    sort_array,
    struct,
    when,
    zip_with,
)

from quietdesk.operators.patterns import is_pattern, explode_memberships
from quietdesk.operators.skew import (
    SkewAwareGroups,
    attach,
    collect_ordered_list,
    prefilter_by_keys,
    top_per_group,
    group_window,
)
from quietdesk.runtime.scratch import checkpoint
from quietdesk.schemas import PATTERN_KEY, RECURRING_ISSUE


def member_order() -> list[Column]:
    """Return the member sort order: oldest first, nulls last, with ties broken by ticket number."""
    return [asc_nulls_last("created"), asc("ticket_number")]


def get_pattern_members(
    tickets: DataFrame, patterns: DataFrame, *columns: str
) -> DataFrame:
    """Return the pattern key and ``columns`` for every ticket that belongs to one of ``patterns``."""
    members = explode_memberships(
        prefilter_by_keys(tickets, patterns, ["account"]), *columns
    )
    return attach(members, patterns.select(*PATTERN_KEY), PATTERN_KEY, "left_semi")


def numbered_members(tickets: DataFrame, *columns: str) -> DataFrame:
    """Return every pattern's tickets with ``columns`` and their chronological ``position``."""
    groups = SkewAwareGroups.of(
        explode_memberships(tickets, "ticket_number", "created", *columns), PATTERN_KEY
    )
    return _drop_small_groups(
        groups, count("*").over(group_window(PATTERN_KEY))
    ).numbered(member_order(), "position")


def count_by_label(members: DataFrame) -> DataFrame:
    """Count each group's tickets by ``label``: the sub-issue type for recurring issues, otherwise the issue type."""
    is_recurring_issue = col("pattern_type") == RECURRING_ISSUE
    label = when(is_recurring_issue, col("sub_issue_type")).otherwise(col("issue_type"))
    return members.groupBy(*PATTERN_KEY, label.alias("label")).agg(
        count("*").alias("label_count")
    )


def breakdown(tickets: DataFrame) -> DataFrame:
    """Return each pattern's ``count_by_label`` rows with a ``position``, ranked by descending count."""
    counts = checkpoint(
        count_by_label(explode_memberships(tickets, "issue_type", "sub_issue_type"))
    )
    patterns = _drop_small_groups(
        SkewAwareGroups.of(counts, PATTERN_KEY),
        F.sum("label_count").over(group_window(PATTERN_KEY)),
    )
    return patterns.numbered([desc("label_count"), "label"], "position")


def paginate_ticket_numbers(
    tickets: DataFrame, patterns: DataFrame | None = None
) -> SkewAwareGroups:
    """Split the sorted ``ticket_numbers`` of ``patterns`` (default: all patterns) into bounded-size pages."""
    if patterns is not None:
        return _group_members(tickets, patterns).paginate(
            ["ticket_number"], "ticket_numbers"
        )
    groups = SkewAwareGroups.of(
        explode_memberships(tickets, "ticket_number"), PATTERN_KEY
    )
    return _drop_small_groups(
        groups.paginate(["ticket_number"], "ticket_numbers"),
        array_size("ticket_numbers"),
    )


def paginate_dated_ticket_numbers(
    tickets: DataFrame, patterns: DataFrame
) -> SkewAwareGroups:
    """Like ``paginate_ticket_numbers``, with a parallel ``times`` array of ticket creation timestamps."""

    def pack_member(members: DataFrame) -> DataFrame:
        return members.withColumn("member", struct("ticket_number", "created"))

    def unzip_members(pages: DataFrame) -> DataFrame:
        array_columns = {
            "ticket_numbers": col("members.ticket_number"),
            "times": col("members.created"),
        }
        return pages.withColumns(array_columns).drop("members")

    members = _group_members(tickets, patterns, "created").apply(
        pack_member, pack_member
    )
    return members.paginate(["member"], "members").apply(unzip_members, unzip_members)


def explode_member_pages(
    dated_pages: SkewAwareGroups, patterns: DataFrame
) -> DataFrame:
    """Explode the pages of ``patterns`` into rows of pattern key, ``ticket_number`` and ``created``."""
    pages = attach(
        dated_pages.union(), patterns.select(*PATTERN_KEY), PATTERN_KEY, "left_semi"
    )
    members = inline(arrays_zip("ticket_numbers", "times"))
    return pages.select(*PATTERN_KEY, members.alias("ticket_number", "created"))


def collect_ticket_numbers(dated_pages: SkewAwareGroups) -> DataFrame:
    """Collect each pattern's ``ticket_numbers`` into a single array in chronological order.

    The array grows with the pattern size; use ``explode_member_pages`` to get the same tickets as rows.
    """

    def build_sort_key(created: Column, ticket_number: Column) -> Column:
        return struct(
            isnull(created).alias("undated"),
            created.alias("created"),
            ticket_number.alias("number"),
        )

    def zip_members(pages: DataFrame) -> DataFrame:
        return pages.withColumn(
            "members", zip_with("times", "ticket_numbers", build_sort_key)
        )

    merged_pages = dated_pages.apply(zip_members, zip_members).join_pages("members")
    return merged_pages.select(
        *PATTERN_KEY, sort_array("members")["number"].alias("ticket_numbers")
    )


def collect_oldest_ticket_numbers(members: DataFrame, limit: int) -> DataFrame:
    """Collect the ``ticket_numbers`` of each pattern's oldest ``members``, up to ``limit`` per pattern."""
    oldest = top_per_group(members, PATTERN_KEY, member_order(), limit, "position")
    return oldest.groupBy(*PATTERN_KEY).agg(
        collect_ordered_list("position", "ticket_number").alias("ticket_numbers")
    )


def _group_members(
    tickets: DataFrame, patterns: DataFrame, *columns: str
) -> SkewAwareGroups:
    members = get_pattern_members(tickets, patterns, "ticket_number", *columns)
    return SkewAwareGroups.of(
        members, PATTERN_KEY, sizes=patterns.withColumnRenamed("ticket_count", "size")
    )


def _drop_small_groups(
    groups: SkewAwareGroups, ticket_count: Column
) -> SkewAwareGroups:
    """Drop groups below the minimum pattern size. Hot groups always qualify, so they are not filtered."""
    with_counts = groups.ordinary.withColumn("ticket_count", ticket_count)
    return replace(
        groups, ordinary=with_counts.filter(is_pattern()).drop("ticket_count")
    )
