"""Detect, score and rank patterns: groups of tickets within an account that share a grouping key.

* ``recurring_issue``: same issue type.
* ``repeat_contact``: same primary technician.
* ``same_day_burst``: same creation date.

Logged hours are excluded from all scores because technicians don't record them reliably.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    nullif,
    when,
)

from quietdesk.functions.numbers import round_exactly
from quietdesk.functions.text import extract_primary_contact
from quietdesk.functions.times import elapsed
from quietdesk.operators.skew import attach, prefilter_by_keys, rank, top_per_group
from quietdesk.runtime.scratch import materialize
from quietdesk.runtime.session import is_broadcastable
from quietdesk.schemas import (
    MULTIPLE_ISSUES,
    PATTERN_KEY,
    PATTERN_TYPES,
    RECURRING_ISSUE,
    REPEAT_CONTACT,
    SAME_DAY_BURST,
)

# Minimum ticket counts for a pattern, a same-day burst, and a significant pattern (one worth a model call).
MIN_PATTERN_TICKETS = 2
MIN_BURST_TICKETS = 3
MIN_SIGNIFICANT_TICKETS = 3

# Default number of patterns per review.
DEFAULT_TOP_N = 20

SCORE_COLUMNS = (
    "ticket_count",
    "unique_contacts",
    "cluster_age_days",
    "recurrence_rate",
    "account_noise_ratio",
)


def group_keys() -> dict[str, Column]:
    """Return the group key expression for each pattern type; null if the issue type, contact or date is missing."""
    return {
        RECURRING_ISSUE: nullif(col("issue_type"), lit("")),
        REPEAT_CONTACT: nullif(extract_primary_contact(col("resources")), lit("")),
        SAME_DAY_BURST: col("created").cast("date").cast("string"),
    }


def min_tickets() -> Column:
    """Return the minimum ticket count for a pattern of the row's ``pattern_type``."""
    return when(col("pattern_type") == SAME_DAY_BURST, MIN_BURST_TICKETS).otherwise(
        MIN_PATTERN_TICKETS
    )


def is_pattern() -> Column:
    return col("ticket_count") >= min_tickets()


def is_significant() -> Column:
    return col("ticket_count") >= MIN_SIGNIFICANT_TICKETS


def pattern_issue_type() -> Column:
    """Return the pattern's issue type, used for display, caching and comparison with history."""
    return when(col("pattern_type") == RECURRING_ISSUE, col("group_key")).otherwise(
        MULTIPLE_ISSUES
    )


def pattern_order() -> list[Column]:
    """Return the sort order: descending ticket and contact counts, with the pattern key as tiebreaker."""
    return [desc("ticket_count"), desc("unique_contacts"), *map(asc, PATTERN_KEY)]


def explode_memberships(
    tickets: DataFrame, *columns: str, types: Sequence[str] = PATTERN_TYPES
) -> DataFrame:
    """Return the pattern key and ``columns`` for each (ticket, group) pair, regardless of group size."""
    keys = group_keys()
    keyed = tickets.select(
        "account",
        *columns,
        *(keys[pattern_type].alias(pattern_type) for pattern_type in types),
    )
    memberships = keyed.unpivot(
        ["account", *columns], list(types), "pattern_type", "group_key"
    )
    return memberships.filter(col("group_key").isNotNull()).select(
        *PATTERN_KEY, *columns
    )


def group_sizes(tickets: DataFrame, types: Sequence[str] = PATTERN_TYPES) -> DataFrame:
    """Return the key and ``ticket_count`` of every group, including those below the pattern threshold."""
    return (
        explode_memberships(tickets, types=types)
        .groupBy(*PATTERN_KEY)
        .agg(count("*").alias("ticket_count"))
    )


def significant_patterns(tickets: DataFrame) -> DataFrame:
    """Return the key and ``ticket_count`` of every significant pattern, materialized for downstream joins."""
    return materialize(group_sizes(tickets).filter(is_significant()), "pattern-sizes")


def account_totals(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy("account").agg(count("*").alias("account_ticket_count"))


def cluster_stats(
    tickets: DataFrame, types: Sequence[str] = PATTERN_TYPES
) -> DataFrame:
    """Return every pattern with the scores that depend only on its own tickets."""
    return merge_partial_aggregates(
        compute_partial_aggregates(
            explode_memberships(tickets, "resources", "created", types=types)
        )
    )


def compute_partial_aggregates(members: DataFrame) -> DataFrame:
    """Aggregate each group's tickets by resource list. The result can be updated incrementally from a stream."""
    return members.groupBy(*PATTERN_KEY, "resources").agg(
        count("*").alias("ticket_count"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )


def merge_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per pattern.

    ``unique_contacts`` counts distinct resource lists, not people. ``cluster_age_days`` is the number of
    whole days between the first and last ticket, and ``recurrence_rate`` is tickets per week over that span
    (at least one day). Both are null if no ticket has a creation date.
    """
    patterns = partial_aggregates.groupBy(*PATTERN_KEY).agg(
        F.sum("ticket_count").alias("ticket_count"),
        count("*").alias("unique_contacts"),
        elapsed(F.min("first_created"), F.max("last_created"), timedelta(days=1)).alias(
            "cluster_age_days"
        ),
    )
    age_days = col("cluster_age_days")
    weeks = when(age_days == 0, 1).otherwise(age_days) / 7
    return patterns.filter(is_pattern()).select(
        *PATTERN_KEY,
        pattern_issue_type().alias("issue_type"),
        "ticket_count",
        "unique_contacts",
        "cluster_age_days",
        round_exactly(col("ticket_count") / weeks, 2).alias("recurrence_rate"),
    )


def with_noise_ratio(patterns: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``account_noise_ratio``, the pattern's share of its account's tickets."""
    ratio = round_exactly(col("ticket_count") / col("account_ticket_count"), 3)
    return attach(patterns, totals, ["account"]).select(
        *patterns.columns, ratio.alias("account_noise_ratio")
    )


def detect_patterns(
    tickets: DataFrame, types: Sequence[str] = PATTERN_TYPES
) -> DataFrame:
    """Return every pattern in ``tickets`` with its issue type and all scores."""
    return with_noise_ratio(cluster_stats(tickets, types), account_totals(tickets))


def get_top_patterns(tickets: DataFrame, top: int | None = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``top`` patterns with their scores and ``rank``, or all patterns if ``top`` is None."""
    if top is None or is_broadcastable(tickets):
        return rank(detect_patterns(tickets), pattern_order(), top)
    candidate_totals = _get_candidate_account_totals(tickets, top)
    stats = cluster_stats(prefilter_by_keys(tickets, candidate_totals, ["account"]))
    return rank(with_noise_ratio(stats, candidate_totals), pattern_order(), top)


def get_top_patterns_per_account(
    tickets: DataFrame, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top`` patterns per account, so that large accounts don't crowd out small ones."""
    return top_per_group(
        detect_patterns(tickets), ["account"], pattern_order(), top, "rank"
    )


def pattern_changes(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Return the patterns that ``added`` tickets create or grow, making their cached responses stale."""
    added = materialize(explode_memberships(added), "added-members")
    members = explode_memberships(
        prefilter_by_keys(existing, added, ["account"])
    ).withColumn("is_added", lit(False))
    members = members.unionByName(added.withColumn("is_added", lit(True)))
    groups = members.groupBy(*PATTERN_KEY).agg(
        count("*").alias("ticket_count"), count_if("is_added").alias("added_count")
    )
    previous_count = col("ticket_count") - col("added_count")
    return groups.filter(is_pattern() & (col("added_count") > 0)).withColumns(
        {
            "change": when(previous_count < min_tickets(), "new").otherwise("grown"),
            "became_significant": is_significant()
            & (previous_count < MIN_SIGNIFICANT_TICKETS),
        }
    )


def _get_candidate_account_totals(tickets: DataFrame, top: int) -> DataFrame:
    """Return ticket totals for the accounts that could have a ``top`` pattern, usually a small minority.

    The largest accounts' recurring issues give a lower bound on the size of a ``top`` pattern. Accounts
    whose total ticket count is below that bound can be pruned.
    """
    totals = account_totals(tickets)
    top_accounts = rank(totals, [desc("account_ticket_count"), "account"], top)
    issue_counts = group_sizes(
        tickets.join(top_accounts, "account", "left_semi"), [RECURRING_ISSUE]
    )
    top_issues = rank(issue_counts, [desc("ticket_count"), *PATTERN_KEY], top)
    lower_bound = top_issues.agg(
        F.max(when(col("rank") == top, col("ticket_count")))
    ).scalar()
    is_candidate = col("account_ticket_count") >= coalesce(lower_bound, lit(0))
    return materialize(totals.filter(is_candidate), "contenders")
