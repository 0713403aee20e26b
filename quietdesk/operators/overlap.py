"""Analyze overlap between patterns that share tickets.

A ticket can belong to one pattern of each type, so one problem often shows up three times. Overlap is
derived from each ticket's three group keys, which avoids a self-join of an account's patterns.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial, reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from quietdesk.functions.numbers import safe_sum
from quietdesk.operators.components import connected_components
from quietdesk.operators.members import get_pattern_members
from quietdesk.operators.patterns import (
    DEFAULT_TOP_N,
    MIN_SIGNIFICANT_TICKETS,
    account_totals,
    group_keys,
    explode_memberships,
    significant_patterns,
)
from quietdesk.operators.skew import (
    SkewAwareGroups,
    attach,
    top_per_group,
    cumulative_window,
)
from quietdesk.runtime.scratch import materialize
from quietdesk.schemas import (
    IMPACT_COLUMN,
    LONG,
    PATTERN_KEY,
    PATTERN_KEY_SCHEMA,
    PATTERN_TYPES,
    RECURRING_ISSUE,
    REPEAT_CONTACT,
    SAME_DAY_BURST,
    schema,
)

_COUNT_COLUMN_BY_TYPE = {
    RECURRING_ISSUE: "recurring_tickets",
    REPEAT_CONTACT: "contact_tickets",
    SAME_DAY_BURST: "burst_tickets",
}
_COVER_SCHEMA = schema(PATTERN_KEY_SCHEMA, new_tickets=LONG)
_COVER_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(PATTERN_KEY, pa.string()) | {"new_tickets": pa.int64()}
)


def pattern_overlap(tickets: DataFrame) -> DataFrame:
    """Return overlapping pairs of significant patterns with their shared ticket count and Jaccard index."""
    return _compute_overlap(tickets, significant_patterns(tickets))


def noise_profile(tickets: DataFrame) -> DataFrame:
    """Compute the share of each account's distinct tickets that belong to a significant pattern."""
    patterns = significant_patterns(tickets)
    counts_by_type = patterns.groupBy("account").agg(
        count("*").alias("pattern_count"),
        *(
            F.sum(when(col("pattern_type") == pattern_type, col("ticket_count"))).alias(
                name
            )
            for pattern_type, name in _COUNT_COLUMN_BY_TYPE.items()
        ),
    )
    members = get_pattern_members(tickets, patterns, "ticket_number")
    covered = members.groupBy("account").agg(
        count_distinct("ticket_number").alias("covered_tickets")
    )
    return (
        account_totals(tickets)
        .withColumnRenamed("account_ticket_count", "ticket_count")
        .join(counts_by_type, "account", "left")
        .join(covered, "account", "left")
        .fillna(0)
        .withColumn("covered_share", col("covered_tickets") / col("ticket_count"))
    )


def net_impact(tickets: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Compute each account's estimated impact before (gross) and after (net) removing double counting.

    A pattern's impact is split evenly across its tickets, and only each ticket's largest share is counted.
    Negative estimates are clamped to 0.
    """
    impact = greatest(col(IMPACT_COLUMN), lit(0))
    gross = recommendations.groupBy("account").agg(
        count("*").alias("recommendation_count"), safe_sum(impact).alias("gross_impact")
    )
    shares = recommendations.select(
        *PATTERN_KEY, (impact / col("ticket_count")).alias("share")
    )
    net = (
        attach(explode_memberships(tickets, "ticket_number"), shares, PATTERN_KEY)
        .groupBy("account", "ticket_number")
        .agg(F.max("share").alias("share"))
        .groupBy("account")
        .agg(count("*").alias("covered_tickets"), F.sum("share").alias("net_impact"))
    )
    return gross.join(net, "account")


def pattern_families(tickets: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Cluster significant patterns into families, each a review topic represented by its largest pattern.

    Families are connected components. Two patterns have an edge if they share at least a ``min_overlap``
    fraction of the smaller one's tickets.
    """
    patterns = significant_patterns(tickets)
    edges = _compute_overlap(tickets, patterns).filter(
        col("shared_count") >= least("count_a", "count_b") * min_overlap
    )
    components = connected_components(
        edges.select(
            "account",
            _node_id("type_a", "key_a").alias("node"),
            _node_id("type_b", "key_b").alias("other"),
        )
    )
    labelled = materialize(
        patterns.withColumn("node", _node_id("pattern_type", "group_key"))
        .join(components, ["account", "node"], "left")
        .select(
            *PATTERN_KEY, "ticket_count", coalesce("component", "node").alias("family")
        ),
        "families",
    )

    family_key = ["account", "family"]
    lead_pattern = F.min(struct(-col("ticket_count"), "pattern_type", "group_key"))
    family_leads = labelled.groupBy(*family_key).agg(
        lead_pattern["pattern_type"].alias("lead_type"),
        lead_pattern["group_key"].alias("lead_key"),
        count("*").alias("family_patterns"),
    )
    members = attach(
        explode_memberships(tickets, "ticket_number"), labelled, PATTERN_KEY
    )
    family_sizes = members.groupBy(*family_key).agg(
        count_distinct("ticket_number").alias("family_tickets")
    )
    return attach(
        labelled, family_leads.join(family_sizes, family_key), family_key
    ).drop("ticket_count", "family")


def pattern_cover(tickets: DataFrame, max_picks: int = DEFAULT_TOP_N) -> DataFrame:
    """Select up to ``max_picks`` patterns per account using greedy set cover over its tickets.

    Each step picks the pattern with the most uncovered tickets, provided it has at least
    ``MIN_SIGNIFICANT_TICKETS`` of them. Ties are broken by ascending pattern key.
    """
    patterns = significant_patterns(tickets)
    sizes = patterns.groupBy("account").agg(F.sum("ticket_count").alias("size"))
    account_groups = SkewAwareGroups.of(
        get_pattern_members(tickets, patterns, "ticket_number"), ["account"], sizes
    )

    def apply_local_cover(members: DataFrame) -> DataFrame:
        return members.groupBy("account").applyInArrow(
            lambda table: _greedy_cover_local(table, max_picks), _COVER_SCHEMA
        )

    picks = account_groups.apply(
        apply_local_cover, partial(_greedy_cover_distributed, max_picks=max_picks)
    ).union()
    # Marginal gains never increase, so sorting by gain restores the selection order.
    ranked_picks = top_per_group(
        picks, ["account"], _cover_order(), max_picks, "pick_no"
    )
    covered_count = F.sum("new_tickets").over(
        cumulative_window(["account"], ["pick_no"])
    )
    return ranked_picks.select(
        "account",
        "pick_no",
        "pattern_type",
        "group_key",
        "new_tickets",
        covered_count.alias("covered_tickets"),
    )


def _compute_overlap(tickets: DataFrame, patterns: DataFrame) -> DataFrame:
    keyed = tickets.select(
        "account",
        *(key.alias(pattern_type) for pattern_type, key in group_keys().items()),
    )
    pair_structs = [
        struct(
            lit(a).alias("type_a"),
            keyed[a].alias("key_a"),
            lit(b).alias("type_b"),
            keyed[b].alias("key_b"),
        )
        for a, b in combinations(PATTERN_TYPES, 2)
    ]
    pairs = keyed.select("account", inline(array(*pair_structs))).dropna()
    overlap = pairs.groupBy(*pairs.columns).agg(count("*").alias("shared_count"))
    for side in "ab":
        key = (f"type_{side}", "account", f"key_{side}")
        overlap = attach(
            overlap,
            patterns.select(*PATTERN_KEY, "ticket_count").toDF(*key, f"count_{side}"),
            key,
        )
    union_count = col("count_a") + col("count_b") - col("shared_count")
    return overlap.select(
        *pairs.columns,
        "count_a",
        "count_b",
        "shared_count",
        (col("shared_count") / union_count).alias("jaccard"),
    )


def _node_id(pattern_type: str, group_key: str) -> Column:
    return concat_ws("|", pattern_type, group_key)


def _cover_order() -> list[Column]:
    return [desc("new_tickets"), asc("pattern_type"), asc("group_key")]


def _greedy_cover_local(members: pa.Table, max_picks: int) -> pa.Table:
    """Run greedy set cover in memory for a single non-skewed account."""
    uncovered = defaultdict(set)
    for *pattern, ticket_number in zip(
        *(members[column].to_pylist() for column in (*PATTERN_KEY, "ticket_number"))
    ):
        uncovered[tuple(pattern)].add(ticket_number)
    picks = []
    while uncovered and len(picks) < max_picks:
        best_pattern, newly_covered = min(
            uncovered.items(), key=lambda item: (-len(item[1]), item[0])
        )
        picks.append(
            dict(zip(PATTERN_KEY, best_pattern), new_tickets=len(newly_covered))
        )
        candidates = (
            (pattern, ticket_numbers - newly_covered)
            for pattern, ticket_numbers in uncovered.items()
        )
        uncovered = {
            pattern: remaining
            for pattern, remaining in candidates
            if len(remaining) >= MIN_SIGNIFICANT_TICKETS
        }
    return pa.Table.from_pylist(picks, _COVER_ARROW_SCHEMA)


def _greedy_cover_distributed(uncovered: DataFrame, max_picks: int) -> DataFrame:
    """Run distributed greedy set cover for skewed accounts. May return more than ``max_picks`` per account.

    Patterns of the same type are disjoint, so each iteration picks the top-ranked pattern and all those
    after it, stopping at the first pattern of a different type.
    """
    pick_batches: list[DataFrame] = []
    while True:
        uncovered = materialize(uncovered, "uncovered")
        gains = uncovered.groupBy(*PATTERN_KEY).agg(count("*").alias("new_tickets"))
        gains = gains.filter(col("new_tickets") >= MIN_SIGNIFICANT_TICKETS)
        candidates = top_per_group(
            gains, ["account"], _cover_order(), max_picks, "place"
        )
        window = cumulative_window(["account"], ["place"])
        is_same_type = F.min("pattern_type").over(window) == F.max("pattern_type").over(
            window
        )
        picks = materialize(
            candidates.withColumn("taken", is_same_type)
            .filter("taken")
            .select(*gains.columns),
            "picks",
        )
        pick_batches.append(picks)

        all_picks = reduce(DataFrame.unionByName, pick_batches)
        pending_accounts = (
            all_picks.groupBy("account").count().filter(col("count") < max_picks)
        )
        pending_accounts = materialize(
            pending_accounts.join(picks, "account", "left_semi"), "unfinished"
        )
        if pending_accounts.isEmpty():
            return all_picks
        covered = attach(uncovered, picks, PATTERN_KEY, "left_semi")
        remaining = attach(uncovered, pending_accounts, ["account"], "left_semi")
        uncovered = remaining.join(covered, "ticket_number", "left_anti")
