"""Detect tickets resubmitted under a new number, which inflate pattern counts.

The search is exact. Tickets are partitioned into bounded-size *tiles* so that every candidate pair shares
a tile, and each tile is compared within one task (see ``shingles``). Only normalized descriptions are
shuffled, never shingles or candidate pairs.

Small accounts share tiles. A large account gets one tile per *window* of two adjacent time slots.
Oversized windows are split into blocks, with one tile per pair of blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from quietdesk.operators import shingles
from quietdesk.operators.components import connected_components
from quietdesk.operators.shingles import MatchRule
from quietdesk.operators.skew import attach, first_per_group, get_max_group_rows
from quietdesk.runtime.scratch import materialize

RESUBMISSION_RULE = MatchRule()

# For tile sizing, a ticket counts as one row per this many bytes of normalized text, with a minimum of one.
_BYTES_PER_ROW = 200
# Maximum size of a small account as a fraction of tile capacity. Also the average fill of shared tiles.
_SMALL_FRACTION = 0.25
# Exact duplicates of one text count as a burst if they exceed this fraction of tile capacity.
_BURST_FRACTION = 0.01


def near_duplicates(
    tickets: DataFrame, rule: MatchRule = RESUBMISSION_RULE
) -> DataFrame:
    """Return each ticket that matches an earlier one, with one such match and their exact ``similarity``.

    At any input size, ``duplicate_of`` is only guaranteed to be an earlier match, not the most similar one.
    Use ``find_duplicate_groups`` to get a single original ticket for a chain of matches.
    """
    matches = _compare_within_tiles(
        materialize(shingles.normalize_descriptions(tickets, rule), "wordings"), rule
    ).dropna(subset="duplicate_of")
    best_matches = first_per_group(
        matches.filter(~col("is_copy")),
        ["ticket_number"],
        [desc("similarity"), "duplicate_of"],
    )
    return best_matches.unionByName(matches.filter("is_copy")).select(
        "ticket_number", "account", "duplicate_of", "similarity"
    )


def find_duplicate_groups(
    tickets: DataFrame, rule: MatchRule = RESUBMISSION_RULE
) -> DataFrame:
    """Group transitively matching tickets and return each with its group's earliest ticket and size."""
    normalized = materialize(shingles.normalize_descriptions(tickets, rule), "wordings")
    edges = _compare_within_tiles(normalized, rule).select(
        "account", col("ticket_number").alias("node"), col("root").alias("other")
    )
    components = connected_components(edges).withColumnRenamed("node", "ticket_number")
    labelled = attach(
        normalized.drop("wording", "slot"),
        components,
        ["account", "ticket_number"],
        "left",
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "ticket_number")),
        "labelled",
    )
    groups = labelled.groupBy("component").agg(
        F.min(struct("created", "ticket_number"))["ticket_number"].alias(
            "original_ticket"
        ),
        count("*").alias("group_size"),
    )
    return attach(labelled, groups.filter(col("group_size") > 1), ["component"]).select(
        "ticket_number", "account", "original_ticket", "group_size"
    )


def _compare_within_tiles(normalized: DataFrame, rule: MatchRule) -> DataFrame:
    """Compare the tickets within each tile and return ``shingles.COMPARISON_SCHEMA`` rows."""
    limit = get_max_group_rows(normalized.sparkSession)
    account_sizes = materialize(
        normalized.groupBy("account").agg(_size_weighted_row_count().alias("rows")),
        "account-sizes",
    )
    is_large = col("rows") > limit * _SMALL_FRACTION
    num_large_accounts, small_account_rows = account_sizes.agg(
        count_if(is_large), F.sum(when(~is_large, col("rows")))
    ).first()
    num_shared_tiles = max(
        math.ceil((small_account_rows or 0) / (limit * _SMALL_FRACTION)), 1
    )

    def compare_tiles(tiled: DataFrame) -> DataFrame:
        return tiled.groupBy("tile").applyInArrow(
            lambda tile: shingles.find_matches(tile, rule), shingles.COMPARISON_SCHEMA
        )

    if not num_large_accounts:
        return materialize(
            compare_tiles(_tile_by_account(normalized, num_shared_tiles)), "matches"
        )
    large_accounts = materialize(
        account_sizes.filter(is_large).select("account"), "large-accounts"
    )
    candidates, burst_matches = _collapse_bursts(
        attach(normalized, large_accounts, ["account"], "left_semi"), limit
    )
    tiled = _tile_by_account(
        attach(normalized, large_accounts, ["account"], "left_anti"), num_shared_tiles
    )
    return materialize(
        compare_tiles(tiled.unionByName(_tile_by_time_window(candidates, limit))).union(
            burst_matches
        ),
        "matches",
    )


def _tile_by_account(normalized: DataFrame, num_tiles: int) -> DataFrame:
    """Hash-partition tickets by account into ``num_tiles`` tiles."""
    tile = pmod(xxhash64("account"), lit(num_tiles))
    return normalized.withColumns({"tile": tile, "seeks": lit(True), "home": lit(True)})


def _tile_by_time_window(normalized: DataFrame, limit: int) -> DataFrame:
    """Assign each ticket to the tiles of its own time slot and the next one.

    A ticket probes for earlier matches (``seeks``) only in its own slot.
    """
    window, block, partner, num_blocks = map(
        col, ("window", "block", "partner", "blocks")
    )
    df = normalized.withColumn("window", explode(array("slot", col("slot") + 1)))
    required_blocks = least(ceil(2 * _size_weighted_row_count() / limit), count("*"))
    block_counts = df.groupBy("account", "window").agg(required_blocks.alias("blocks"))
    df = attach(
        df,
        materialize(block_counts.filter(num_blocks > 2), "cut-windows"),
        ["account", "window"],
        "left",
    )
    df = df.fillna({"blocks": 2}).withColumn(
        "block", pmod(xxhash64("wording"), num_blocks)
    )
    df = df.withColumn("partner", explode(sequence(lit(0), num_blocks - 1))).filter(
        partner != block
    )
    is_probe = window == col("slot")
    return df.select(
        *normalized.columns,
        xxhash64(
            "account", window, least(block, partner), greatest(block, partner)
        ).alias("tile"),
        is_probe.alias("seeks"),
        (is_probe & (partner == (block + 1) % num_blocks)).alias("home"),
    )


def _collapse_bursts(normalized: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Reduce each burst of exact duplicates to its first and last ticket.

    Returns the tickets left to compare, and ``shingles.COMPARISON_SCHEMA`` rows for the removed tickets.
    """
    burst_key = ["account", "slot", "digest"]
    sort_key = struct("created", "ticket_number")
    df = normalized.withColumn("digest", unhex(md5("wording")))
    sizes = df.groupBy(*burst_key).agg(
        _size_weighted_row_count().alias("rows"), count("*").alias("tickets")
    )
    bursts = materialize(
        sizes.filter((col("rows") > limit * _BURST_FRACTION) & (col("tickets") > 2)),
        "floods",
    )
    burst_tickets = attach(df, bursts, burst_key, "left_semi")
    burst_bounds = burst_tickets.groupBy(*burst_key).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    df = attach(df, materialize(burst_bounds, "flood-ends"), burst_key, "left")
    is_interior = (sort_key > col("first")) & (sort_key < col("last"))
    original_ticket = col("first.ticket_number")
    duplicates = df.filter(is_interior & (col("ticket_number") != original_ticket))
    return (
        df.filter(~is_interior.eqNullSafe(True)).select(normalized.columns),
        duplicates.select(
            "ticket_number",
            "account",
            original_ticket,
            lit(1.0),
            original_ticket,
            lit(True),
        ),
    )


def _size_weighted_row_count() -> Column:
    return F.sum(greatest(octet_length("wording") / _BYTES_PER_ROW, lit(1.0)))
