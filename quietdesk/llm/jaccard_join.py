"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Sets with too many unshared shingles are pruned. For most, checking a subset of their shingles is enough
   (``shingle_screen``); for the rest, all shingles are counted (``shingle_sets``).
2. The remaining sets are indexed by token-combination prefixes (``prefix_signatures``).
3. The set with the lowest rarity becomes each signature's leader, and the sets of all signatures sharing a
   leader form a neighbourhood. Every similar pair falls within at least one neighbourhood.
4. Neighbourhoods are verified in tiles of bounded size, using matrix multiplication.

Candidate pairs are never materialised as rows. When only connected components are needed, members that match
their leader are not compared with each other, so a large cluster of near-duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    stack,
    when,
)

from quietdesk.llm.columns import document_key, select_rows_by_key, unique_column_name
from quietdesk.llm.prefix_signatures import SIGNATURE_SCHEMA, PrefixScheme
from quietdesk.llm.shingle_sets import summarize_shingle_sets, linkable_sets
from quietdesk.operators.components import single_graph_components
from quietdesk.operators.skew import attach
from quietdesk.runtime.scratch import materialize

# When sizing blocks, each set counts as at least this many tokens, which also bounds the rows per tile.
_MIN_WEIGHT = 512
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Holds the candidates of a similarity join, and derives links (similar pairs) and connected components."""

    docs: DataFrame
    threshold: Fraction
    tokens_per_block: int
    described: DataFrame
    sets: DataFrame
    neighbours: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *,
        shingle_words: int = 5,
        threshold: float = 0.8,
        class_limits: Sequence[int] = (64, 4096),
        tokens_per_block: int = 1 << 18,
    ) -> JaccardJoin:
        """Link documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

        Text is split on ASCII whitespace, and A-Z is lower-cased. A text shorter than ``shingle_words`` yields
        one shingle. A null or blank text has an empty set and no links. Each row is compared by its own text,
        even if its id is null or duplicated. ``class_limits`` and ``tokens_per_block`` affect only performance.
        """
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )
        ratio = Fraction(threshold).limit_denominator(10_000)
        summaries = summarize_shingle_sets(docs, shingle_words, ratio)
        sets = linkable_sets(docs, summaries, shingle_words, ratio)
        signatures = materialize(
            sets.mapInArrow(PrefixScheme(ratio, class_limits).sign, SIGNATURE_SCHEMA),
            "signatures",
        )
        return cls(
            docs,
            ratio,
            tokens_per_block,
            summaries,
            sets,
            materialize(_find_candidate_neighbours(signatures), "neighbours"),
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        return self._with_first().select(
            "key.doc_id",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return one full row per connected component, keeping the row with the smallest id.

        Documents are joined only to the dropped or duplicated keys, which are often few enough to broadcast.
        """
        key_col = unique_column_name(self.docs, "key")
        is_retained = col("stays")
        keys = self._with_first().groupBy(col("key").alias(key_col))
        keys = keys.agg(
            bool_or(col("key") == col("first")).alias("stays"), count("*").alias("n")
        )
        affected_keys = materialize(
            keys.filter(~is_retained | (col("n") > 1)), "surplus-keys"
        )
        docs = self.docs.withColumn(key_col, document_key())
        duplicate_keys = affected_keys.filter(is_retained).select(key_col)
        unique_docs = docs.join(
            affected_keys.select(key_col), key_col, "left_anti"
        ).drop(key_col)
        if duplicate_keys.isEmpty():
            return unique_docs
        return unique_docs.union(
            select_rows_by_key(
                docs.join(duplicate_keys, key_col, "left_semi").drop(key_col),
                document_key(),
                duplicate_keys,
            )
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and the ``set_id`` it shares with its duplicates."""
        return self.described.select(
            "key.doc_id", col("size").alias("n_shingles"), "set_id"
        )

    def links(self) -> DataFrame:
        """Return each similar pair of distinct sets once, as ``set_id`` < ``other_id``, with its ``similarity``."""
        leaders = self.neighbours.select(
            "leader", col("leader").alias("set_id")
        ).distinct()
        members = self.neighbours.unionByName(leaders).withColumn("settled", lit(False))
        members = attach(members, self.sets.select("set_id", "size"), ["set_id"])
        return self._verify(members, every_link=True).distinct()

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows linked to it, including duplicates."""
        doc_counts = (
            self.described.filter(col("size") > 0)
            .groupBy("set_id")
            .agg(count("*").alias("n"))
        )
        symmetric_edges = stack(
            lit(2), "set_id", "other_id", "other_id", "set_id"
        ).alias("set_id", "other_id")
        neighbour_counts = attach(
            self.links().select(symmetric_edges), doc_counts, ["set_id"]
        ).select("other_id", "n")
        partial_counts = doc_counts.withColumn("n", col("n") - 1).union(
            neighbour_counts
        )
        totals = partial_counts.groupBy("set_id").agg(F.sum("n").alias("n_links"))
        return (
            attach(self.membership(), totals, ["set_id"], "left")
            .select("doc_id", "n_links")
            .fillna(0, "n_links")
        )

    def _with_first(self) -> DataFrame:
        """Return each row's ``key`` and ``size``, with the smallest key in its component as ``first``."""
        components = single_graph_components(
            self._spanning_links().toDF("node", "other")
        ).toDF("set_id", "group")
        df = attach(
            self.described.select("key", "set_id", "size"),
            components,
            ["set_id"],
            "left",
        )
        df = df.withColumn("group", coalesce("group", "set_id"))
        df = attach(df, df.groupBy("group").agg(F.min("key").alias("first")), ["group"])
        return df.withColumn(
            "first", when(col("size") > 0, col("first")).otherwise(col("key"))
        )

    def _spanning_links(self) -> DataFrame:
        """Return a subset of the links that yields the same connected components as the full join."""
        leaders = self.sets.toDF("leader", "leader_size", "leader_tokens")
        pairs = attach(
            attach(self.neighbours, self.sets, ["set_id"]), leaders, ["leader"]
        )
        overlap = size(array_intersect("tokens", "leader_tokens")).cast("long")
        matches_leader = _meets_threshold(
            self.threshold, overlap, col("size") + col("leader_size")
        )
        members = materialize(
            pairs.select("leader", "set_id", "size", matches_leader.alias("settled")),
            "members",
        )
        member_links = self._verify(members, every_link=False).select(
            "set_id", "other_id"
        )
        return materialize(
            member_links.union(members.filter("settled").select("set_id", "leader")),
            "links",
        )

    def _verify(self, members: DataFrame, every_link: bool) -> DataFrame:
        """Compare each neighbourhood's ``members`` in tiles of two blocks, skipping tiles where both are ``settled``."""
        df = attach(materialize(self._blocks(members), "blocks"), self.sets, ["set_id"])
        df = df.withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
        df = df.withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        threshold = self.threshold
        return df.groupBy("leader", "low", "high").applyInArrow(
            lambda tile: _verify_tile(tile, threshold, every_link),
            "set_id long, other_id long, similarity double",
        )

    def _blocks(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``block`` in its neighbourhood, to be compared with the first ``n_partners`` blocks.

        Members not already matched to their leader (``settled`` is false) fill the first ``n_open`` blocks
        and are compared with every block.
        """
        weight = greatest("size", lit(_MIN_WEIGHT)) / self.tokens_per_block
        matches_leader, n_open, n_closed = map(col, ("settled", "n_open", "n_closed"))

        def count_blocks(condition: Column) -> Column:
            return least(
                ceil(F.sum(when(condition, weight).otherwise(0))), count_if(condition)
            )

        block_counts = members.groupBy("leader").agg(
            count_blocks(~matches_leader).alias("n_open"),
            count_blocks(matches_leader).alias("n_closed"),
            count("*").alias("n"),
        )
        joined = attach(
            members, block_counts.filter((n_open > 0) & (col("n") > 1)), ["leader"]
        )
        block = when(matches_leader, n_open + pmod("set_id", n_closed)).otherwise(
            pmod("set_id", n_open)
        )
        n_partners = when(matches_leader, n_open).otherwise(n_open + n_closed)
        return joined.select(
            "leader", "set_id", block.alias("block"), n_partners.alias("n_partners")
        )


def _find_candidate_neighbours(signatures: DataFrame) -> DataFrame:
    """Pair the ``leader`` of each neighbourhood with each of its other members (``set_id``).

    At the first signature that a similar pair shares, both sets have a ``max_partner_size`` of at least
    the smaller set's size. Rows that cannot be either side of such a pair are filtered out.
    """
    by_signature = signatures.filter(col("max_partner_size") >= col("size")).groupBy(
        "signature"
    )
    # Break rarity ties by id, so that the same sets get the same leader under every signature.
    sort_key = col("rarity").cast("double") + col("set_id") / 2.0**90
    leaders = by_signature.agg(
        min_by("set_id", sort_key).alias("leader"), F.min("size").alias("least_size")
    )
    members = attach(signatures, materialize(leaders, "leaders"), ["signature"])
    members = members.filter(
        (col("max_partner_size") >= col("least_size"))
        & (col("set_id") != col("leader"))
    )
    return members.select("leader", "set_id").distinct()


def _meets_threshold(threshold: Fraction, overlap, size_sum):
    """Return whether ``overlap / (size_sum - overlap)`` is at least ``threshold``. Accepts columns or arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _verify_tile(tile: pa.Table, threshold: Fraction, every_link: bool) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    overlap = _pairwise_intersection_sizes(tile["tokens"].combine_chunks())
    size_sum = sizes[:, None] + sizes
    adjacency = _meets_threshold(threshold, overlap, size_sum)
    left, right = (
        np.nonzero(adjacency & (ids[:, None] < ids))
        if every_link
        else _spanning_forest(adjacency)
    )
    similarity = overlap[left, right] / (size_sum - overlap)[left, right]
    return pa.table(
        {"set_id": ids[left], "other_id": ids[right], "similarity": similarity}
    )


def _pairwise_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between ``sets``. Only off-diagonal entries are meaningful."""
    _, column, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[column] > 1
    row = pc.list_parent_indices(sets).to_numpy()[is_shared]
    column = (np.cumsum(counts > 1) - 1)[column[is_shared]]
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = np.count_nonzero(counts > 1)
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        in_batch = (column >= start) & (column < start + _COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        incidence[row[in_batch], column[in_batch] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _spanning_forest(adjacency: np.ndarray) -> np.ndarray:
    """Return a spanning forest of the ``adjacency`` matrix as a ``(2, n_edges)`` array of edge endpoints."""
    unvisited = np.ones(len(adjacency), bool)
    edges = []
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier:
            node = frontier.pop()
            neighbours = np.flatnonzero(adjacency[node] & unvisited)
            unvisited[neighbours] = False
            frontier.extend(neighbours)
            edges.extend((node, neighbour) for neighbour in neighbours)
    return np.array(edges, np.int64).reshape(-1, 2).T
