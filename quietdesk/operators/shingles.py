"""Find near-duplicate descriptions within one tile of tickets without an all-pairs comparison.

Tickets are bucketed into time slots as wide as the maximum gap between matching tickets. Identical
normalized descriptions in the same account and slot all match each other, so they are deduplicated into
one *text*, identified by its first ticket.

Candidate pairs are generated by prefix filtering. With shingles sorted by ascending frequency, two similar
texts must share a shingle near the start of both. The inverted index therefore only needs a *posting* for
each text's first few shingles (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). The filter produces no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_size, col

from quietdesk.functions.text import words
from quietdesk.functions.times import time_bucket
from quietdesk.operators.costly import compute_once, repartition_small_scan

COMPARISON_SCHEMA = "ticket_number string, account string, duplicate_of string, similarity double, root string, is_copy boolean"

# Tolerance so that floating-point error doesn't reject a pair exactly on the threshold.
_EPSILON = 1e-9
# Once a text has this many matches, it skips candidates that are already in its connected component.
_DENSE_MATCH_THRESHOLD = 50
_MAX_STRIDE = 64
_MAX_VALUES_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching two tickets from the same account.

    A shingle is ``shingle_words`` consecutive words of the description, and similarity is the Jaccard
    index of two tickets' shingle sets. Tickets with no date or fewer than ``min_words`` words are excluded.
    """

    min_similarity: float = 0.8
    max_apart: timedelta = timedelta(hours=168)
    min_words: int = 10
    shingle_words: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.min_similarity <= 1 and 0 < self.shingle_words <= self.min_words
        ):
            raise ValueError(
                "similarity must lie in (0, 1], and a shingle must fit into the shortest text"
            )


def normalize_descriptions(tickets: DataFrame, rule: MatchRule) -> DataFrame:
    """Return eligible tickets with their full normalized description (``wording``) and time ``slot``."""
    eligible = tickets.filter(col("created").isNotNull() & col("account").isNotNull())
    eligible = repartition_small_scan(
        eligible.select("ticket_number", "account", "created", "description")
    )
    return (
        compute_once(eligible, "words", words(col("description")))
        .filter(array_size("words") >= rule.min_words)
        .select(
            "ticket_number",
            "account",
            "created",
            array_join("words", " ").alias("wording"),
        )
        .withColumn("slot", time_bucket(col("created"), rule.max_apart))
    )


def find_matches(tile: pa.Table, rule: MatchRule) -> pa.Table:
    """Match the ``normalize_descriptions`` rows flagged ``seeks`` against all earlier rows in ``tile``.

    The result follows ``COMPARISON_SCHEMA``. The ``root`` is the first text of a connected component within
    this tile. Each non-root text gets a row with its root and its best earlier match, if any. A text's
    remaining tickets each get a row flagged ``is_copy``, emitted only in their ``home`` tile.
    """
    tile = tile.sort_by([("created", "ascending"), ("ticket_number", "ascending")])
    created = tile["created"].cast(pa.int64()).to_numpy()
    text_ids = _factorize(
        _factorize(_factorize(tile["account"]) << 32 | _factorize(tile["slot"])) << 32
        | _factorize(tile["wording"])
    )
    first_row = np.unique(text_ids, return_index=True)[1]
    last_row = len(tile) - 1 - np.unique(text_ids[::-1], return_index=True)[1]
    max_gap_us = rule.max_apart // timedelta(microseconds=1)
    later, earlier, similarity, roots = _ShingleSets(tile.take(first_row), rule).match(
        created[first_row] - max_gap_us, created[last_row]
    )

    # Pick a ticket within max_apart: the earlier text's first in the same slot, or its last in the previous slot.
    match_row = np.where(
        created[last_row[earlier]] < created[first_row[later]],
        last_row[earlier],
        first_row[earlier],
    )
    ticket_numbers = tile["ticket_number"]
    order = np.lexsort(
        (pc.rank(ticket_numbers.take(match_row)).to_numpy(), -similarity, later)
    )
    best = order[np.unique(later[order], return_index=True)[1]]

    is_copy = (
        pc.and_(
            pc.not_equal(ticket_numbers, ticket_numbers.take(first_row[text_ids])),
            tile["home"],
        )
        .fill_null(False)
        .to_numpy()
    )
    duplicate_of = first_row[text_ids]
    scores = is_copy.astype(float)
    duplicate_of[first_row[later[best]]], scores[first_row[later[best]]] = (
        match_row[best],
        similarity[best],
    )
    columns = {
        "ticket_number": ticket_numbers,
        "account": tile["account"],
        "duplicate_of": ticket_numbers.take(pa.array(duplicate_of, mask=scores == 0)),
        "similarity": scores,
        "root": ticket_numbers.take(first_row[roots[text_ids]]),
        "is_copy": is_copy,
    }
    return pa.table(columns).take(
        np.concatenate(
            [np.flatnonzero(is_copy), first_row[roots != np.arange(len(roots))]]
        )
    )


class _ShingleSets:
    """Shingle sets for a batch of texts, with text IDs assigned in chronological order."""

    def __init__(self, texts: pa.Table, rule: MatchRule) -> None:
        self.min_similarity = rule.min_similarity
        self.seeks = texts["seeks"].to_numpy()
        text_ids, shingles = _build_shingles(texts, rule.shingle_words)
        frequencies = np.bincount(shingles)
        frequency_rank = np.empty(len(frequencies), np.int64)
        frequency_rank[np.argsort(frequencies, kind="stable")] = np.arange(
            len(frequencies)
        )
        entries = _distinct(text_ids << 32 | frequency_rank[shingles])
        self.sizes = np.bincount(entries >> 32)
        # Each shingle flips one bit of a 64-bit signature, so Hamming distance is a lower bound on differing shingles.
        self.bits = np.bitwise_xor.reduceat(
            (1 << (entries & 63)).view(np.uint64), np.cumsum(self.sizes) - self.sizes
        )
        # Drop shingles that occur only once: they sort first and cannot produce a candidate pair.
        self.held = entries[_low_bits(entries) >= np.count_nonzero(frequencies == 1)]
        self.starts = np.searchsorted(self.held, np.arange(len(texts) + 1) << 32)

    def match(
        self, window_start: np.ndarray, last_seen: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each match's later text ID, earlier text ID and similarity, plus each text's component root.

        A text is compared with earlier texts whose ``last_seen`` is at or after its ``window_start``. Each of
        its postings scans backward through that shingle's posting list with an increasing stride.
        """
        threshold = self.min_similarity - _EPSILON
        roots = np.arange(len(window_start))
        entry_text_ids = self.held >> 32
        suffix_len = self.starts[entry_text_ids + 1] - np.arange(len(entry_text_ids))
        postings = np.flatnonzero(suffix_len >= self.sizes[entry_text_ids] * threshold)
        postings = postings[np.argsort(_low_bits(self.held[postings]), kind="stable")]
        shingle_keys, text_ids, suffix_len = (
            _low_bits(self.held[postings]) << 32,
            entry_text_ids[postings],
            suffix_len[postings],
        )
        set_sizes = self.sizes[text_ids]
        signatures = self.bits[text_ids]
        min_text_ids = np.searchsorted(np.maximum.accumulate(last_seen), window_start)
        lower_bounds = np.searchsorted(
            shingle_keys | text_ids, shingle_keys | min_text_ids[text_ids]
        )

        def generate_candidates(
            probes: np.ndarray, ends: np.ndarray, steps: np.ndarray
        ) -> np.ndarray:
            left = np.repeat(probes, steps)
            right = _concat_ranges(ends - steps, steps)
            total_sizes = set_sizes[left] + set_sizes[right]
            min_overlap = total_sizes * (threshold / (1 + threshold))
            signature_hits = np.flatnonzero(
                total_sizes - np.bitwise_count(signatures[left] ^ signatures[right])
                >= 2 * min_overlap
            )
            left = left[signature_hits]
            right = right[signature_hits]
            is_candidate = (
                np.minimum(suffix_len[left], suffix_len[right])
                >= min_overlap[signature_hits]
            ) & (last_seen[text_ids[right]] >= window_start[text_ids[left]])
            return _distinct(
                text_ids[left[is_candidate]] << 32 | text_ids[right[is_candidate]]
            )

        probes = cursors = np.flatnonzero(self.seeks[text_ids])[
            np.argsort(text_ids[self.seeks[text_ids]], kind="stable")
        ]
        pairs = np.empty(0, np.int64)
        similarity = np.empty(0)
        stride = 8
        while (is_active := cursors > lower_bounds[probes]).any():
            probes, cursors = probes[is_active], cursors[is_active]
            steps, matches = np.minimum(cursors - lower_bounds[probes], stride), [
                (pairs, similarity)
            ]
            for chunk in _chunk_by_cost(steps):
                candidates = generate_candidates(
                    probes[chunk], cursors[chunk], steps[chunk]
                )
                matches += [
                    self._verify(candidates[batch])
                    for batch in _chunk_by_cost(self.sizes[candidates >> 32])
                ]
            n_known, (pairs, similarity) = len(pairs), map(
                np.concatenate, zip(*matches)
            )
            if len(pairs) > n_known:
                roots = _merge_components(
                    roots, pairs[n_known:] >> 32, _low_bits(pairs[n_known:])
                )
                pairs, unique_indices = np.unique(pairs, return_index=True)
                similarity = similarity[unique_indices]
                is_dense = (
                    np.bincount(pairs >> 32, minlength=len(roots))
                    >= _DENSE_MATCH_THRESHOLD
                )
                run_start = np.maximum.accumulate(
                    np.arange(len(text_ids))
                    * (np.diff(roots[text_ids], prepend=-1) != 0)
                )
            cursors = cursors - steps
            stride = min(2 * stride, _MAX_STRIDE)
            if len(pairs):
                can_skip = (
                    is_dense[text_ids[probes]]
                    & (cursors > 0)
                    & (roots[text_ids[cursors - 1]] == roots[text_ids[probes]])
                )
                cursors = np.where(can_skip, run_start[cursors - 1], cursors)
        return pairs >> 32, _low_bits(pairs), similarity, roots

    def _verify(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate ``pairs`` that meet the threshold, with their exact Jaccard similarity."""
        later, earlier = pairs >> 32, _low_bits(pairs)
        counts = self.starts[earlier + 1] - self.starts[earlier]
        lookup_keys = np.repeat(later, counts) << 32 | _low_bits(
            self.held[_concat_ranges(self.starts[earlier], counts)]
        )
        is_shared = (
            self.held.take(np.searchsorted(self.held, lookup_keys), mode="clip")
            == lookup_keys
        )
        overlap = np.bincount(
            np.repeat(np.arange(len(pairs)), counts)[is_shared], minlength=len(pairs)
        )
        similarity = overlap / (self.sizes[later] + self.sizes[earlier] - overlap)
        return (
            pairs[similarity >= self.min_similarity],
            similarity[similarity >= self.min_similarity],
        )


def _build_shingles(texts: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text ID and account-scoped shingle ID for every ``width`` consecutive words."""
    tokens = pc.split_pattern(texts["wording"], " ")
    counts = pc.list_value_length(tokens).to_numpy()
    token_ids = _factorize(pc.list_flatten(tokens))
    text_ids = np.repeat(np.arange(len(texts)), counts - width + 1)
    positions = _concat_ranges(np.cumsum(counts) - counts, counts - width + 1)
    shingles = _factorize(texts["account"])[text_ids]
    token_bits = int(token_ids.max()).bit_length()
    for offset in range(width):
        if int(shingles.max()).bit_length() + token_bits > 63:
            shingles = _factorize(shingles)
        shingles = shingles << token_bits | token_ids[positions + offset]
    return text_ids, _factorize(shingles)


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the (``src``, ``dst``) edges and return the smallest ID in each node's component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _factorize(values: pa.ChunkedArray | np.ndarray) -> np.ndarray:
    """Encode ``values`` as zero-based integer IDs in order of first appearance."""
    array = (
        pa.array(values) if isinstance(values, np.ndarray) else values.combine_chunks()
    )
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def _low_bits(packed: np.ndarray) -> np.ndarray:
    """Extract ``low`` from values packed as ``high << 32 | low``."""
    return packed & 0xFFFFFFFF


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def _chunk_by_cost(costs: np.ndarray) -> list[np.ndarray]:
    """Split the indices of ``costs`` into contiguous chunks that fit in memory."""
    return np.split(
        np.arange(len(costs)),
        np.flatnonzero(np.diff(np.cumsum(costs) // _MAX_VALUES_PER_CHUNK)) + 1,
    )
