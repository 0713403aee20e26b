"""Represent documents as sets of word shingles, ordered by ascending corpus frequency.

Shingles are identified by 56-bit hashes and sets by 64-bit hashes. Documents with identical sets share a
``set_id`` and are counted once, which removes exact duplicates before any shuffle.

A corpus has about as many shingles as words, too many to shuffle as individual rows. Only sets that pass
``shingle_screen`` are shuffled in full, packed into bucket batches: each row holds several sets and their
values for one bucket. The first shuffle partitions by shingle to count frequencies, and the second
regroups the shared shingles by set.

The texts are normally not shuffled: a Bloom filter selects one document per candidate set during the scan.
A false positive only inflates some shingle frequencies, so it never causes a missed match.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, pmod, xxhash64

from quietdesk.llm.bloom_filter import BloomFilter
from quietdesk.llm.columns import (
    WORD_PATTERN,
    document_key,
    make_text_udf,
    with_struct_fields,
)
from quietdesk.llm.shingle_screen import (
    VALUES_PER_BATCH,
    compute_bucket_count,
    probe_fraction,
    filter_candidate_sets,
)
from quietdesk.llm.text_arrays import (
    WordBatch,
    byte_class,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    slice_by_bytes,
)
from quietdesk.operators.skew import get_max_group_rows
from quietdesk.runtime.scratch import materialize

SHINGLE_BITS = 56

_WORD_BYTES = byte_class(WORD_PATTERN)
_BUCKET_BATCH_SCHEMA = (
    "bucket int, sets array<long>, counts array<int>, values array<long>"
)
# Expected sample count for a shingle at the group size limit; half this count marks a shingle as hot.
# The list of hot shingles only balances the buckets and does not affect which sets match.
_SAMPLES_AT_LIMIT = 16
_MAX_HOT_SHINGLES = 1_000_000


def frequency_level(n_sets: np.ndarray | int) -> np.ndarray:
    """Map a shingle's set count, which must be at least 2, to a log-scale level from 1 to 127."""
    return np.minimum(3 * np.log2(n_sets), 127).astype(np.int64)


def summarize_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's ``key``, ``set_id``, ``size``, ``probes`` and a small shingle sample (``reported``)."""
    sample_cutoff = (2**64 - 1) // _sets_per_sample(docs.sparkSession)
    probe_cutoff = math.ceil(probe_fraction(threshold) * 2**SHINGLE_BITS)

    def summarize_batch(texts: pa.Array) -> dict:
        ids, sets = zip(*_build_shingle_sets(texts, width))
        samples = [
            shingles[mix64((shingles ^ set_id).view(np.uint64)) <= sample_cutoff]
            for set_id, shingles in zip(ids, sets)
        ]
        probes = [shingles[: shingles.searchsorted(probe_cutoff)] for shingles in sets]
        n_probes = np.array([len(set_probes) for set_probes in probes])
        return {
            "set_id": np.array(ids),
            "size": np.array([len(shingles) for shingles in sets]),
            "n_probes": n_probes,
            "probes": to_list_array(
                counts_to_offsets(n_probes), np.concatenate(probes)
            ),
            "reported": to_list_array(
                counts_to_offsets([len(sample) for sample in samples]),
                np.concatenate(samples),
            ),
        }

    schema = "set_id long, size long, n_probes long, probes array<long>, reported array<long>"
    summary = make_text_udf(summarize_batch, schema)("text")
    return materialize(
        with_struct_fields(
            docs.select(document_key().alias("key"), "text"), summary
        ).drop("text"),
        "set-ids",
    )


def linkable_sets(
    docs: DataFrame, summaries: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``set_id``, ``size`` and ``tokens`` of each set with enough shared shingles to reach ``threshold``.

    A token is a shingle found in two or more candidate sets, with its frequency level in the high bits. Tokens are sorted.
    """
    spark = docs.sparkSession
    docs_by_set = summaries.filter(col("size") > 0).groupBy(
        "set_id", "size", "n_probes", "reported"
    )
    distinct_sets = materialize(
        docs_by_set.agg(F.min(xxhash64("key")).alias("key_hash")), "distinct-sets"
    )

    sample_counts = (
        distinct_sets.select(explode("reported").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_shingles = sample_counts.filter(col("count") >= _SAMPLES_AT_LIMIT // 2).orderBy(
        desc("count"), "shingle"
    )
    hot_shingles = hot_shingles.limit(_MAX_HOT_SHINGLES).toArrow()
    hot_counts = hot_shingles["count"].to_numpy() * _sets_per_sample(spark)

    candidates = filter_candidate_sets(
        distinct_sets.drop("reported"),
        summaries,
        hot_shingles["shingle"].to_numpy(),
        threshold,
    )
    candidates = materialize(candidates, "screened-sets")
    n_buckets = compute_bucket_count(candidates, "size")
    exchange = _ShingleExchange(
        width,
        threshold,
        n_buckets,
        hot_shingles["shingle"].combine_chunks(),
        hot_counts,
    )

    key_filter = BloomFilter.of(candidates, "key_hash")
    texts = docs.select(xxhash64(document_key()).alias("key_hash"), "text")
    if key_filter.is_crowded:
        # Shuffling the shingles of this many false positives would cost more than shuffling all texts.
        texts = texts.join(candidates, "key_hash", "left_semi")
    shingles = texts.mapInArrow(
        lambda batches: exchange.send_shingles(
            _filter_texts_by_key(batches, key_filter)
        ),
        _BUCKET_BATCH_SCHEMA,
    )
    tokens = shingles.groupBy("bucket").applyInArrow(
        lambda group: exchange.return_shared(group), _BUCKET_BATCH_SCHEMA
    )
    # Encode each set's size as a level-0 value, which sorts before its tokens. False positives have no size entry.
    bucket = pmod("set_id", lit(n_buckets)).cast("int")
    sizes = candidates.select(bucket, array("set_id"), array(lit(1)), array("size"))
    grouped = tokens.union(sizes).groupBy("bucket")
    sets = grouped.applyInArrow(
        lambda group: exchange.assemble(group),
        "set_id long, size long, tokens array<long>",
    )
    return materialize(sets, "linkable-sets")


def _sets_per_sample(spark: SparkSession) -> int:
    return max(get_max_group_rows(spark) // _SAMPLES_AT_LIMIT, 1)


def _filter_texts_by_key(
    batches: Iterator[pa.RecordBatch], key_filter: BloomFilter
) -> Iterator[pa.Array]:
    """Yield chunks of the texts whose ``key_hash`` passes the Bloom filter."""
    for batch in batches:
        texts = batch["text"].filter(key_filter.admits(batch["key_hash"].to_numpy()))
        if len(texts):
            yield from (texts[rows] for rows in slice_by_bytes(texts))


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text's set id and sorted, distinct shingles.

    A text shorter than ``width`` words has a single shingle, and a text with no words has none.
    """
    words = WordBatch.of(texts, _WORD_BYTES)
    windows = words.window_hashes(width)
    for start, end in pairwise(words.text_words.tolist()):
        length = min(end - start, width)
        hashes = (
            windows[length - 1][start : end - length + 1] if length else windows[0][:0]
        )
        shingles = np.sort(mix64(hashes) >> (64 - SHINGLE_BITS)).view(np.int64)
        shingles = np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
        yield int.from_bytes(
            hashlib.blake2b(shingles, digest_size=8).digest(), signed=True
        ), shingles


@dataclass(frozen=True)
class _ShingleExchange:
    """The three stages of the shuffle: bucket by shingle, find the shared shingles, and regroup them by set.

    Hot shingles are bucketed by set instead to avoid skew, and their frequencies come from the
    estimates in ``hot_counts``.
    """

    width: int
    threshold: Fraction
    buckets: int
    hot: pa.Array
    hot_counts: np.ndarray

    def send_shingles(
        self, text_chunks: Iterator[pa.Array]
    ) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        buffer: dict[int, np.ndarray] = {}
        n_buffered = 0
        for texts in text_chunks:
            for set_id, shingles in _build_shingle_sets(texts, self.width):
                if set_id not in seen:
                    seen.add(set_id)
                    buffer[set_id] = shingles
                    n_buffered += len(shingles)
            if n_buffered >= VALUES_PER_BATCH:
                yield self._by_shingle(buffer)
                buffer, n_buffered = {}, 0
        if n_buffered:
            yield self._by_shingle(buffer)

    def return_shared(self, group: pa.Table) -> pa.Table:
        sets, counts, shingles = _unpack_bucket_batches(group)
        # Deduplicate, since several tasks may have emitted the same set.
        is_first = np.zeros(len(sets), bool)
        is_first[np.unique(sets, return_index=True)[1]] = True
        sets, counts, shingles = (
            sets[is_first],
            counts[is_first],
            shingles[np.repeat(is_first, counts)],
        )

        ordered = np.sort(shingles)
        repeated, n_repeats = np.unique(
            ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True
        )
        shared = np.concatenate([self.hot.to_numpy(), repeated])
        tokens = (
            frequency_level(np.concatenate([self.hot_counts, n_repeats + 1]))
            << SHINGLE_BITS
            | shared
        )
        token_idx = pc.index_in(shingles, pa.array(shared)).fill_null(-1).to_numpy()
        set_ids = np.repeat(sets, counts)[token_idx >= 0]
        return pa.table(
            self._parcels(
                set_ids % self.buckets, set_ids, tokens[token_idx[token_idx >= 0]]
            )
        )

    def assemble(self, group: pa.Table) -> pa.Table:
        sets, counts, values = _unpack_bucket_batches(group)
        set_ids = np.repeat(sets, counts)
        order = np.lexsort((values, set_ids))
        set_ids, values = set_ids[order], values[order]
        offsets = run_offsets(set_ids)
        starts = offsets[:-1]
        n_tokens = np.diff(offsets) - 1
        is_false_positive = values[starts] >> SHINGLE_BITS > 0
        is_linkable = ~is_false_positive & (
            n_tokens * self.threshold.denominator
            >= values[starts] * self.threshold.numerator
        )
        starts = starts[is_linkable]
        n_tokens = n_tokens[is_linkable]
        tokens = to_list_array(
            counts_to_offsets(n_tokens), values[concat_ranges(starts + 1, n_tokens)]
        )
        return pa.table(
            {"set_id": set_ids[starts], "size": values[starts], "tokens": tokens}
        )

    def _by_shingle(self, sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(list(sets.values()))
        set_ids = np.repeat(
            np.array(list(sets), np.int64),
            [len(shingle_set) for shingle_set in sets.values()],
        )
        is_hot = pc.is_in(shingles, self.hot).to_numpy(zero_copy_only=False)
        return self._parcels(
            np.where(is_hot, set_ids, shingles) % self.buckets, set_ids, shingles
        )

    def _parcels(
        self, buckets: np.ndarray, set_ids: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        """Pack ``values`` into one row per distinct bucket. Each set's values must be contiguous."""
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        buckets, set_ids = buckets[order], set_ids[order]
        set_offsets = run_offsets(buckets, set_ids)
        bucket_offsets = run_offsets(buckets)
        bucket_set_offsets = np.searchsorted(set_offsets, bucket_offsets)
        return pa.record_batch(
            {
                "bucket": buckets[bucket_offsets[:-1]].astype(np.int32),
                "sets": to_list_array(bucket_set_offsets, set_ids[set_offsets[:-1]]),
                "counts": to_list_array(
                    bucket_set_offsets, np.diff(set_offsets).astype(np.int32)
                ),
                "values": to_list_array(bucket_offsets, values[order]),
            }
        )


def _unpack_bucket_batches(table: pa.Table) -> list[np.ndarray]:
    return [
        pc.list_flatten(table[name]).to_numpy() for name in ("sets", "counts", "values")
    ]
