"""Prefilter shingle sets, using a sample of their shingles to prune those that cannot match any other set.

If a set is similar to another, at most ``1 - threshold`` of its shingles are unique to it. A set that
exceeds this limit within its *probes* (the shingles in one hash range) therefore has no match, regardless
of its other shingles. Ambiguous probes count as shared, so there are no false negatives.

Each probe is shuffled as eight bytes regardless of corpus size: 32 bits of the shingle and 32 bits of the
set id (its *tag*).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from quietdesk.llm.text_arrays import to_list_array, run_offsets, slice_by_size

VALUES_PER_BATCH = 500_000

_VALUES_PER_BUCKET = 2_000_000
_TAG_BITS = 32
_TAG_MASK = (1 << _TAG_BITS) - 1
# Oversample probes by this factor relative to a set's limit of unique shingles, since some will be shared.
_PROBE_MARGIN = Fraction(8, 5)


def probe_fraction(threshold: Fraction) -> Fraction:
    """Return the fraction of the hash space used for probes."""
    return min(_PROBE_MARGIN * max(1 - threshold, Fraction(1, 20)), Fraction(1))


def compute_bucket_count(sets: DataFrame, count_col: str) -> int:
    """Return the number of buckets needed for the sum of ``count_col``, at least one per shuffle partition."""
    total = sets.agg(F.sum(count_col)).first()[0] or 0
    return max(
        math.ceil(total / _VALUES_PER_BUCKET),
        int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def filter_candidate_sets(
    sets: DataFrame,
    set_probes: DataFrame,
    hot_shingles: np.ndarray,
    threshold: Fraction,
) -> DataFrame:
    """Return the rows of ``sets`` (a unique ``set_id``, ``size`` and ``n_probes``) that may still have a match.

    ``set_probes`` maps each ``set_id`` to its ``probes`` and may contain duplicates. ``hot_shingles`` count as shared.
    """
    counter = _ProbeCounter(compute_bucket_count(sets, "n_probes"), hot_shingles)
    bucketed = set_probes.select("set_id", "probes").mapInArrow(
        counter.send, "bucket int, probes array<long>"
    )
    shared_counts = bucketed.groupBy("bucket").applyInArrow(
        lambda group: counter.count_shared(group), "tag long, n long"
    )
    tagged = sets.withColumn("tag", col("set_id").bitwiseAND(_TAG_MASK))
    # Sets with colliding tags are indistinguishable, so all their probes count as shared.
    collisions = (
        tagged.groupBy("tag")
        .agg(when(count("*") > 1, F.sum("n_probes")).alias("n"))
        .dropna()
    )
    shared_counts = (
        shared_counts.union(collisions).groupBy("tag").agg(F.sum("n").alias("n_shared"))
    )
    max_shared = col("size") - col("n_probes") + coalesce("n_shared", lit(0))
    is_candidate = (
        max_shared * threshold.denominator >= col("size") * threshold.numerator
    )
    return (
        tagged.join(shared_counts, "tag", "left")
        .filter(is_candidate)
        .select(sets.columns)
    )


@dataclass(frozen=True)
class _ProbeCounter:
    """Buckets probes by shingle and counts the shared ones. ``hot`` shingles are bucketed by set to avoid skew."""

    buckets: int
    hot: np.ndarray

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(
                np.unique(batch["set_id"].to_numpy(), return_index=True)[1]
            )
            counts = pc.list_value_length(batch["probes"]).to_numpy()
            for rows in slice_by_size(counts, VALUES_PER_BATCH):
                shingles = batch["probes"][rows].flatten().to_numpy()
                tags = np.repeat(
                    batch["set_id"][rows].to_numpy() & _TAG_MASK, counts[rows]
                )
                is_hot = pc.is_in(shingles, pa.array(self.hot)).to_numpy(
                    zero_copy_only=False
                )
                buckets = (np.where(is_hot, tags, shingles) % self.buckets).astype(
                    np.min_scalar_type(self.buckets)
                )
                order = np.argsort(buckets, kind="stable")
                bucket_offsets = run_offsets(buckets[order])
                probes = to_list_array(
                    bucket_offsets, (self._marks(shingles) | tags)[order]
                )
                yield pa.record_batch(
                    {
                        "bucket": buckets[order[bucket_offsets[:-1]]].astype(np.int32),
                        "probes": probes,
                    }
                )

    def count_shared(self, group: pa.Table) -> pa.Table:
        """Return, per tag, an upper bound on the number of probes in this bucket shared with another tag."""
        probes = np.sort(pc.list_flatten(group["probes"]).to_numpy())
        offsets = run_offsets(probes >> _TAG_BITS)
        first_probes = probes[offsets[:-1]]
        last_probes = probes[offsets[1:] - 1]
        is_hot = pc.is_in(
            first_probes & ~_TAG_MASK, pa.array(self._marks(self.hot))
        ).to_numpy(zero_copy_only=False)
        shared = probes[
            np.repeat((first_probes != last_probes) | is_hot, np.diff(offsets))
        ]
        tags, counts = np.unique(shared & _TAG_MASK, return_counts=True)
        return pa.table({"tag": tags, "n": counts})

    def _marks(self, shingles: np.ndarray) -> np.ndarray:
        """Return shingle fingerprints: bits not implied by the bucket, packed into the upper 32 bits of a long."""
        return shingles // self.buckets << _TAG_BITS
