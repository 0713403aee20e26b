"""Test that the Bloom filter has no false negatives and a low false positive rate."""

import numpy as np
import pyarrow as pa

from quietdesk.llm.bloom_filter import BloomFilter


def test_no_false_negatives_and_low_false_positive_rate(spark):
    inserted_hashes, absent_hashes = np.random.default_rng(1).integers(
        -(2**63), 2**63, (2, 20_000)
    )
    inserted_hashes = np.append(inserted_hashes, [0, -1, -(2**63), 2**63 - 1])
    bloom = BloomFilter.of(
        spark.createDataFrame(pa.table({"hash": inserted_hashes})), "hash"
    )
    assert bloom.admits(inserted_hashes).all() and not bloom.is_crowded
    assert bloom.admits(absent_hashes).mean() < 0.01
