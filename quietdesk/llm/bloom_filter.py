"""A size-bounded Bloom filter for filtering rows by hash during a scan, avoiding a shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright

_HASHES_PER_WORD = 4
_MAX_WORDS = 1 << 21
# Each hash sets four bits in one 64-bit word. The bit positions are the 6-bit fields of the hash at these offsets.
_BIT_OFFSETS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over ``n_hashes`` hashes.

    There are no false negatives. The false positive rate is about 0.5% until the filter reaches its maximum size.
    """

    words: np.ndarray
    n_hashes: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from the 64-bit hashes in ``column``, which must not contain nulls."""
        n_hashes = df.count()
        words = np.zeros(min(n_hashes // _HASHES_PER_WORD + 1, _MAX_WORDS), np.int64)
        shifts = (
            shiftright(column, offset).bitwiseAND(63).cast("int")
            for offset in _BIT_OFFSETS
        )
        mask = reduce(
            Column.bitwiseOR,
            (
                call_function("shiftleft", lit(1).cast("long"), shift)
                for shift in shifts
            ),
        )
        word_index = pmod(column, lit(len(words))).cast("int").alias("word")
        word_masks = df.groupBy(word_index).agg(bit_or(mask).alias("bits")).toArrow()
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words, n_hashes)

    @property
    def is_crowded(self) -> bool:
        """Whether the filter is saturated, with a false positive rate above roughly 1/6."""
        return self.n_hashes > 4 * _HASHES_PER_WORD * len(self.words)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        masks = np.bitwise_or.reduce(
            [1 << (hashes >> offset & 63) for offset in _BIT_OFFSETS]
        )
        return self.words[hashes % len(self.words)] & masks == masks
