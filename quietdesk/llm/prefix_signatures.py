"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Tokens are assigned to classes by frequency. A rare token is a signature by itself. A frequent token
would generate too many candidate pairs, so class k is split into small groups and indexed by k-token
combinations within each group. The first k - 1 tokens of a group do not tighten the overlap bound, so
the prefix is extended until any set that shares no signature with it cannot reach the required overlap
(Wang et al., "Local Similarity Search for Unstructured Text", 2016).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa

from quietdesk.llm.shingle_sets import SHINGLE_BITS, frequency_level
from quietdesk.llm.text_arrays import slice_by_size

SIGNATURE_SCHEMA = (
    "signature long, max_partner_size long, set_id long, size long, rarity float"
)
_TOKENS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class PrefixScheme:
    """Indexes tokens in roughly ``class_limits[0]`` or more sets as pairs, from the next limit as triples, and so on."""

    threshold: Fraction
    class_limits: Sequence[int]

    def signatures(self, tokens: np.ndarray, size: int) -> dict[int, int]:
        """Map each of a set's signatures to the maximum overlap with a set that shares no earlier signature.

        ``tokens`` must be sorted; the remaining ``size - len(tokens)`` tokens are unique to this set. The
        number of groups grows with the smaller set of a pair, so a prefix is built for each candidate size.
        """
        min_overlap = math.ceil(self.threshold * size)
        extra_token_counts = np.searchsorted(
            frequency_level(np.array(self.class_limits)),
            tokens >> SHINGLE_BITS,
            side="right",
        )
        overlap_bounds: dict[int, int] = {}
        for n_groups in {
            self._groups(bits)
            for bits in range(min_overlap.bit_length(), size.bit_length() + 1)
        }:
            max_overlap = len(tokens)
            groups = defaultdict(list)
            for token, n_extra in zip(tokens.tolist(), extra_token_counts.tolist()):
                if max_overlap < min_overlap:
                    break
                if not (n_extra and n_groups):
                    overlap_bounds[token] = max(
                        max_overlap, overlap_bounds.get(token, 0)
                    )
                    max_overlap -= 1
                    continue
                group_tokens = groups[n_extra, token % n_groups]
                for combination in combinations(group_tokens, n_extra):
                    signature = reduce(xor, combination, token)
                    overlap_bounds[signature] = max(
                        max_overlap, overlap_bounds.get(signature, 0)
                    )
                max_overlap -= len(group_tokens) >= n_extra
                group_tokens.append(token)
        return overlap_bounds

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one ``SIGNATURE_SCHEMA`` row per signature of each input set (``set_id``, ``size``, ``tokens``).

        ``rarity`` is lowest for sets of frequent tokens, such as the original of many near-duplicates.
        """
        for batch in batches:
            for row_slice in slice_by_size(batch["size"].to_numpy(), _TOKENS_PER_BATCH):
                sizes = batch["size"][row_slice].to_numpy()
                token_arrays = [
                    token_list.values.to_numpy()
                    for token_list in batch["tokens"][row_slice]
                ]
                signature_maps = [
                    self.signatures(tokens, size)
                    for tokens, size in zip(token_arrays, sizes.tolist())
                ]
                set_idx = np.repeat(
                    np.arange(len(signature_maps)),
                    [len(signature_map) for signature_map in signature_maps],
                )
                overlaps = np.fromiter(
                    (
                        overlap
                        for signature_map in signature_maps
                        for overlap in signature_map.values()
                    ),
                    np.int64,
                )
                max_combined_sizes = (
                    overlaps
                    * sum(self.threshold.as_integer_ratio())
                    // self.threshold.numerator
                )
                rarity = (
                    -np.array(
                        [(tokens >> SHINGLE_BITS).sum() for tokens in token_arrays]
                    )
                    / sizes
                )
                yield pa.record_batch(
                    {
                        "signature": np.fromiter(
                            (
                                signature
                                for signature_map in signature_maps
                                for signature in signature_map
                            ),
                            np.int64,
                        ),
                        "max_partner_size": max_combined_sizes - sizes[set_idx],
                        "set_id": batch["set_id"][row_slice].take(set_idx),
                        "size": sizes[set_idx],
                        "rarity": rarity[set_idx].astype(np.float32),
                    }
                )

    def _groups(self, size_bits: int) -> int:
        """Return the maximum groups per class that allow a complete prefix for any set size of ``size_bits`` bits."""
        overhead_per_group = sum(range(len(self.class_limits) + 1))
        return (math.ceil(self.threshold * 2 ** (size_bits - 1)) - 1) // max(
            overhead_per_group, 1
        )
