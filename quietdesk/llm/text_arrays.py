"""Vectorized text operations on flat NumPy arrays, so tasks avoid Python loops over words or characters."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of about ``max_bytes`` each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices that group consecutive items into chunks whose ``sizes`` sum to about ``target_size``."""
    boundaries = (
        np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the segments of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit ``values``, so each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_class(pattern: str) -> bytes:
    """Build a lookup table that maps each byte value to 1 if it matches ``pattern`` and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern.encode(), bytes([value])) is not None
        for value in range(256)
    )


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, with ASCII letters lowercased.

    Word ``i`` is ``data[edges[2 * i]:edges[2 * i + 1]]``. Text ``t`` starts at byte ``text_bytes[t]`` and
    at word ``text_words[t]``.
    """

    data: bytes
    edges: np.ndarray
    text_bytes: np.ndarray
    text_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> WordBatch:
        """Split ``texts`` into words: runs of bytes in ``word_bytes``, a ``byte_class`` that must exclude spaces."""
        encoded = to_utf8_bytes(texts)
        data = b" ".join([b"", *encoded, b" " * 8]).lower()
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        text_bytes = counts_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(data, edges, text_bytes, np.searchsorted(edges[::2], text_bytes))

    def __len__(self) -> int:
        return len(self.edges) // 2

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_words, word_idx, side="right") - 1

    def phrases(self, starts: np.ndarray, width: int) -> pa.Array:
        """Return the space-joined n-gram of ``width`` words at each word index in ``starts``."""
        words = split_at_offsets(self.data, self.edges).take(
            2 * (starts[:, None] + np.arange(width)).ravel()
        )
        return pc.binary_join(
            to_list_array(np.arange(len(starts) + 1) * width, words),
            pa.scalar(b" ", pa.large_binary()),
        )

    def window_hashes(self, max_width: int) -> list[np.ndarray]:
        """Return the word n-gram hashes for each width from 1 to ``max_width``. N-grams may cross text boundaries."""
        hashes = self._hashes()
        windows = [hashes]
        for width in range(1, max_width):
            windows.append(windows[-1][:-1] * _HASH_MULTIPLIER_64 + hashes[width:])
        return windows

    def _hashes(self) -> np.ndarray:
        """Hash every byte of every word, eight bytes at a time."""
        starts = self.edges[::2]
        lengths = self.edges[1::2] - self.edges[::2]
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(chunks + offsets.view(np.uint64) * _HASH_MULTIPLIER_64),
        )
        return hashes


def to_code_points(
    texts: pa.Array, normalize: Callable[[str], str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each mapped through ``normalize``, and each text's offset into them.

    Every text is padded with a leading space and a trailing newline, so none is empty.
    """
    padded = [f" {text.decode(errors='replace')}\n" for text in to_utf8_bytes(texts)]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lookup = np.bincount(codes).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [ord(normalize(chr(code))) for code in distinct_codes]
    return lookup.take(codes), counts_to_offsets([len(text) for text in padded])


def extend_hashes(hashes: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
    """Extend each 32-bit sequence hash by one character. Only the high bits are well mixed."""
    return (hashes ^ codes) * _HASH_MULTIPLIER_32
