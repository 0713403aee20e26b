"""A gap-weighted subsequence kernel on sentences (Lodhi et al., "Text Classification using String Kernels", 2002).

Similarity is measured by the five-character subsequences that two strings share. A subsequence may skip
up to two characters, and each skip lowers its weight, so ``idxiot`` stays close to ``idiot``.
Subsequences are hashed, which makes the kernel a dot product of sparse vectors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quietdesk.llm.text_arrays import (
    to_code_points,
    extend_hashes,
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
)

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
SUBSEQUENCE_LENGTH = 5
MAX_SKIPS = 2
GAP_DECAY = 0.6
SENTENCE_CHARS = 128

_SPACE, _STOP, _LINE_END, _IGNORED = map(ord, " .\n\0")
_CHARS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class StringBatch:
    """Non-empty strings as code points; string ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    codes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the string that contains each character."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def cut_out(self, starts: np.ndarray, ends: np.ndarray) -> StringBatch:
        return StringBatch(
            self.codes[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
        )

    def take(self, indices: np.ndarray) -> StringBatch:
        return self.cut_out(self.offsets[indices], self.offsets[indices + 1])

    def parts(self) -> Iterator[StringBatch]:
        """Yield the strings in chunks that fit in the CPU cache."""
        for rows in slice_by_size(np.diff(self.offsets), _CHARS_PER_BATCH):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield StringBatch(
                self.codes[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def subsequences(
        self, max_skips: int = MAX_SKIPS
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield, for each skip pattern, the hashed feature starting at every character and the pattern's weight.

        Feature 0 marks a subsequence that would run past the end of its string.
        """
        size = len(self.codes)
        codes = np.pad(self.codes, (0, SUBSEQUENCE_LENGTH + max_skips))
        prefixes = [(extend_hashes(0, self.codes), 0)]
        for prefix_length in range(1, SUBSEQUENCE_LENGTH):
            prefixes = [
                (extend_hashes(hashes, codes[pos : pos + size]), pos)
                for hashes, last_pos in prefixes
                for pos in range(last_pos + 1, prefix_length + max_skips + 1)
            ]
        for hashes, last_pos in prefixes:
            features = hashes >> (32 - FEATURE_BITS)
            features[
                np.maximum(self.offsets[1:, None] - 1 - np.arange(last_pos), 0)
            ] = 0
            yield features, GAP_DECAY ** (last_pos + 1 - SUBSEQUENCE_LENGTH)

    def terms(self, weights: np.ndarray) -> np.ndarray:
        """Return the contribution to ``dot`` of the subsequences starting at each character."""
        return sum(
            weights.take(features) * weight for features, weight in self.subsequences()
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each string's feature vector with ``weights``."""
        return np.concatenate(
            [
                np.add.reduceat(chunk.terms(weights), chunk.offsets[:-1])
                for chunk in self.parts()
            ]
        )


def sentences(texts: pa.Array) -> tuple[StringBatch, np.ndarray]:
    """Split each text into one or more sentences. Return the sentences and each text's offset into them.

    Only lowercased letters, digits and spaces are kept, and both ``I.d.i.o.t`` and ``i d i o t`` normalize
    to one word. Long sentences are split at a space about every ``SENTENCE_CHARS`` characters.
    """
    codes, text_offsets = to_code_points(texts, _normalize_char)
    is_whitespace = (codes == _SPACE) | (codes == _LINE_END)
    starts = np.union1d(
        np.flatnonzero(
            (codes == _LINE_END) | (np.roll(codes == _STOP, 1) & is_whitespace)
        ),
        text_offsets,
    )

    is_letter = ~is_whitespace & (codes != _STOP) & (codes != _IGNORED)
    is_single_letter = is_letter & ~np.roll(is_letter, 1) & ~np.roll(is_letter, -1)
    is_letter_spacing = (
        (codes == _SPACE) & np.roll(is_single_letter, 1) & np.roll(is_single_letter, -1)
    )
    is_letter_spacing &= np.roll(is_letter_spacing, 2) | np.roll(is_letter_spacing, -2)
    keep_idx = np.flatnonzero(is_letter | (is_whitespace & ~is_letter_spacing))
    codes = np.maximum(codes[keep_idx], _SPACE)
    starts = np.searchsorted(keep_idx, starts)
    text_offsets = np.searchsorted(keep_idx, text_offsets)

    spaces = np.flatnonzero(codes == _SPACE)
    segment_idx = (
        spaces - starts[np.searchsorted(starts, spaces, side="right") - 1]
    ) // SENTENCE_CHARS
    starts = np.union1d(starts, spaces[1:][np.diff(segment_idx) > 0])
    starts = np.union1d(starts[:-1][np.diff(starts) > 1], text_offsets)

    padded_sentences = StringBatch(
        np.insert(codes, starts[1:], _SPACE), starts + np.arange(len(starts))
    )
    return padded_sentences, np.searchsorted(starts, text_offsets)


def _normalize_char(char: str) -> str:
    if unicodedata.category(char)[0] in "LMN":
        return char.lower()[0]
    if char.isspace():
        return "\n" if char == "\n" else " "
    return "." if char in ".!?" else "\0"


class Nystroem:
    """Embeds strings in the span of a few landmark strings, where dot products approximate the kernel.

    See Williams and Seeger, "Using the Nystroem Method to Speed Up Kernel Machines", 2001.
    """

    def __init__(self, landmarks: StringBatch) -> None:
        self.size = len(landmarks)
        landmark_idx = landmarks.owners()
        subsequences = list(landmarks.subsequences())
        keys = np.concatenate(
            [
                features.astype(np.int64) * self.size + landmark_idx
                for features, _ in subsequences
            ]
        )
        weights = np.repeat([weight for _, weight in subsequences], len(landmark_idx))[
            keys >= self.size
        ]
        keys, inverse = np.unique(keys[keys >= self.size], return_inverse=True)
        self._features, self._owners = np.divmod(keys, self.size)
        self._weights = np.bincount(inverse, weights)
        self._counts = np.bincount(self._features, minlength=FEATURES).astype(np.int16)

        eigvals, eigvecs = np.linalg.eigh(self._kernel(landmarks))
        self._whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)

    def coordinates(self, strings: StringBatch) -> np.ndarray:
        return np.concatenate(
            [
                self._kernel(chunk).astype(np.float32) @ self._whitening
                for chunk in strings.parts()
            ]
        )

    def feature_weights(self, coef: np.ndarray) -> np.ndarray:
        """Return weights for which ``StringBatch.dot`` equals ``coordinates @ coef``, with no per-landmark cost."""
        landmark_coef = self._whitening @ coef
        return np.bincount(
            self._features, self._weights * landmark_coef[self._owners], FEATURES
        ).astype(np.float32)

    def _kernel(self, strings: StringBatch) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and the landmarks, using the landmarks' inverted index."""
        string_idx = strings.owners()
        kernel = np.zeros(len(strings) * self.size)
        for features, weight in strings.subsequences():
            matches = np.flatnonzero(self._counts[features])
            counts = self._counts[features[matches]]
            postings = concat_ranges(
                np.searchsorted(self._features, features[matches]), counts
            )
            flat_idx = (
                np.repeat(string_idx[matches], counts) * self.size
                + self._owners[postings]
            )
            np.add.at(kernel, flat_idx, weight * self._weights[postings])
        return kernel.reshape(len(strings), self.size)
