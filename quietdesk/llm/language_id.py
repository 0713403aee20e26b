"""Language identification for multilingual documents.

Each language is modelled as a distribution of hashed character n-grams, counted over all training text.
A document is split into short segments, and expectation-maximisation (EM) estimates each language's
share of them. Languages are added in descending order of share while the likelihood gain exceeds a
penalty (based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents", 2014).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from quietdesk.llm.columns import make_text_udf, with_struct_fields
from quietdesk.llm.text_arrays import (
    SLICE_BYTES,
    to_code_points,
    extend_hashes,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    slice_by_bytes,
)

UNDETERMINED = "und"

_MAX_ORDER = 4
_SEGMENT_CHARS = 32
_SMOOTHING = 0.01
# Cap each segment's likelihood ratio between languages, so outliers such as foreign names have little effect.
_MAX_ODDS = 1e4
_EM_STEPS = 8
_PAGE_SIZE = 1 << 10
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model. ``log_likelihoods`` has shape (buckets, languages), most frequent language first."""

    languages: list[str]
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, *, bucket_bits: int = 18, max_model_bytes: int = 256 << 20
    ) -> LanguageModel:
        """Fit the model on n-gram counts from rows with non-null ``text`` and ``lang``.

        The model uses ``4 << bucket_bits`` bytes per language, regardless of corpus size. Raises
        ``ValueError`` if it would exceed ``max_model_bytes``; reduce ``bucket_bits`` in that case.
        """
        labeled_docs = docs.select("lang", "text").dropna()
        n_languages = docs.select("lang").dropna().distinct().count()
        if n_languages * (4 << bucket_bits) > max_model_bytes:
            raise ValueError(
                f"{n_languages} languages need fewer than {bucket_bits} bucket_bits"
            )

        count_pages = labeled_docs.mapInArrow(
            lambda batches: _count_ngrams(batches, bucket_bits),
            "lang string, first int, n array<long>",
        )
        bucket_counts = count_pages.select(
            "lang", "first", posexplode("n").alias("place", "n")
        ).filter(col("n") > 0)
        totals = bucket_counts.groupBy(
            "lang", (col("first") + col("place")).alias("bucket")
        ).agg(F.sum("n").alias("n"))
        totals = totals.toArrow()

        labels = totals["lang"].unique().sort()
        counts = np.zeros((1 << bucket_bits, len(labels)), np.float32)
        counts[
            totals["bucket"].to_numpy(), pc.index_in(totals["lang"], labels).to_numpy()
        ] = totals["n"].to_numpy()
        language_totals = counts.sum(axis=0, dtype=np.float64)
        order = np.argsort(-language_totals, kind="stable")
        frequencies = counts[:, order] / language_totals[order].astype(np.float32)
        return cls(
            labels.take(order).to_pylist(),
            np.ascontiguousarray(np.log(frequencies + _SMOOTHING / len(counts))),
        )

    def annotate(self, docs: DataFrame, penalty: float = 2.0) -> DataFrame:
        """Add ``languages`` (sorted by descending ``share``), the top language ``lang_pred`` and its ``score``.

        Each additional language must raise the log-likelihood by ``penalty`` times the log of the text
        length. ``score`` is the top language's share in the mixture over all languages, and ties go to
        the more frequent language. Null texts, texts without letters, and all texts if the model is
        empty get ``und`` with score 0 and no languages.
        """
        slice_bytes = SLICE_BYTES * 4 // max(len(self.languages), 4)
        return with_struct_fields(
            docs,
            make_text_udf(
                lambda texts: self._infer(texts, penalty),
                _PREDICTION_SCHEMA,
                slice_bytes,
            )("text"),
        )

    def _infer(self, texts: pa.Array, penalty: float) -> dict:
        is_scorable = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_scorable &= bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        unpenalised_shares, shares = np.zeros((2, len(texts), len(labels)))
        if is_scorable.any():
            likelihoods, segment_counts = self._segments(texts.filter(is_scorable))
            unpenalised_shares[is_scorable, :-1], shares[is_scorable, :-1] = (
                _select_languages(likelihoods, segment_counts, penalty)
            )

        top_language_idx = np.where(
            is_scorable, shares.argmax(axis=1), len(self.languages)
        )
        text_idx, language_idx = np.nonzero(shares)
        order = np.lexsort((-shares[text_idx, language_idx], text_idx))
        mixture = pa.record_batch(
            {"lang": labels.take(language_idx), "share": shares[text_idx, language_idx]}
        ).take(order)
        return {
            "lang_pred": labels.take(top_language_idx),
            "score": np.minimum(
                unpenalised_shares[np.arange(len(texts)), top_language_idx], 1
            ),
            "languages": to_list_array(
                counts_to_offsets(np.count_nonzero(shares, axis=1)),
                mixture.to_struct_array(),
            ),
        }

    def _segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return relative likelihoods with shape (languages, segments), and the segment count of each text."""
        code_points, offsets = _normalize_letters(texts)
        segment_counts = np.maximum(np.diff(offsets) // _SEGMENT_CHARS, 1)
        segment_starts = np.repeat(
            offsets[:-1], segment_counts
        ) + _SEGMENT_CHARS * concat_ranges(0, segment_counts)
        bucket_bits = len(self.log_likelihoods).bit_length() - 1
        char_scores = sum(
            self.log_likelihoods.take(buckets, axis=0)
            for buckets in _hash_ngrams(code_points, offsets, bucket_bits)
        )
        # Average over the n-gram orders, since each order covers the same characters.
        segment_scores = (
            np.ascontiguousarray(np.add.reduceat(char_scores, segment_starts).T)
            / _MAX_ORDER
        )
        return (
            np.exp(segment_scores - segment_scores.max(axis=0)) + 1 / _MAX_ODDS,
            segment_counts,
        )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase letters and collapse runs of non-letters to one space. Return code points and text offsets."""
    code_points, offsets = to_code_points(
        texts,
        lambda char: char.lower()[0] if unicodedata.category(char)[0] in "LM" else " ",
    )
    keep_mask = (code_points != ord(" ")) | np.roll(code_points != ord(" "), 1)
    keep_mask[offsets[:-1]] = True
    keep_idx = np.flatnonzero(keep_mask)
    return code_points[keep_idx], np.searchsorted(keep_idx, offsets)


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, bucket_bits: int
) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket of the n-gram at every position, or 0 if it crosses a text boundary."""
    hashes = 0
    padded = np.pad(code_points, (0, _MAX_ORDER))
    for shift in range(_MAX_ORDER):
        hashes = extend_hashes(hashes, padded[shift : shift + len(code_points)])
        buckets = hashes >> (32 - bucket_bits)
        buckets[np.maximum(offsets[1:, None] - 1 - np.arange(shift), 0)] = 0
        yield buckets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's n-gram counts per language, in pages of consecutive buckets."""
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            bucket_counts = counts_by_language.setdefault(
                language.as_py(), np.zeros(1 << bucket_bits, np.int64)
            )
            for row_slice in slice_by_bytes(texts):
                for buckets in _hash_ngrams(
                    *_normalize_letters(texts[row_slice]), bucket_bits
                ):
                    np.add.at(bucket_counts, buckets, 1)
    for language, bucket_counts in counts_by_language.items():
        bucket_counts[0] = 0
        page_starts = np.arange(0, len(bucket_counts), _PAGE_SIZE, dtype=np.int32)
        pages = to_list_array(np.append(page_starts, len(bucket_counts)), bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(page_starts)),
                "first": page_starts,
                "n": pages,
            }
        )


def _select_languages(
    likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shares over all languages, and over the subset with the best penalised likelihood."""
    unpenalised_shares, upper_bound = _run_em(
        likelihoods,
        segment_counts,
        np.ones((len(likelihoods), len(segment_counts)), bool),
    )
    ranks = np.argsort(np.argsort(-unpenalised_shares, axis=0, kind="stable"), axis=0)
    language_penalty = penalty * np.log(segment_counts * _SEGMENT_CHARS)
    offsets = counts_to_offsets(segment_counts)

    best_shares = np.zeros_like(unpenalised_shares)
    best_objective = np.full(len(segment_counts), -np.inf)
    for n_languages in range(1, len(likelihoods) + 1):
        text_idx = np.flatnonzero(
            upper_bound - n_languages * language_penalty > best_objective
        )
        if not len(text_idx):
            break
        segment_likelihoods = likelihoods[
            :, concat_ranges(offsets[text_idx], segment_counts[text_idx])
        ]
        shares, log_likelihood = _run_em(
            segment_likelihoods,
            segment_counts[text_idx],
            ranks[:, text_idx] < n_languages,
        )
        objective = log_likelihood - n_languages * language_penalty[text_idx]
        improved = objective > best_objective[text_idx]
        best_shares[:, text_idx[improved]], best_objective[text_idx[improved]] = (
            shares[:, improved],
            objective[improved],
        )
    return unpenalised_shares.T, best_shares.T


def _run_em(
    likelihoods: np.ndarray, segment_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM over the languages in ``language_mask``. Return each text's shares and log-likelihood."""
    offsets = counts_to_offsets(segment_counts)[:-1]
    shares = language_mask / language_mask.sum(axis=0)
    for _ in range(_EM_STEPS if language_mask.sum() > len(segment_counts) else 0):
        joint = likelihoods * np.repeat(shares, segment_counts, axis=1)
        shares = (
            np.add.reduceat(joint / joint.sum(axis=0), offsets, axis=1) / segment_counts
        )
    marginal = (likelihoods * np.repeat(shares, segment_counts, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(np.log(marginal), offsets)
