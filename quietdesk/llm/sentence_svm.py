"""A sentence-level string-kernel support vector machine, trained on document-level labels.

Every sentence of a negative text is negative. A positive text contains some positive sentences, but which
ones is unknown, so training alternates between selecting the highest-scoring sentences and refitting on them
(Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002). If each text is a single
sentence, this reduces to ordinary supervised training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quietdesk.llm.string_kernel import (
    FEATURES,
    SUBSEQUENCE_LENGTH,
    Nystroem,
    StringBatch,
    sentences,
)
from quietdesk.llm.text_arrays import counts_to_offsets, concat_ranges, slice_by_bytes

# A text is scored on its highest-margin sentences (its witnesses). Using a fraction avoids length bias.
WITNESS_FRACTION = 0.1

_EXAMPLES_PER_TEXT = 3
_FRAGMENT_CHARS = SUBSEQUENCE_LENGTH + 2
_REFITS = 3
# Thresholds for initial landmarks: the positive-to-negative rate ratio and the log-likelihood ratio.
_MIN_RATE_RATIO, _MIN_SURPRISE = 10.0, 10.0
_SLACK_COST = 1.0
_CALIBRATION_RIDGE = 0.1
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class SentenceSvm:
    """A fitted, fixed-size model: one weight per kernel feature, plus a logistic calibration for text scores."""

    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, n_landmarks: int) -> SentenceSvm:
        """Fit the model. Without discriminative features, it predicts the positive rate, clipped to [0.01, 0.99]."""
        if labels.all() or not labels.any():
            return cls._constant(labels)
        train = _TrainingSentences.of(texts, labels)
        weights, starts = train.telling_features(n_landmarks // 2)
        if not len(starts):
            return cls._constant(labels)

        ends = starts + SUBSEQUENCE_LENGTH
        negatives = np.empty(0, np.int64)
        for _ in range(_REFITS):
            margins = train.sentences.dot(weights)
            positives = train.examples(margins, True)
            hard_negatives = train.examples(margins, False)
            negatives = np.union1d(negatives, hard_negatives)
            for examples in (positives, hard_negatives):
                new_starts, new_ends = train.leading_fragments(
                    weights, examples, n_landmarks // (4 * _REFITS)
                )
                starts = np.append(starts, new_starts)
                ends = np.append(ends, new_ends)

            nystroem = Nystroem(train.sentences.cut_out(starts, ends))
            embeddings = nystroem.coordinates(
                train.sentences.take(np.concatenate([positives, negatives]))
            )
            coef, bias = _fit_svm(
                embeddings, np.arange(len(embeddings)) < len(positives)
            )
            weights = nystroem.feature_weights(coef)
        calibration_features = _build_calibration_features(
            train.sentences.dot(weights) + bias, train.text_offsets
        )
        return cls(weights, bias, _fit_logistic(calibration_features, labels))

    @classmethod
    def _constant(cls, labels: np.ndarray) -> SentenceSvm:
        prior = np.clip(labels.sum() / max(len(labels), 1), 0.01, 0.99)
        return cls(
            np.zeros(FEATURES, np.float32),
            0.0,
            np.array([0, 0, 0, np.log(prior / (1 - prior))]),
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is positive."""
        batch, text_offsets = sentences(texts)
        return _sigmoid(
            _build_calibration_features(
                batch.dot(self.weights) + self.bias, text_offsets
            )
            @ self.calibration
        )


@dataclass(frozen=True)
class _TrainingSentences:
    """The sentences of the training texts."""

    sentences: StringBatch
    text_offsets: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, labels: np.ndarray) -> _TrainingSentences:
        chunks = [sentences(texts[rows]) for rows in slice_by_bytes(texts)]
        offsets = counts_to_offsets(
            np.concatenate([np.diff(batch.offsets) for batch, _ in chunks])
        )
        text_offsets = counts_to_offsets(
            np.concatenate([np.diff(local_offsets) for _, local_offsets in chunks])
        )
        return cls(
            StringBatch(np.concatenate([batch.codes for batch, _ in chunks]), offsets),
            text_offsets,
            labels,
        )

    def telling_features(self, top_k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return initial weights and one position each for the gapless features most associated with positive texts.

        Features are ranked by log-likelihood ratio (LLR) against equal rates in both classes. Repeats within
        a text are down-weighted.
        """
        class_counts = np.zeros((2, FEATURES), np.float32)
        positions = np.zeros(FEATURES, np.int64)
        for label, start, end in zip(
            self.labels, self.text_offsets, self.text_offsets[1:]
        ):
            [(gapless, _)] = self.sentences.take(np.arange(start, end)).subsequences(
                max_skips=0
            )
            features, counts = np.unique(gapless[gapless > 0], return_counts=True)
            class_counts[int(label), features] += np.sqrt(counts)
            if label:
                positions[gapless] = self.sentences.offsets[start] + np.arange(
                    len(gapless)
                )

        priors = (class_counts.sum(axis=1, keepdims=True) + 1) / (
            class_counts.sum() + 2
        )
        features = np.flatnonzero(
            class_counts[1] / priors[1] > _MIN_RATE_RATIO * class_counts[0] / priors[0]
        )
        class_counts = class_counts[:, features]
        llr = (
            class_counts
            * np.log(
                np.maximum(class_counts, 1e-9) / (priors * class_counts.sum(axis=0))
            )
        ).sum(axis=0)
        best = np.argsort(-llr, kind="stable")[:top_k]
        best = best[llr[best] >= min(_MIN_SURPRISE, llr.max(initial=0) / 3)]
        weights = np.zeros(FEATURES, np.float32)
        weights[features[best]] = np.log1p(llr[best])
        return weights, positions[features[best]]

    def examples(self, margins: np.ndarray, label: bool) -> np.ndarray:
        """Return the indices of the highest-margin sentences of each text with the given label."""
        counts = np.diff(self.text_offsets)
        n_examples = np.minimum(
            _count_witnesses(counts) if label else counts, _EXAMPLES_PER_TEXT
        )
        return _top_sentences_by_margin(
            margins, self.text_offsets, n_examples * (self.labels == label)
        )

    def leading_fragments(
        self, weights: np.ndarray, examples: np.ndarray, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the fragments that contribute most to the margins of ``examples``.

        Fragments include some context, so as landmarks they let the next fit distinguish an insult from a
        similar but harmless word.
        """
        batch = self.sentences.take(examples)
        contributions = np.concatenate(
            [chunk.terms(weights) for chunk in batch.parts()]
        )
        peaks = _top_sentences_by_margin(
            contributions, batch.offsets, np.ones(len(batch), np.int64)
        )
        sentence_starts = self.sentences.offsets[examples]
        sentence_ends = self.sentences.offsets[examples + 1]
        starts = np.maximum(
            sentence_starts + peaks - batch.offsets[:-1] - 1, sentence_starts
        )
        ends = np.minimum(starts + _FRAGMENT_CHARS, sentence_ends)

        fragments = self.sentences.codes[
            np.minimum(starts[:, None] + np.arange(_FRAGMENT_CHARS), ends[:, None] - 1)
        ]
        _, first_idx, inverse = np.unique(
            fragments, axis=0, return_index=True, return_inverse=True
        )
        totals = np.bincount(inverse, contributions[peaks])
        best = np.argsort(-totals, kind="stable")[
            : min(top_k, np.count_nonzero(totals > 0))
        ]
        return starts[first_idx[best]], ends[first_idx[best]]


def _count_witnesses(sentence_counts: np.ndarray) -> np.ndarray:
    return np.ceil(sentence_counts * WITNESS_FRACTION).astype(np.int64)


def _top_sentences_by_margin(
    margins: np.ndarray, text_offsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the indices of the top ``counts[i]`` sentences of each text ``i``, by descending margin."""
    text_idx = np.repeat(np.arange(len(counts)), np.diff(text_offsets))
    return np.lexsort((-margins, text_idx))[concat_ranges(text_offsets[:-1], counts)]


def _build_calibration_features(
    margins: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return one row per text: the top two witness margins, the mean witness margin and an intercept term.

    A text with a single witness uses its margin twice.
    """
    counts = _count_witnesses(np.diff(text_offsets))
    top_margins = np.clip(
        margins[_top_sentences_by_margin(margins, text_offsets, counts)], -1, 1
    ).astype(np.float64)
    starts = counts_to_offsets(counts)[:-1]
    mean = np.add.reduceat(top_margins, starts) / counts
    return np.column_stack(
        [
            top_margins[starts],
            top_margins[starts + (counts > 1)],
            mean,
            np.ones(len(counts)),
        ]
    )


def _fit_svm(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimize the squared hinge loss with Newton's method (Chapelle, "Training an SVM in the Primal", 2007)."""
    signed_features = np.column_stack([features, np.ones(len(features), np.float32)])
    signed_features[~labels] *= -1
    ridge = np.append(np.ones(features.shape[1]), 1e-2) / _SLACK_COST

    def loss(coef: np.ndarray) -> float:
        return np.square(
            np.maximum(1 - signed_features @ coef, 0)
        ).sum() + ridge @ np.square(coef)

    coef = np.zeros(signed_features.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        support = signed_features[signed_features @ coef < 1]
        step = (
            np.linalg.solve(
                support.T @ support + np.diag(ridge), support.sum(axis=0)
            ).astype(np.float32)
            - coef
        )
        candidate = min((coef + step / 2**halvings for halvings in range(8)), key=loss)
        if loss(candidate) > 0.999 * loss(coef):
            break
        coef = candidate
    return coef[:-1], float(coef[-1])


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    ridge = _CALIBRATION_RIDGE * np.eye(features.shape[1])
    coef = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coef)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        coef -= np.linalg.solve(hessian, features.T @ (probs - labels) + ridge @ coef)
    return coef


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))
