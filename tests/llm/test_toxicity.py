"""Tests that the toxicity model is accurate on held-out documents and detects obfuscated insults."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from quietdesk.llm.queries import toxicity_scores
from quietdesk.llm.string_kernel import (
    GAP_DECAY,
    MAX_SKIPS,
    SUBSEQUENCE_LENGTH,
    Nystroem,
    StringBatch,
    sentences,
)
from quietdesk.llm.text_arrays import counts_to_offsets
from quietdesk.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

# The sentences and insults are synthetic test data.
NON_TOXIC_WORDS = "you are a the my friend teacher idiom studio more morning cloud closer is kind late here today very".split()
TOXIC_WORDS = ["idiot", "stupid", "moron"]


def generate_sentence(seed, *inserted):
    rng = random.Random(seed)
    words = [*rng.choices(NON_TOXIC_WORDS, k=7), *inserted]
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


def fit(spark, texts, labels):
    labels_df = spark.createDataFrame(list(labels), "doc_id long, toxic int")
    return ToxicityModel.fit(documents(spark, texts), labels_df)


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


def encode_strings(texts):
    return StringBatch(
        np.array([ord(char) for char in "".join(texts)], np.uint32),
        counts_to_offsets(list(map(len, texts))),
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_sentence(n, *([TOXIC_WORDS[n % 3]] if n < 90 else [])))
        for n in range(400)
    ]
    labels = [(n, int(n < 90)) for n in range(400)] + [
        (None, 1),
        (9001, 1),
        (9002, 0),
        (9004, None),
        (5, 0),
    ]
    return fit(spark, texts + EDGE_CASE_ROWS, labels)


def test_landmark_coordinates_reproduce_kernel():
    def extract_features(text):
        weights = Counter()
        for indices in combinations(range(len(text)), SUBSEQUENCE_LENGTH):
            if (
                skips := indices[-1] - indices[0] + 1 - SUBSEQUENCE_LENGTH
            ) <= MAX_SKIPS:
                weights["".join(text[index] for index in indices)] += GAP_DECAY**skips
        return weights

    landmarks = [" idiot ", "idiotic", "stupid"]
    texts = ["an idxiot", "ab", "stuupid idiots", "nothing alike"]
    kernel = [
        [
            sum(w * extract_features(b)[u] for u, w in extract_features(a).items())
            for b in landmarks
        ]
        for a in texts
    ]
    nystroem = Nystroem(encode_strings(landmarks))
    landmark_coords = nystroem.coordinates(encode_strings(landmarks))
    text_coords = nystroem.coordinates(encode_strings(texts))
    assert text_coords @ landmark_coords.T == pytest.approx(np.array(kernel), abs=1e-4)
    assert encode_strings(texts).dot(
        nystroem.feature_weights(landmark_coords[0])
    ) == pytest.approx(text_coords @ landmark_coords[0], abs=1e-4)


def test_splits_texts_into_normalized_sentences():
    batch, offsets = sentences(
        pa.array(["You, I.D.I.O.T! A  m o r o n?\nÉté", None, "word " * 100])
    )
    decoded = [
        "".join(map(chr, batch.codes[start:end])).split()
        for start, end in pairwise(batch.offsets)
    ]
    assert decoded[: offsets[2]] == [["you", "idiot"], ["a", "moron"], ["été"], []]
    assert sum(map(len, decoded[offsets[2] :])) == 100 and max(map(len, decoded)) < 30


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, model):
    obfuscated = [
        "IDIOT",
        "idxiot",
        "stuupid",
        "m.o.r.o.n",
        "s t u p i d",
        "mor*on",
        "id\u200biot",
        "stup1id",
    ]
    assert (
        min(
            scores(
                spark,
                model,
                [
                    generate_sentence(1000 + n, word)
                    for n, word in enumerate(obfuscated)
                ],
            )
        )
        >= THRESHOLD
    )
    assert (
        max(scores(spark, model, [generate_sentence(2000 + n) for n in range(200)]))
        < THRESHOLD
    )


def test_toxicity_scores_equally_at_start_and_end_of_long_text(spark, model):
    clean = " ".join(map(generate_sentence, range(9000)))
    toxic = " ".join(generate_sentence(n, "moron") for n in range(1500))
    start_score, end_score, clean_score = scores(
        spark, model, [f"{toxic} {clean}", f"{clean} {toxic}", clean]
    )
    assert (
        start_score == pytest.approx(end_score)
        and end_score > 0.9
        and clean_score < THRESHOLD
    )


def test_drop_toxic_keeps_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "You idiot.")])
    )
    actual = model.drop_toxic(docs).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        EDGE_CASE_ROWS
    ) and preserves_conflicting_columns(actual)
    assert model.drop_toxic(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.01), ([(1, 0)], 0.01), ([(1, 1)], 0.99)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, expected):
    assert scores(
        spark, fit(spark, [(1, "some text")], labels), ["other", None]
    ) == pytest.approx([expected] * 2)


def test_precision_and_recall_on_held_out_documents(spark, large_sample):
    predictions_df = toxicity_scores(spark, large_sample).join(
        spark.read.parquet(f"{large_sample}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.predicted, row.toxic)
        for row in predictions_df.filter("held_out").collect()
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
