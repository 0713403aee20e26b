"""Tests for language identification on held-out documents and language proportions in mixed texts."""

import random
from collections import Counter

import pytest

from quietdesk.llm.language_id import LanguageModel
from quietdesk.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

# Synthetic languages for testing.
SYLLABLES = {
    "aa": "ka ta na mi ro su",
    "bb": "sch ein ung der ach ta",
    "cc": "да ко ми ст ро",
    "dd": "漢 字 語 文",
}


def generate_text(language, num_chars, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_chars)
    )[:num_chars]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(language, 500, seed), language)
        for language in SYLLABLES
        for seed in range(1, 9)
    ]
    edge_cases = [
        (1, generate_text("aa", 900, 20), "aa"),
        (2, None, "ee"),
        (3, "no language", None),
        (None, "", "aa"),
    ]
    return LanguageModel.fit(documents(spark, rows + edge_cases))


def test_predicts_language_of_held_out_documents(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = document_languages(spark, sample).join(labels_df, "doc_id").collect()
    held_out = [row for row in predictions if row.held_out]
    assert 0.2 < len(held_out) / len(predictions) < 0.3 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)


def test_detects_languages_and_proportions_in_mixed_texts(spark, model):
    texts = [
        generate_text("aa", 700) + " " + generate_text("bb", 300),
        " ".join(
            [
                generate_text("dd", 400),
                generate_text("cc", 1000).upper(),
                generate_text("aa", 600),
            ]
        ),
        generate_text("bb", 3000) + " " + generate_text("cc", 25),
    ]
    predictions = sorted(model.annotate(documents(spark, enumerate(texts))).collect())
    expected = [{"aa": 0.7, "bb": 0.3}, {"cc": 0.5, "aa": 0.3, "dd": 0.2}, {"bb": 1}]
    for row, proportions in zip(predictions, expected):
        assert [language for language, _ in row.languages] == list(
            proportions
        ) and row.lang_pred == row.languages[0].lang
        assert dict(map(tuple, row.languages)) == pytest.approx(proportions, abs=0.04)
        assert row.score == pytest.approx(proportions[row.lang_pred], abs=0.04)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 🙂"), (2, "λόγος")]
    predictions = model.annotate(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(
        rows
    ) and preserves_conflicting_columns(predictions)
    for row in predictions:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])
    assert [row.score for row in predictions if row.doc_id == 2] < [0.9]


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert [
        row.lang_pred
        for row in model.annotate(documents(spark, [(1, "words")])).collect()
    ] == ["und"]
    assert model.annotate(documents(spark, [])).collect() == []


def test_rejects_model_exceeding_size_limit(spark):
    with pytest.raises(ValueError):
        LanguageModel.fit(
            documents(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_model_bytes=1 << 20
        )
