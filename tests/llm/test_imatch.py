"""Test that I-Match fingerprints depend on lexicon terms and that similarity decreases with more edits."""

import math
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, xxhash64

from quietdesk.llm.imatch import IMatch, fingerprint_similarity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, collect_sorted_tuples

TEXTS = [["the", *words(200, seed, vocabulary=4000)] for seed in range(80)]
ROWS = [*enumerate(map(" ".join, TEXTS)), *EDGE_CASE_ROWS]


@pytest.fixture
def imatch(spark):
    return IMatch.fit(documents(spark, ROWS))


def compute_similarities(spark, imatch, pairs):
    pairs_df = spark.createDataFrame(pairs, "first string, second string")
    pairs_df = imatch.with_fingerprint(
        imatch.with_fingerprint(pairs_df, "first", "a"), "second", "b"
    )
    return [
        row[0]
        for row in pairs_df.select(fingerprint_similarity(col("a"), col("b"))).collect()
    ]


def test_lexicon_contains_terms_within_idf_range(spark, imatch):
    doc_freqs = Counter(
        term
        for _, text in ROWS
        for term in set(re.findall(r"\w+", (text or "").lower()))
    )
    expected_terms = [
        (term,)
        for term, doc_freq in doc_freqs.items()
        if doc_freq > 1 and 1.5 <= math.log(len(ROWS) / doc_freq) <= 9
    ]
    assert collect_sorted_tuples(imatch.lexicon) == collect_sorted_tuples(
        spark.createDataFrame(expected_terms, "term string").select(xxhash64("term"))
    )


def test_fingerprint_ignores_order_case_repeats_stop_words_and_typos(spark, imatch):
    text = " ".join(TEXTS[0])
    pairs = [
        (text, ", ".join(TEXTS[0][:0:-1]).upper()),
        (text, f"{text} tpyo {text}"),
        (None, ""),
        ("", "?!"),
    ]
    assert compute_similarities(
        spark, imatch, [*pairs, ("short one", "other words"), (None, text)]
    ) == [1, 1, 1, 1, 0, 0]


def test_similarity_decreases_as_more_words_are_replaced(spark, imatch):
    edit_counts = (2, 20, 70, 201)
    pairs = [
        (" ".join(a), " ".join(b[:num_edits] + a[num_edits:]))
        for num_edits in edit_counts
        for a, b in zip(TEXTS[:20], TEXTS[20:])
    ]
    similarities = compute_similarities(spark, imatch, pairs)
    light_edit_sim, moderate_edit_sim, heavy_edit_sim, full_edit_sim = (
        sum(similarities[start : start + 20]) / 20 for start in range(0, 80, 20)
    )
    assert (
        light_edit_sim > 0.7 > moderate_edit_sim > heavy_edit_sim > 0.05 > full_edit_sim
    )


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(spark, imatch):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    broadcast_df = imatch.with_fingerprint(docs_df)
    joined_df = replace(imatch, max_shipped_terms=0).with_fingerprint(docs_df)
    broadcast_rows = broadcast_df.collect()
    assert (
        Counter(broadcast_rows) == Counter(joined_df.collect())
        and len(broadcast_rows) == len(ROWS)
        and preserves_conflicting_columns(broadcast_rows)
    )
    assert not re.search("Exchange|Python", get_physical_plan(broadcast_df))


def test_model_fit_on_empty_corpus_still_distinguishes_texts(spark):
    imatch = IMatch.fit(documents(spark, []))
    assert imatch.with_fingerprint(documents(spark, [])).collect() == []
    assert compute_similarities(spark, imatch, [("a b", "b a"), ("a b", "c d")]) == [
        1,
        0,
    ]
