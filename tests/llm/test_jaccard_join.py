"""Tests that the Jaccard join finds exactly the same links as a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quietdesk.llm import bloom_filter, shingle_sets
from quietdesk.llm.jaccard_join import JaccardJoin
from quietdesk.llm.prefix_signatures import PrefixScheme
from quietdesk.llm.shingle_sets import SHINGLE_BITS
from quietdesk.runtime.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan
from tests.support import temporary_settings as session_settings


def build_shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    )


def join_brute_force(rows):
    """Return the shingle sets, the linked pairs of row indices, and each row's group as a list of rows."""
    sets = [build_shingles(text) for _, text in rows]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if not sets[a].isdisjoint(sets[b])
    ]
    links = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    labels = list(range(len(rows)))
    for a, b in links:
        labels = [labels[a] if label == labels[b] else label for label in labels]
    return (
        sets,
        links,
        [
            [row for row, row_label in zip(rows, labels) if row_label == label]
            for label in labels
        ],
    )


def get_min_doc_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(1), []
    for seed, length in enumerate([6, 12, 30, 64, 130, 400]):
        original = words(length, seed)
        texts += [
            replace_random_words(
                original, rng.randrange(length // 30 + 2), 100 * seed + n
            )
            for n in range(25)
        ]
        texts += [
            original[: length - trim]
            for trim in range(0, length // 2, length // 20 + 1)
        ]
    omitted_original = words(150, 50)
    texts += [replace_random_words(omitted_original, 2, n) for n in range(60)]
    chain = words(400, 60)
    texts += [chain[start : start + 104] for start in range(0, 290, 10)]
    texts += [words(80, 70) + words(12 + n, 100 + n) for n in range(10)]
    texts += [words(rng.randrange(1, 14), n, vocabulary=2) for n in range(60)]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        (5000, "SAID  twice,\nword for word"),
        (5001, "éTé été"),
        *EDGE_CASE_ROWS,
    ]


def assert_matches_brute_force(join, rows):
    sets, links, groups = join_brute_force(rows)
    expected = [
        (doc_id, len(shingles), get_min_doc_id(group))
        for (doc_id, _), shingles, group in zip(rows, sets, groups)
    ]
    assert Counter(map(tuple, join.groups().collect())) == Counter(expected)
    degrees = Counter(node for link in links for node in link)
    expected = [(doc_id, degrees[index]) for index, (doc_id, _) in enumerate(rows)]
    assert Counter(map(tuple, join.link_counts().collect())) == Counter(expected)


def test_groups_and_link_counts_match_brute_force(spark, rows):
    assert_matches_brute_force(JaccardJoin.of(documents(spark, rows)), rows)


def test_finds_all_links_with_combinations_small_tiles_and_hot_shingles(
    spark, rows, hot_groups
):
    assert_matches_brute_force(
        JaccardJoin.of(
            documents(spark, rows), class_limits=(2, 12), tokens_per_block=4096
        ),
        rows,
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    text = words(104, 1)
    join = JaccardJoin.of(
        documents(spark, enumerate(map(" ".join, [text, text[:84], text[21:]])))
    )
    set_ids = {row.doc_id: row.set_id for row in join.membership().collect()}
    assert join.links().collect() == [(*sorted([set_ids[0], set_ids[1]]), 0.8)]


def test_deduplication_keeps_one_full_row_per_group(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = JaccardJoin.of(docs).deduplicated()
    groups = {tuple(group) for group in join_brute_force(rows)[2]}
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        actual
    )
    assert Counter(row.doc_id for row in actual) == Counter(map(get_min_doc_id, groups))


def test_deduplication_avoids_shuffle_and_sort_with_few_duplicates(spark):
    texts = [" ".join(words(50, seed % 20)) for seed in range(22)]
    deduplicated_df = JaccardJoin.of(documents(spark, enumerate(texts))).deduplicated()
    assert not re.search(
        "Exchange hashpartitioning|Sort", get_physical_plan(deduplicated_df)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(20))


def test_text_is_not_shuffled_when_candidates_exceed_broadcast_threshold(
    spark, monkeypatch
):
    def materialize_spy(df, label):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return materialize(df, label)

    plans = []
    texts = [
        " ".join(replace_random_words(words(200, n // 2), 1, n)) for n in range(20)
    ]
    monkeypatch.setattr(shingle_sets, "materialize", materialize_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert JaccardJoin.of(documents(spark, enumerate(texts))).links().count() == 10
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "\n".join(plans))
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "text#" in columns
    ]


@pytest.mark.parametrize("is_crowded", [False, True])
def test_saturated_bloom_filter_does_not_change_groups(
    spark, rows, monkeypatch, is_crowded
):
    monkeypatch.setattr(bloom_filter, "_MAX_WORDS", 1)
    monkeypatch.setattr(bloom_filter.BloomFilter, "is_crowded", is_crowded)
    assert_matches_brute_force(JaccardJoin.of(documents(spark, rows)), rows)


def test_empty_input_has_no_groups(spark):
    assert JaccardJoin.of(documents(spark, [])).groups().collect() == []


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 150),
    st.integers(0, 20),
    st.integers(0, 20),
    st.integers(3, 10),
    st.integers(),
)
def test_similar_sets_share_signature_with_sufficient_overlap_bound(
    overlap, only_first, only_second, threshold_tenths, seed
):
    rng = random.Random(seed)
    threshold = min(
        Fraction(threshold_tenths, 10),
        Fraction(overlap, overlap + only_first + only_second),
    )

    def generate_tokens(count):
        return [
            rng.randint(3, 12) << SHINGLE_BITS | rng.getrandbits(SHINGLE_BITS)
            for _ in range(count)
        ]

    shared = generate_tokens(overlap)
    scheme = PrefixScheme(threshold, (rng.randint(2, 4), rng.randint(4, 9)))
    first, second = (
        scheme.signatures(np.sort(shared + generate_tokens(n)), overlap + n)
        for n in (only_first, only_second)
    )
    assert any(
        min(first[signature], second[signature]) >= overlap
        for signature in first.keys() & second.keys()
    )
