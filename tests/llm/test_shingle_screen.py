"""Tests that the prefilter avoids shuffling most shingles of unrelated texts and never prunes a set with a match."""

from fractions import Fraction

import numpy as np

from quietdesk.llm.jaccard_join import JaccardJoin
from quietdesk.llm.shingle_screen import filter_candidate_sets
from tests.llm.support import documents, replace_random_words, words


def test_unrelated_texts_shuffle_few_bytes_per_shingle(spark, monkeypatch):
    texts = [
        *(words(500, seed) for seed in range(200)),
        replace_random_words(words(500, 0), 2, 1),
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    output_dfs = []
    map_in_arrow = type(docs).mapInArrow

    def map_in_arrow_spy(df, *args):
        output_dfs.append(map_in_arrow(df, *args))
        return output_dfs[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    assert JaccardJoin.of(docs).links().count() == 1
    assert sum(df.toArrow().nbytes for df in output_dfs) < 4 * 500 * len(texts)


def test_prunes_only_sets_with_too_many_unshared_probes(spark):
    cases = {
        "just enough": (1, [10, 11, 12]),
        "its partner": (2, [12, 13]),
        "one too many": (3, [12, 20, 21, 22]),
        "a copy, which is no partner": (3, [12, 20, 21, 22]),
        "saved by a hot shingle": (4, [30, 31, 99]),
        "one of two with the same tag": (5, [40, 41, 42]),
        "the other": (5 - (1 << 32), [40, 41, 42]),
    }
    rows = [(set_id, 10, len(probes), probes) for set_id, probes in cases.values()]
    probes_df = spark.createDataFrame(
        rows, "set_id long, size long, n_probes long, probes array<long>"
    ).coalesce(1)
    candidates_df = filter_candidate_sets(
        probes_df.drop("probes").distinct(), probes_df, np.array([99]), Fraction(4, 5)
    )
    assert sorted(row.set_id for row in candidates_df.collect()) == [
        5 - (1 << 32),
        1,
        2,
        4,
        5,
    ]
