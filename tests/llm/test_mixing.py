"""Tests that a mixture meets each source's target to within one document and never exceeds the copy limit."""

from collections import Counter

import pytest

from quietdesk.llm.corpus import build_rotating_mixture
from quietdesk.llm.mixing import Mixture
from quietdesk.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, temporary_settings, collect_sorted_tuples


def source(name, first_id, sizes):
    return [
        (first_id + index, "word " * size, "en", name)
        for index, size in enumerate(sizes)
    ]


def assert_near_targets(allocations):
    for name in {row.source for row in allocations}:
        source_rows = [row for row in allocations if row.source == name]
        expected_copies = source_rows[0].target / max(source_rows[0].source_size, 1)
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert all(abs(row.copies - expected_copies) < 1 for row in source_rows)
        assert abs(
            sum(row.size * row.copies for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # The 1,000 words are split 1:2:3:1. "b" hits its cap immediately; "a" only after receiving its share of the excess.
    rows = (
        source("B", 0, [4] * 100) + source("a", 100, [1] * 120) + source("b", 300, [10])
    )
    docs = documents(spark, rows + source(None, 400, [47] * 10))
    allocations = build_rotating_mixture(docs).draw(docs).collect()
    assert {row.source: row.target for row in allocations} == pytest.approx(
        {"B": 305, "a": 360, "b": 30, None: 305}
    )
    assert_near_targets(allocations)


def test_edge_case_output_matches_allocations_regardless_of_partitioning(spark):
    rows = [
        *source("web", 0, range(200)),
        *source("blank", 300, [0]),
        *source("unwanted", 400, [9]),
        *EDGE_CASE_ROWS,
    ]
    weights = [
        ("web", 1.0),
        ("web", 1.0),
        ("blank", 5.0),
        (None, 3.0),
        ("unwanted", None),
        ("absent", 9.0),
    ]
    mixture = Mixture(spark.createDataFrame(weights, "source string, weight double"))
    allocations = mixture.draw(documents(spark, rows[::-1], partitions=1)).collect()
    assert len(allocations) == len(rows) and {
        row.target for row in allocations if row.source in ("blank", "unwanted")
    } == {0}
    assert_near_targets(allocations)

    docs = with_conflicting_columns(documents(spark, rows, partitions=5))
    mixed_df = mixture.apply(docs)
    actual = mixed_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row.doc_id for row in allocations for _ in range(row.copies)
    )
    assert mixed_df.columns == docs.columns and preserves_conflicting_columns(actual)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert collect_sorted_tuples(build_rotating_mixture(docs).apply(docs)) == []


def test_source_mix_allocates_full_word_budget(spark, sample):
    allocations = source_mix(spark, sample).collect()
    assert sum(
        {row.source: row.target for row in allocations}.values()
    ) == pytest.approx(sum(row.size for row in allocations))
    assert all(
        row.taken == row.size * row.copies <= 3 * row.size for row in allocations
    )
    assert_near_targets(allocations)


def test_texts_are_shuffled_once(spark):
    docs = documents(spark, source("web", 0, range(20)))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning(cast(key" not in get_physical_plan(
            build_rotating_mixture(docs).apply(docs)
        )
