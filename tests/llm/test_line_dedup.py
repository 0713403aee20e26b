"""Tests that line deduplication removes repeated passages at any offset and keeps the first occurrence."""

import random
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from quietdesk.llm.line_dedup import remove_repeated_chunks
from quietdesk.llm.queries import texts_without_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, temporary_settings

PASSAGE = [f"shared line {number}" for number in range(40)]


def run_line_dedup(spark, texts, **options):
    """Deduplicate texts given as lists of lines and return the remaining lines. Document IDs follow input order."""
    results = remove_repeated_chunks(
        documents(spark, enumerate(map("\n".join, texts))), **options
    ).collect()
    assert all(row.n_lines == len(texts[row.doc_id]) for row in results)
    return [row.text.splitlines() for row in sorted(results)]


def test_removes_passages_at_any_offset_and_keeps_short_single_lines(spark):
    paragraph = " ".join(words(51, 1))
    fifty_word_line = " ".join(words(50, 2))
    texts = [
        [
            "title",
            *PASSAGE,
            "end",
            "Thanks!",
            "",
            "zero",
            paragraph,
            "and",
            fifty_word_line,
        ],
        ["one", "two", "three", *PASSAGE],
        [*PASSAGE, "four", "Thanks!", "", "five", paragraph, "six", fifty_word_line],
        ["chorus a", "chorus b", "verse", "chorus a", "chorus b"],
        ["Chorus a", "chorus b "],
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        ["one", "two", "three"],
        ["four", "Thanks!", "", "five", "six", fifty_word_line],
        ["chorus a", "chorus b", "verse"],
        texts[4],
    ]


def test_chunk_boundaries_resynchronize_after_shift_or_edit(spark):
    hashes = [xxhash64(lit(line)) for line in PASSAGE]
    rolling_hashes = [
        None,
        *spark.range(1).select(*map(xxhash64, hashes, hashes[1:])).first(),
    ]
    minima = [
        i
        for i in range(2, 39)
        if rolling_hashes[i] < min(rolling_hashes[i - 1], rolling_hashes[i + 1])
    ]

    def get_chunks(start, end):
        return set(
            pairwise([start, *(i for i in minima if start + 1 < i < end - 1), end])
        )

    texts = [PASSAGE, PASSAGE[5:], [*PASSAGE[:20], "edited", *PASSAGE[21:]]]
    actual = sorted(
        remove_repeated_chunks(
            documents(spark, enumerate(map("\n".join, texts)))
        ).collect()
    )
    aligned_chunks = [
        set(),
        get_chunks(5, 40) & get_chunks(0, 40),
        (get_chunks(0, 20) | get_chunks(21, 40)) & get_chunks(0, 40),
    ]
    assert [row.n_chunks_removed for row in actual] == list(map(len, aligned_chunks))
    assert [row.text.splitlines() for row in actual] == [PASSAGE, [], ["edited"]]
    assert (
        all(
            len(get_chunks(*span) - get_chunks(0, 40)) <= 1
            for span in [(5, 40), (0, 20), (21, 40)]
        )
        and len(minima) > 8
    )


def test_removes_excerpts_regardless_of_chunk_alignment(spark):
    paragraph = " ".join(words(51, 1))
    original = [*PASSAGE[:9], paragraph, *PASSAGE[9:]]
    excerpts = [
        [paragraph],
        *(original[start : start + size] for size in (2, 3) for start in range(38)),
    ]
    context_lines = [
        [f"before {number}", f"after {number}"] for number in range(len(excerpts))
    ]
    texts_with_excerpts = [
        [before, *excerpt, after]
        for (before, after), excerpt in zip(context_lines, excerpts)
    ]
    assert run_line_dedup(spark, [original, original, *texts_with_excerpts]) == [
        original,
        [],
        *context_lines,
    ]


def test_removes_double_spaced_passage(spark):
    double_spaced = "\n\n".join(PASSAGE).split("\n")
    assert run_line_dedup(
        spark, [double_spaced, ["before", *double_spaced, "after"]]
    ) == [double_spaced, ["before", "after"]]


def test_removes_only_lines_in_previously_seen_adjacent_pairs(spark):
    rng = random.Random(3)
    texts = [
        [f"line {rng.randrange(8)}" for _ in range(rng.randrange(1, 12))]
        for _ in range(80)
    ]
    seen_pairs, removed_count = set(), 0
    for lines, remaining_lines in zip(texts, run_line_dedup(spark, texts, radius=2)):
        removable = set()
        for index, pair in enumerate(zip(lines, lines[1:])):
            removable |= {index, index + 1} if pair in seen_pairs else set()
            seen_pairs.add(pair)
        assert Counter(lines) - Counter(remaining_lines) <= Counter(
            lines[index] for index in removable
        )
        removed_count += len(lines) - len(remaining_lines)
    assert removed_count > 0


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0))
    assert run_line_dedup(spark, [["a", "b"], ["c", "d"], ["a", "b"]]) == [
        ["a", "b"],
        ["c", "d"],
        [],
    ]


def test_returns_all_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "first\nsecond"),
        (5, "first\nsecond"),
        (5, "first\nsecond"),
        (6, "\n" * 50_000),
    ]
    actual = remove_repeated_chunks(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [(None, "") if row == (None, "first\nsecond") else row for row in rows]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert sum(
        row.n_lines_removed for row in actual
    ) == 2 and preserves_conflicting_columns(actual)
    assert {row.n_lines for row in actual if row.text is None} == {0}


def test_texts_are_shuffled_once(spark, sample):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = texts_without_repeats(spark, sample)
        assert any(row.n_lines_removed for row in result_df.collect())
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("documents.parquet")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
