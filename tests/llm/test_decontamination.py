"""Test that decontamination flags exactly the same words as a brute-force n-gram search."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quietdesk.llm import decontamination
from quietdesk.llm.decontamination import Decontaminator
from quietdesk.llm.queries import benchmark_contamination
from quietdesk.llm.text_arrays import WordBatch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan

QUESTION = " ".join(words(25, 1))
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, "Asked again: " + QUESTION[:100]),
    (9, "Word, for WORD"),
    (3, "ÉTÉ"),
    (4, None),
    (5, "?!"),
    (None, "without an id"),
    (6, " ".join(words(14, 2, vocabulary=2))),
    (7, "averyveryverylongwordthatendswithx"),
]
ROWS = [
    (1, f"Before. {QUESTION.upper()}, after."),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:])),
    (4, "averyveryverylongwordthatendswithy word for"),
    (5, "word"),
    *(
        (
            100 + seed,
            " ".join(words(random.Random(seed).randrange(400), seed, vocabulary=2)),
        )
        for seed in range(30)
    ),
    *EDGE_CASE_ROWS,
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_contamination_brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - 9, 1) if item_tokens else 0):
            ngram_index.setdefault(item_tokens[start : start + 10], set()).add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        doc_tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(doc_tokens) - size + 1):
                if item_ids := ngram_index.get(doc_tokens[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(doc_tokens), len(matched_positions), tuple(
            sorted(matched_item_ids)
        )


@pytest.mark.parametrize(
    "max_index_bytes", [1 << 20, 1500], ids=["one part", "several parts"]
)
def test_annotations_match_brute_force(spark, max_index_bytes):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    annotated_rows = (
        Decontaminator(benchmark(spark), max_index_bytes=max_index_bytes)
        .annotate(docs_df)
        .collect()
    )
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in annotated_rows
    )
    assert actual == Counter(find_contamination_brute_force(ROWS, BENCHMARK_ITEMS))
    assert all(
        row.n_hit == sum(span.n_words for span in row.spans) for row in annotated_rows
    )
    assert preserves_conflicting_columns(annotated_rows)


def test_drops_spans_or_documents_without_shuffle(spark):
    docs_df = documents(
        spark, [ROWS[0], (2, "clean"), (3, None), (4, "né ÉTÉ, ça: word for word")]
    )
    decontaminator = Decontaminator(benchmark(spark))
    texts = [row.text for row in decontaminator.drop_spans(docs_df).collect()]
    assert texts == ["Before. , after.", "clean", None, "né , ça: "]
    decontaminated_df = decontaminator.drop_documents(docs_df)
    assert [row.doc_id for row in decontaminated_df.collect()] == [
        2,
        3,
    ] and decontaminated_df.columns == docs_df.columns
    assert "Exchange" not in get_physical_plan(decontaminated_df)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert Decontaminator(benchmark(spark, [])).drop_documents(
        documents(spark, EDGE_CASE_ROWS)
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        Decontaminator(benchmark(spark)).annotate(documents(spark, [])).collect() == []
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        WordBatch, "_hashes", lambda self: np.zeros(len(self), np.uint64)
    )
    index = decontamination._WindowIndex.of(
        pa.table({"item_id": [1, 2], "window": ["red fox", "old dog"]})
    )
    empty_spans = pa.array(
        [[], []], pa.list_(pa.struct({"first_word": pa.int64(), "n_words": pa.int64()}))
    )
    result = index.scan(pa.array(["red dog", "an old dog"]), empty_spans)
    assert (result["n_hit"].tolist(), result["item_ids"].to_pylist()) == (
        [0, 2],
        [[], [2]],
    )


def test_contamination_query_reports_every_document(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in find_contamination_brute_force(
            rows, spark.read.parquet(f"{sample}/benchmark.parquet").collect()
        )
    }
    assert set(map(tuple, benchmark_contamination(spark, sample).collect())) == expected
    assert any(row[-1] for row in expected)
