"""Test that each pipeline stage removes exactly the documents it targets."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from quietdesk.llm import toxicity
from quietdesk.operators import components
from quietdesk.runtime.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    preserves_conflicting_columns,
    with_conflicting_columns,
    words,
)


def write_corpus(folder, rows=(), labels=(), benchmark_items=()):
    tables = {
        "documents": (rows, DOCUMENT_SCHEMA),
        "labels": (labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})),
        "benchmark": (
            benchmark_items,
            pa.schema({"item_id": pa.int64(), "text": pa.string()}),
        ),
    }
    for name, (records, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_produces_expected_documents(spark, tmp_path):
    # The texts, including the insult, are synthetic test data.
    texts = {doc_id: words(100, doc_id) for doc_id in range(120)}
    texts |= {doc_id: [*words(8, doc_id), "idiot"] for doc_id in range(200, 240)}
    texts |= {
        300: texts[1],
        301: replace_random_words(texts[2], 1, 0),
        400: [*words(30, 400), *words(12, 999)],
    }
    rows = [
        (doc_id, " ".join(text), "en", f"source{doc_id % 3}")
        for doc_id, text in texts.items()
    ] + EDGE_CASE_ROWS
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in texts if doc_id < 230]
    corpus_dir = write_corpus(tmp_path, rows, labels, [(1, " ".join(words(20, 999)))])

    results = [
        with_conflicting_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir), name))
    assert all(df.columns == results[0].columns for df in results[:-1])
    assert preserves_conflicting_columns(results[-2].collect())

    original, non_toxic, deduplicated, decontaminated, mixed, tokenized = (
        Counter(row.doc_id for row in df.collect()) for df in results
    )
    assert original - non_toxic == Counter(range(200, 240))
    assert non_toxic - deduplicated == Counter([300, 301, 9004])
    assert deduplicated - decontaminated == Counter([400])
    assert set(mixed) <= set(decontaminated) and {
        mixed[doc_id] for doc_id in range(120)
    } == {3}
    assert tokenized == mixed


def test_early_stages_release_training_memory_and_find_small_graph_components_in_one_step(
    spark, tmp_path, monkeypatch
):
    def materialize_spy(df, label):
        calls.append(label)
        return materialize(df, label)

    calls, tokens = [], words(400, 1)
    monkeypatch.setattr(
        toxicity,
        "release_unused_memory",
        lambda: calls.append("released"),
        raising=False,
    )
    monkeypatch.setattr(components, "materialize", materialize_spy)
    corpus_dir = write_corpus(
        tmp_path,
        [(start, " ".join(tokens[start : start + 104])) for start in range(0, 290, 10)],
    )
    non_toxic_df = corpus_pipeline.drop_toxic(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_near_duplicates(
            spark, non_toxic_df, corpus_dir
        ).collect()
    ] == [0]
    assert calls == ["released", "components"]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.collect() == []
    )
