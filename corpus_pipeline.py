"""Convert raw documents to token shards: filter toxicity, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the directory containing the corpus tables. All but the last stage return rows of ``docs`` unchanged, so
nulls, empty texts and extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quietdesk.llm.corpus import (
    Corpus,
    build_rotating_mixture,
    write_and_checksum_tokens,
)
from quietdesk.llm.jaccard_join import JaccardJoin
from quietdesk.runtime.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the corpus labels. A no-op if there are no toxic labels."""
    return Corpus(spark, sf_dir).toxicity_model().drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact or near duplicates. Documents with no words are always kept."""
    return JaccardJoin.of(docs).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return Corpus(spark, sf_dir).decontaminator().drop_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document up to three times. Null counts as a source."""
    return build_rotating_mixture(docs).apply(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids for every row, including duplicates, and return their shard positions and checksums."""
    return write_and_checksum_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet for the next."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
