"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url). Each query takes ``(spark, folder)``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size, sort_array

from quietdesk.llm import url_filter
from quietdesk.llm.corpus import (
    SITE_RULES,
    Corpus,
    is_held_out,
    build_rotating_mixture,
    write_and_checksum_tokens,
)
from quietdesk.llm.jaccard_join import JaccardJoin
from quietdesk.llm.language_id import LanguageModel
from quietdesk.llm.line_dedup import remove_repeated_chunks
from quietdesk.llm.pseudonyms import pseudonymize
from quietdesk.llm.toxicity import THRESHOLD

PSEUDONYM_KEY_SETTING = "spark.quietdesk.pseudonymSecret"
_PROCESS_FALLBACK_KEY = secrets.token_hex()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document by a mixture with rotating source weights."""
    docs = Corpus(spark, folder).documents()
    sampled = (
        build_rotating_mixture(docs)
        .draw(docs)
        .withColumn("taken", col("size") * col("copies"))
    )
    return sampled.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark, and a digest of the matched item IDs."""
    corpus = Corpus(spark, folder)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    annotated = corpus.decontaminator().annotate(corpus.documents())
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    corpus = Corpus(spark, folder)
    score = corpus.toxicity_model().score("text").alias("score")
    scored = corpus.documents().select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language with a model trained without the 25% holdout set."""
    docs = Corpus(spark, folder).documents()
    annotated = LanguageModel.fit(docs.filter(~is_held_out())).annotate(docs)
    languages = array_join(col("languages")["lang"], ",").alias("languages")
    return annotated.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", languages
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by URL. Site rules label matching pages, and rules mined from those classify the rest."""
    pages = Corpus(spark, folder).pages().select("page_id", "url")
    mined_rules = url_filter.mine_rules(url_filter.apply_site_rules(pages, SITE_RULES))
    return url_filter.classify_urls(pages, mined_rules, SITE_RULES).drop("url")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages across documents, keeping the first occurrence of each."""
    return remove_repeated_chunks(
        Corpus(spark, folder).documents().select("doc_id", "text")
    )


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write token shards and read back each document's position, length and checksum."""
    return write_and_checksum_tokens(Corpus(spark, folder).documents())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin.of(Corpus(spark, folder).documents()).groups()


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document.

    The key is read from ``spark.quietdesk.pseudonymSecret``. If unset, a random per-process key is used,
    so the pseudonyms cannot be restored or linked after the process exits.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _PROCESS_FALLBACK_KEY)
    return pseudonymize(Corpus(spark, folder).documents().select("doc_id", "text"), key)
