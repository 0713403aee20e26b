"""Cluster tickets into topics by their text to find recurring problems that categories miss."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_max,
    array_union,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    log1p,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from quietdesk.functions.text import words
from quietdesk.operators.costly import repartition_small_scan
from quietdesk.operators.skew import attach, collect_ordered_list, top_per_group
from quietdesk.runtime.scratch import checkpoint, materialize
from quietdesk.schemas import schema

_TIE_BREAKER_DIMENSIONS = 4
_WORDS_PER_TOPIC = 5


def assign_topics(
    tickets: DataFrame, num_topics: int = 20, seed: int = 0, num_features: int = 2**15
) -> DataFrame:
    """Assign each ticket a one-based ``topic`` and its ``topic_words``. Both are null for tickets with no words.

    Topics are k-means clusters of weighted word vectors, so identical texts share a topic. Cosine distance
    is used because Euclidean distance would assign most short texts to one centroid near the origin. Each
    word is weighted individually, then hashed into one of ``num_features`` buckets.
    """
    title_words = words(col("title"))
    description_words = words(col("description"))
    tokenized = checkpoint(
        repartition_small_scan(
            tickets.select("ticket_number", "issue_type", "title", "description")
        ).select(
            "ticket_number",
            "issue_type",
            array_union(title_words, description_words).alias("words"),
            array_intersect(title_words, description_words).alias("echoed"),
        )
    )
    weights = materialize(_compute_word_weights(tokenized), "word-weights")
    vectors = checkpoint(_build_feature_vectors(tokenized, weights, num_features))
    if vectors.isEmpty():
        clustered = vectors.withColumn("prediction", lit(0))
    else:
        clustered = (
            KMeans(k=num_topics, distanceMeasure="cosine", seed=seed, maxIter=10)
            .fit(vectors)
            .transform(vectors)
        )
    topic_ids = clustered.select(
        "ticket_number", (col("prediction") + 1).cast("long").alias("topic")
    )
    assignments = tokenized.join(
        materialize(topic_ids, "topics"), "ticket_number", "left"
    )
    return attach(
        assignments, _get_top_topic_words(assignments, weights), ["topic"], "left"
    ).select("ticket_number", "issue_type", "topic", "topic_words")


def _compute_word_weights(tokenized: DataFrame) -> DataFrame:
    """Weight each word by its inverse document frequency and its title/description co-occurrence rate.

    Words in both fields tend to describe the problem. Greetings, signatures and boilerplate titles appear in only one.
    """
    tokens = tokenized.select(explode("words").alias("word"), "echoed")
    counts = tokens.groupBy("word").agg(
        count("*").alias("tickets"),
        count_if(array_contains("echoed", col("word"))).alias("echoes"),
    )
    idf = log1p(tokenized.agg(count("*")).scalar() / col("tickets"))
    cooccurrence_rate = (col("echoes") + 1) / (col("tickets") + 10)
    return counts.select("word", "tickets", (idf * cooccurrence_rate).alias("weight"))


def _build_feature_vectors(
    tokenized: DataFrame, weights: DataFrame, num_features: int
) -> DataFrame:
    """Build a sparse ``features`` vector for each ticket with at least one word.

    A few small, deterministic jitter values derived from the text are appended as tie-breakers. Otherwise,
    all texts that share no word with any centroid would be assigned to the first cluster.
    """
    tokens = attach(
        tokenized.select("ticket_number", explode("words").alias("word")),
        weights,
        ["word"],
    )
    feature_index = pmod(F.hash("word"), lit(num_features)).alias("place")
    entries = tokens.groupBy("ticket_number", feature_index).agg(
        F.max("weight").alias("weight")
    )
    sorted_entries = sort_array(collect_list(struct("place", "weight")))
    ticket_entries = entries.groupBy("ticket_number").agg(
        sorted_entries.alias("entries")
    )
    jitter_indices = sequence(
        lit(num_features), lit(num_features + _TIE_BREAKER_DIMENSIONS - 1)
    )
    indices = col("entries.place")
    values = col("entries.weight")
    jitter = transform(
        jitter_indices,
        lambda salt: xxhash64(indices, salt) / 2.0**70 * array_max(values),
    )
    features = _sparse_vector(
        num_features + _TIE_BREAKER_DIMENSIONS,
        concat(indices, jitter_indices),
        concat(values, jitter),
    )
    return ticket_entries.select("ticket_number", features.alias("features"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via a JSON round trip, since Spark has no built-in function to construct one."""
    fields = [
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    ]
    return from_json(
        to_json(struct(struct(*fields).alias("vector"))), schema(vector=VectorUDT())
    )["vector"]


def _get_top_topic_words(assignments: DataFrame, weights: DataFrame) -> DataFrame:
    counts = (
        assignments.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    relevance_order = [desc(col("count") * col("weight")), "word"]
    top_words = top_per_group(
        attach(counts, weights, ["word"]),
        ["topic"],
        relevance_order,
        _WORDS_PER_TOPIC,
        "place",
    )
    return top_words.groupBy("topic").agg(
        array_join(collect_ordered_list("place", "word"), " ").alias("topic_words")
    )
