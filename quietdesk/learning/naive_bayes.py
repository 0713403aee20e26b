"""Naive Bayes built on DataFrame counts, so it scales to any number of labels and any vocabulary size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    when,
    zip_with,
)

from quietdesk.operators.skew import attach, rank
from quietdesk.runtime.scratch import materialize

# Jelinek-Mercer smoothing: the weight of the corpus-wide word distribution in each label's distribution.
_BACKGROUND_WEIGHT = 0.2
# Labels are scored in blocks of this size, one column per label, so each word in a text needs one row per block.
_LABELS_PER_BLOCK = 32


def classify(training: DataFrame, inference_df: DataFrame, key: str) -> DataFrame:
    """Train on ``words`` and ``label``, and return the ``predicted`` label for each ``key`` in ``inference_df``.

    ``confidence`` is that label's probability and ``doubt`` is the total for all others. A text with no
    in-vocabulary words gets the most frequent label. An empty training set produces an empty result.

    With background smoothing, a label that shares no word with a text is scored by its prior alone, so only
    observed (word, label block) pairs need to be joined, and the probabilities remain exact.
    """
    training = materialize(
        training.select("label", array_distinct("words").alias("words")),
        "training-words",
    )
    priors = training.groupBy("label").agg(
        (count("*") / lit(training.count())).alias("prior")
    )
    labels = _assign_label_blocks(materialize(priors, "label-priors"))
    weight_cols = [
        f"evidence_{offset}"
        for offset in range(max(min(labels.count(), _LABELS_PER_BLOCK), 1))
    ]

    tokens = inference_df.select(key, explode(array_distinct("words")).alias("word"))
    weights = attach(
        tokens,
        _group_weights_by_block(_compute_word_weights(training), labels, weight_cols),
        ["word"],
    ).drop("word")
    majority_fallback = inference_df.select(
        key, lit(0).alias("panel"), lit(0.0).alias(weight_cols[0])
    )
    weights = weights.unionByName(majority_fallback, allowMissingColumns=True)
    totals = weights.groupBy(key, "panel").agg(
        array(*map(F.sum, weight_cols)).alias("evidence")
    )

    global_best = F.min("leader").over(Window.partitionBy(key))
    block_odds = col("others") + (col("leader.label") != col("best.label")).cast("int")
    matched_odds = F.sum(block_odds * exp(col("best.cost") - col("leader.cost")))
    unmatched_odds = greatest(1 - F.sum("prior"), lit(0)) * exp(col("best.cost"))
    top_labels = _top_label_per_block(totals, labels, key).withColumn(
        "best", global_best
    )
    predictions = top_labels.groupBy(key, "best").agg(
        (matched_odds + unmatched_odds).alias("odds_against")
    )
    odds = col("odds_against")
    confidence = (1 / (1 + odds)).alias("confidence")
    error_probability = (odds / (1 + odds)).alias("doubt")
    return predictions.select(
        key, col("best.label").alias("predicted"), confidence, error_probability
    )


def _assign_label_blocks(priors: DataFrame) -> DataFrame:
    """Assign each label a zero-based block index (``panel``) and offset (``seat``), most frequent label first."""
    label_index = col("rank") - 1
    block_cols = {
        "panel": floor(label_index / _LABELS_PER_BLOCK),
        "seat": label_index % _LABELS_PER_BLOCK,
    }
    return materialize(
        rank(priors, [desc("prior"), "label"]).withColumns(block_cols).drop("rank"),
        "label-seats",
    )


def _group_weights_by_block(
    weights: DataFrame, labels: DataFrame, weight_cols: list[str]
) -> DataFrame:
    """Pivot weights into ``weight_cols``, one row per ``word`` and block (``panel``). Missing weights are null."""
    columns = [
        F.max(when(col("seat") == i, col("evidence"))).alias(name)
        for i, name in enumerate(weight_cols)
    ]
    return materialize(
        attach(weights, labels, ["label"]).groupBy("word", "panel").agg(*columns),
        "panel-evidence",
    )


def _top_label_per_block(totals: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Reduce each block's scored labels to the best (``leader``), odds against it (``others``) and total ``prior``."""
    blocks = labels.groupBy("panel").agg(
        sort_array(collect_list(struct("seat", "label", "prior"))).alias("all")
    )

    def score_label(label_info: Column, weight: Column) -> Column:
        cost = -(log(label_info["prior"]) + weight)
        return struct(
            cost.alias("cost"),
            label_info["label"].alias("label"),
            label_info["prior"].alias("prior"),
        )

    def add_odds(acc: Column, candidate: Column) -> Column:
        odds = exp(col("leader.cost") - candidate["cost"])
        return acc + when(candidate["label"] != col("leader.label"), odds).otherwise(0)

    candidates = F.filter(
        zip_with("all", "evidence", score_label),
        lambda label: label["cost"].isNotNull(),
    )
    scores = attach(totals, blocks, ["panel"]).withColumn("voted", candidates)
    return scores.withColumn("leader", array_min("voted")).select(
        key,
        "leader",
        aggregate("voted", lit(0.0), add_odds).alias("others"),
        aggregate(
            "voted", lit(0.0), lambda acc, candidate: acc + candidate["prior"]
        ).alias("prior"),
    )


def _compute_word_weights(training: DataFrame) -> DataFrame:
    """Compute the log-likelihood gain (``evidence``) for each observed ``word`` and ``label`` pair."""
    tokens = training.select("label", explode("words").alias("word"))
    counts = materialize(tokens.groupBy("word", "label").count(), "word-counts")
    with_totals = counts
    for key in ("word", "label"):
        with_totals = attach(
            with_totals,
            counts.groupBy(key).agg(F.sum("count").alias(f"{key}_total")),
            [key],
        )
    lift = (
        col("count")
        / col("label_total")
        / (col("word_total") / counts.agg(F.sum("count")).scalar())
    )
    weight = log1p(lift * (1 - _BACKGROUND_WEIGHT) / _BACKGROUND_WEIGHT)
    return materialize(
        with_totals.select("word", "label", weight.alias("evidence")), "word-evidence"
    )
