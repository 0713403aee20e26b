"""Train a classifier on one DataFrame and apply it to another, handling empty and single-class training sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    desc,
    lit,
    map_from_arrays,
    try_element_at,
)


def fit_and_predict(
    estimator: Estimator,
    training: DataFrame,
    inference_df: DataFrame,
    label: str,
    allowed_labels: Sequence[object],
) -> DataFrame:
    """Fit on ``features`` and ``label``, then add ``predicted`` and ``probabilities`` to ``inference_df``.

    Labels must be in ``allowed_labels``. ``probabilities`` maps each label to its probability. With a single
    training class, its probability is 1. With no training rows, the map is empty and ``predicted`` is null.
    """
    label_counts = (
        training.groupBy(label)
        .count()
        .orderBy(desc("count"), label)
        .take(len(allowed_labels) + 1)
    )
    if {row[label] for row in label_counts} - set(allowed_labels):
        raise ValueError(f"{label} must be one of {allowed_labels}")
    label_type = training.schema[label].dataType.simpleString()
    classes = lit([row[label] for row in label_counts]).cast(f"array<{label_type}>")
    if len(label_counts) < 2:
        scored = inference_df.withColumn(
            "scores", array_repeat(lit(1.0), len(label_counts))
        )
    else:
        indexed = training.select(
            "features", (array_position(classes, col(label)) - 1).alias("label")
        )
        model = estimator.fit(indexed)
        scored = model.transform(inference_df).withColumn(
            "scores", vector_to_array(col("probability"))
        )
    best_index = array_position("scores", array_max("scores")).cast("int")
    return scored.select(
        *inference_df.columns,
        try_element_at(classes, best_index).alias("predicted"),
        map_from_arrays(classes, "scores").alias("probabilities"),
    )


def probability_of(label: Column) -> Column:
    """Return the probability ``fit_and_predict`` assigned to ``label``, or 0 if it was not in the training set."""
    return coalesce(try_element_at("probabilities", label), lit(0.0))
