"""Forecast issue recurrence and predict the priority a model will assign to each pattern."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    when,
)

from quietdesk.functions.times import midnight
from quietdesk.learning.classifier import fit_and_predict, probability_of
from quietdesk.operators.answers import priority_level, get_reusable_answers
from quietdesk.operators.history import SCOPE_KEY
from quietdesk.operators.patterns import MIN_PATTERN_TICKETS
from quietdesk.runtime.scratch import checkpoint
from quietdesk.schemas import PATTERN_TYPES

# Lookback window of each count feature, in periods.
_LOOKBACK_PERIODS = (1, 2, 4, 8)


def forecast_recurrence(
    tickets: DataFrame, forecast_day: date, days: int = 30, train_periods: int = 3
) -> DataFrame:
    """Predict the ``probability`` that each known recurring issue forms a pattern in the next ``days`` days.

    The model trains on the last ``train_periods`` periods, whose outcomes were known by ``forecast_day``.
    This bounds the number of labelled rows per issue, while features still use its full ticket history.
    ``recurred`` holds the actual outcome, for evaluation.
    """
    if train_periods < 1:
        raise ValueError("at least one rehearsal is needed")
    # Period 0 is the forecast period, period 1 is the previous one, and so on.
    period = -floor(datediff(col("created").cast("date"), lit(forecast_day)) / days)
    lag = col("period") - col("target")

    def count_tickets_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    examples = checkpoint(
        tickets.filter(col("created").isNotNull() & (col("issue_type") != ""))
        .groupBy(*SCOPE_KEY, period.alias("period"))
        .count()
        .withColumn("target", explode(sequence(lit(0), lit(train_periods))))
        .groupBy(*SCOPE_KEY, "target")
        .agg(
            count_tickets_if(lag > 0).alias("history_count"),
            (count_tickets_if(lag == 0) >= MIN_PATTERN_TICKETS).alias("recurred"),
            *(
                count_tickets_if(lag.between(1, lookback)).alias(f"last_{lookback}")
                for lookback in _LOOKBACK_PERIODS
            ),
        )
        .filter(col("history_count") >= MIN_PATTERN_TICKETS)
    )
    count_cols = [
        "history_count",
        *(f"last_{lookback}" for lookback in _LOOKBACK_PERIODS),
    ]
    scored = _fit_and_predict_logistic(
        examples,
        [log1p(name) for name in count_cols],
        col("target") > 0,
        "recurred",
        [True, False],
    )
    probability = F.round(probability_of(lit(True)), 6)
    return scored.select(
        *SCOPE_KEY, "history_count", "recurred", probability.alias("probability")
    )


def predict_priorities(cache: DataFrame, train_before: date) -> DataFrame:
    """Predict the priority of cache entries created on or after ``train_before`` from pattern type and size.

    Both features are available before calling a model, so urgent patterns can be prioritized for paid calls.
    """
    examples = checkpoint(
        get_reusable_answers(cache).select(
            "cache_key",
            "created_at",
            "pattern_type",
            array_size("ticket_numbers").alias("size"),
            priority_level().alias("priority"),
        )
    )
    features = [
        log1p("size"),
        *(
            (col("pattern_type") == type_name).cast("double")
            for type_name in PATTERN_TYPES
        ),
    ]
    is_train = col("created_at") < midnight(train_before)
    scored = _fit_and_predict_logistic(
        examples, features, is_train, "priority", ["high", "medium", "low"]
    )
    return scored.select(
        "cache_key",
        "priority",
        coalesce("predicted", lit("medium")).alias("predicted_priority"),
    )


def _fit_and_predict_logistic(
    examples: DataFrame,
    features: list[Column],
    is_train: Column,
    label: str,
    allowed_labels: list[object],
) -> DataFrame:
    input_cols = {f"feature_{index}": feature for index, feature in enumerate(features)}
    vectors = VectorAssembler(
        inputCols=list(input_cols), outputCol="features"
    ).transform(examples.withColumns(input_cols))
    estimator = LogisticRegression(regParam=1e-3, maxIter=15)
    return fit_and_predict(
        estimator,
        vectors.filter(is_train),
        vectors.filter(~is_train),
        label,
        allowed_labels,
    )
