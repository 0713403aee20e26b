"""Helpers for expensive expressions, where compute cost far exceeds scan cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from quietdesk.runtime.session import is_broadcastable


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but prevent downstream filters from re-evaluating the expression.

    Predicate pushdown inlines a projected expression into a filter once per reference. Spark cannot push
    the filter below a generator, so the expression is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, explode(array(expr)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan that would otherwise run in one or two tasks. Return larger scans unchanged."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_broadcastable(df)
        else df
    )
