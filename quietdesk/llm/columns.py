"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quietdesk.llm.text_arrays import SLICE_BYTES, slice_by_bytes
from quietdesk.operators.costly import compute_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids. It sorts by ``doc_id``, nulls last."""
    return F.struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def select_rows_by_key(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``key`` value in the single-column ``keys_df``."""
    key_col = unique_column_name(docs, "key")
    # The key types must match exactly, including nullability, or the join shuffles the texts a second time.
    deduplicated = docs.withColumn(
        key_col, key.cast(keys_df.schema[0].dataType)
    ).dropDuplicates([key_col])
    return deduplicated.join(keys_df.toDF(key_col), key_col).drop(key_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element when it is used inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute ``struct`` once per row, and add its fields as columns."""
    temp_col = unique_column_name(df, "fields")
    df = compute_once(df, temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def make_text_udf(
    func: Callable[..., Mapping[str, ArrayLike]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
):
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to one array per field of the DDL ``schema``.

    The first argument holds the texts, which are passed in slices of about ``slice_bytes`` to bound memory use.
    """
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(result).to_struct_array().cast(arrow_type)
                for result in results
            ]
        )

    return arrow_udf(apply_in_slices, spark_type)
