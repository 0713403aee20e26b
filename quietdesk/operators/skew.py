"""Skew-resistant joins, rankings and per-group list aggregations.

A plain window or ``collect_list`` sends a whole group to one task. The helpers here use those only
for groups of at most ``spark.quietdesk.maxGroupRows`` rows, and distribute larger ("hot") groups
across multiple tasks. Both strategies produce the same result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from quietdesk.runtime.scratch import checkpoint, materialize
from quietdesk.runtime.session import is_broadcastable

MAX_GROUP_ROWS_SETTING = "spark.quietdesk.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
_NUM_KEY_RANGES = 32

SortOrder = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    limit = int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
    if limit < 2:
        raise ValueError(f"{MAX_GROUP_ROWS_SETTING} must be at least 2")
    return limit


def attach(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup``, which has few rows per key, to ``df``, whose join keys may be skewed.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
    is not the case for a lookup just aggregated by the same keys. Adding a hash of the keys to the join
    forces that shuffle and provides a cheap sort key. A small lookup is still broadcast.
    """
    key_hash = xxhash64(*keys)
    joined = df.withColumn("_hash", key_hash).join(
        lookup.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.select(*dict.fromkeys(df.columns + joined.columns[1:]))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys are not in ``keys_df``, as a best-effort optimization.

    The filter applies only if ``keys_df`` is small enough to broadcast and ``df`` is not; otherwise
    ``df`` is returned unchanged. Materialize ``keys_df`` first so that its size is known.
    """
    if is_broadcastable(df) or not is_broadcastable(keys_df):
        return df
    return df.join(broadcast(keys_df.select(*keys).distinct()), list(keys), "left_semi")


def prefilter_by_key_ranges(
    table: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Like ``prefilter_by_keys``, for a ``table`` whose files are sorted by the string column ``key``.

    If ``keys_df`` is within the broadcast threshold, its keys are covered by a few range predicates,
    split where adjacent keys share the shortest prefix. The scan skips files outside those ranges.
    """
    if is_broadcastable(table) or not is_broadcastable(keys_df):
        return table
    keys = sorted(keys_df.select(key).dropna().toArrow()[key].to_pylist())
    splits = heapq.nsmallest(
        _NUM_KEY_RANGES - 1,
        range(1, len(keys)),
        lambda i: len(commonprefix(keys[i - 1 : i + 1])),
    )
    ranges = [
        col(key).between(keys[start], keys[end - 1])
        for start, end in pairwise(sorted({0, *splits, len(keys)}))
    ]
    return prefilter_by_keys(
        table.filter(reduce(or_, ranges, lit(False))), keys_df, [key]
    )


def left_join_lookup(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a ``table`` that may be much larger than ``df``. The string ``key`` must be unique in both.

    A left join cannot broadcast its left side, so a large table is prefiltered, which triggers a Spark job.
    This avoids shuffling the whole table to look up a few rows.
    """
    if not is_broadcastable(table):
        df = materialize(df, "lookups")
        table = prefilter_by_key_ranges(table, df, key)
    return df.join(table, key, "left")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies a small limit before the shuffle, so a hot group shuffles only that many rows per task.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return (
            SkewAwareGroups.of(df, keys)
            .numbered(order, output_col)
            .filter(col(output_col) <= limit)
        )
    numbered = df.withColumn(
        output_col, F.row_number().over(ordered_window(keys, order))
    )
    return numbered.filter(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("long")
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")


def rank(df: DataFrame, order: SortOrder, limit: int | None = None) -> DataFrame:
    """Return the first ``limit`` rows (None for all) with a leading ``rank`` column. ``order`` must have no ties."""
    if limit is not None and limit < 1:
        raise ValueError(f"a limit must be at least 1, not {limit}")
    if limit is not None and limit <= get_max_group_rows(df.sparkSession):
        row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
        return df.orderBy(*order).limit(limit).select(row_number.alias("rank"), "*")
    ranked = _row_number_by_ranges(df, [], order, "rank").select("rank", *df.columns)
    return ranked if limit is None else ranked.filter(col("rank") <= limit)


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by ``keys`` and split into ordinary and hot groups; ``hot`` is None if no group is hot.

    The ``order`` passed to any method must have no ties within a group.
    """

    keys: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
    ) -> SkewAwareGroups:
        """Detect hot groups, which triggers a Spark job. Pass ``sizes`` (the keys and ``size``) to skip counting."""
        is_hot = col("size") > get_max_group_rows(df.sparkSession)
        if sizes is None:
            sizes = checkpoint(
                df.groupBy(*keys).agg(count("*").alias("size")).filter(is_hot)
            )
        if sizes.filter(is_hot).isEmpty():
            return cls(keys, df, None)
        hot_keys = materialize(sizes.filter(is_hot).select(*keys), "hot-keys")
        return cls(
            keys,
            attach(df, hot_keys, keys, "left_anti"),
            attach(df, hot_keys, keys, "left_semi"),
        )

    def apply(self, ordinary_fn: Transform, hot_fn: Transform) -> SkewAwareGroups:
        return SkewAwareGroups(
            self.keys,
            ordinary_fn(self.ordinary),
            None if self.hot is None else hot_fn(self.hot),
        )

    def materialized(self) -> SkewAwareGroups:
        materialize_groups = partial(materialize, label="groups")
        return self.apply(materialize_groups, materialize_groups)

    def union(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def numbered(self, order: SortOrder, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        row_number = F.row_number().over(ordered_window(self.keys, order)).cast("long")
        return self.apply(
            lambda df: df.withColumn(output_col, row_number),
            lambda df: _row_number_by_ranges(df, self.keys, order, output_col),
        ).union()

    def running_totals(self, order: SortOrder, **weights: Column) -> DataFrame:
        """Add a column per weight with its cumulative sum within the group, including the current row."""
        window = cumulative_window(self.keys, order)
        return self.apply(
            lambda df: df.withColumns(
                {name: F.sum(weight).over(window) for name, weight in weights.items()}
            ),
            lambda df: running_totals_by_ranges(df, self.keys, order, **weights),
        ).union()

    def with_previous(self, order: Sequence[str], output_col: str) -> DataFrame:
        """Add the previous row's value (lag) of the first ``order`` column, which must not contain nulls."""
        return self.apply(
            lambda df: df.withColumn(
                output_col, lag(order[0]).over(ordered_window(self.keys, order))
            ),
            lambda df: _lag_by_ranges(df, self.keys, order, output_col),
        ).union()

    def paginate(self, order: Sequence[str], output_col: str) -> SkewAwareGroups:
        """Collect the values of the last ``order`` column into arrays of bounded length.

        Values are sorted by ``order``, ascending with nulls last. An ordinary group gets one array with
        a null ``page``; a hot group gets several, with pages numbered from 0.
        """
        *leading_cols, value_col = order
        sort_key = [
            expr for column in leading_cols for expr in (isnull(column), col(column))
        ]
        if sort_key:
            values = sort_array(collect_list(struct(*sort_key, value_col)))[
                value_col
            ].alias(output_col)
        else:
            values = sort_array(collect_list(value_col)).alias(output_col)

        def collect_single_page(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.keys).agg(
                lit(None).cast("long").alias("page"), values
            )

        def collect_multiple_pages(df: DataFrame) -> DataFrame:
            numbered = _row_number_by_ranges(
                df, self.keys, [*sort_key, value_col], "_place"
            )
            page = call_function(
                "div", col("_place") - 1, lit(get_max_group_rows(df.sparkSession))
            )
            return numbered.groupBy(*self.keys, page.alias("page")).agg(values)

        return self.apply(collect_single_page, collect_multiple_pages)

    def join_pages(self, column: str) -> DataFrame:
        """Concatenate the pages from ``paginate``, for outputs that need a single array per group."""
        return self.apply(
            lambda pages: pages.select(*self.keys, column),
            lambda pages: pages.groupBy(*self.keys).agg(
                flatten(collect_ordered_list("page", column)).alias(column)
            ),
        ).union()


def collect_ordered_list(order_col: str, value_col: str) -> Column:
    """Aggregate ``value_col`` into an array sorted by ``order_col``, for groups of bounded size."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def group_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``, for groups of bounded size."""
    # Spark sorts on a prefix of the first key, so put the low-cardinality pattern_type last.
    return Window.partitionBy(*sorted(keys, key=lambda key: key == "pattern_type"))


def ordered_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return group_window(keys).orderBy(*order)


def cumulative_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    """Return a window frame from the start of the group to the current row, for groups of bounded size."""
    return ordered_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def _range_partition(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition ID ``_range`` and a ``_row`` ID consecutive within it.

    Range boundaries come from a random sample, so the result is checkpointed to keep both reads consistent.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return checkpoint(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def _with_carry(
    partitioned: DataFrame, range_stats: DataFrame, keys: Sequence[str], carry: Column
) -> DataFrame:
    """Join each range's carry-over value to its rows as ``_carry``. ``range_stats`` has one row per group and range."""
    carries = materialize(
        range_stats.select(*keys, "_range", carry.alias("_carry")), "carries"
    )
    return partitioned.join(carries, [*keys, "_range"])


def _row_number_by_ranges(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    partitioned = _range_partition(df, keys, order)
    range_stats = partitioned.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    carry = F.sum("_rows").over(cumulative_window(keys, ["_range"])) - col("_last")
    row_number = col("_row") + col("_carry")
    return _with_carry(partitioned, range_stats, keys, carry).select(
        *df.columns, row_number.alias(output_col)
    )


def running_totals_by_ranges(
    df: DataFrame, keys: Sequence[str], order: SortOrder, **weights: Column
) -> DataFrame:
    """Like ``SkewAwareGroups.running_totals``, but range-partitions every group across tasks."""
    partitioned = _range_partition(df, keys, order)
    range_stats = partitioned.groupBy(*keys, "_range").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    range_window = cumulative_window(keys, ["_range"])
    row_window = cumulative_window([*keys, "_range"], ["_row"])
    carry = struct(
        *((F.sum(name).over(range_window) - col(name)).alias(name) for name in weights)
    )
    totals = [
        (col("_carry")[name] + F.sum(weight).over(row_window)).alias(name)
        for name, weight in weights.items()
    ]
    return _with_carry(partitioned, range_stats, keys, carry).select(
        *df.columns, *totals
    )


def _lag_by_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    partitioned = _range_partition(df, keys, order)
    range_stats = partitioned.groupBy(*keys, "_range").agg(
        F.max(order[0]).alias("_last")
    )
    carry = lag("_last").over(ordered_window(keys, ["_range"]))
    previous = coalesce(
        lag(order[0]).over(ordered_window([*keys, "_range"], ["_row"])), "_carry"
    )
    return _with_carry(partitioned, range_stats, keys, carry).select(
        *df.columns, previous.alias(output_col)
    )
