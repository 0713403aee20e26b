"""Parquet tables with atomic writes.

Each write goes to a new ``commit=N`` directory and becomes visible once its empty marker file is
created. Files are never overwritten or deleted, so a failed write leaves the table unchanged, and a
DataFrame reads a snapshot of the commits that existed when it was created. A table supports
concurrent readers but only one writer at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quietdesk.operators.skew import Transform
from quietdesk.runtime.session import optimize_small_file_reads
from quietdesk.runtime.storage import StoragePath, escape_glob_path
from quietdesk.schemas import LONG, schema

COMMIT_COLUMN = "commit"
MAX_COMMITS = 16

# A commit either appends to earlier commits or replaces them (all, or those from a given number onward).
# Commit 0 references external Parquet files.
_COMMIT_MARKER_PATTERN = re.compile(
    r"_(?P<number>\d+)\.(?:append|origin|(?P<replace>replace)(?:-(?P<first>\d+))?)"
)
_COMMIT_DIR_PATTERN = re.compile(rf"{COMMIT_COLUMN}=(\d+)")
_ORIGIN_PATH_FILE = "_origin_path"
# Compaction targets _FILE_ROWS rows per file, going down to about _MIN_FILE_ROWS to avoid idle cores.
_MIN_FILE_ROWS, _FILE_ROWS = 10_000, 1_000_000


class Table:
    """An append-based table. Reading a table that doesn't exist yet returns an empty DataFrame.

    Files are sorted by ``key`` so that filters on it can skip most files using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.columns = table_schema
        self.key = list(key)
        self.partition_by = list(partition_by)

    def start_from(self, parquet_path: str) -> None:
        """Initialize a new table from existing Parquet files without copying or modifying them."""
        origin = StoragePath(self.spark, parquet_path)
        if not origin.exists():
            raise FileNotFoundError(origin.uri)
        if self.folder.names():
            raise FileExistsError(f"{self.folder.uri} is not empty")
        (self.folder / _ORIGIN_PATH_FILE).create(origin.uri)
        (self.folder / "_0.origin").create()

    def read(self) -> DataFrame:
        return self._resolve(self._live_commits())

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` without reading existing data, and return the rows read back from the new commit."""
        return self._scan([self._write(self._gathered(df), "append")]).drop(
            COMMIT_COLUMN
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(self._gathered(df), "replace")

    def compact(self) -> None:
        """Rewrite the table as one commit whose files have non-overlapping key ranges within each partition."""
        self._merge(self._live_commits())

    def tidy(self, max_commits: int = MAX_COMMITS) -> None:
        """Run size-tiered compaction if the table has more than ``max_commits`` live commits.

        Merges from the oldest commit that is no larger than all newer commits combined, or else the last two.
        A row's commit therefore roughly doubles in size on each rewrite, and a large base commit is not rewritten.
        """
        commits = self._live_commits()
        if len(commits) > max(max_commits, 1):
            sizes = [
                StoragePath(self.spark, self._path(commit)).total_bytes()
                for commit in commits
            ]
            start_indexes = (
                i
                for i, prefix_sum in enumerate(accumulate(sizes))
                if sizes[i] <= sum(sizes) - prefix_sum
            )
            self._merge(commits[next(start_indexes, -2) :])

    def live_folders(self) -> list[str]:
        return [self._path(commit) for commit in self._live_commits()]

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned commit directories, which can be deleted once no running job reads them."""
        live = self._live_commits()
        return [
            self._path(commit)
            for commit in sorted({*self._numbers()} - {*live})
            if commit < max(live, default=0)
        ]

    def _resolve(self, commits: Sequence[int]) -> DataFrame:
        """Return the rows that result from applying consecutive ``commits``."""
        return self._scan(commits).drop(COMMIT_COLUMN)

    def _merge(self, commits: Sequence[int]) -> None:
        if commits:
            df = self._prepared(self._resolve(commits))
            num_rows = self._scan(commits).count()
            target_partitions = max(
                math.ceil(num_rows / _FILE_ROWS),
                self.spark.sparkContext.defaultParallelism,
            )
            num_partitions = min(target_partitions, 1 + num_rows // _MIN_FILE_ROWS)
            sort_cols = self.partition_by + self.key
            self._write(
                df.repartitionByRange(num_partitions, *sort_cols) if sort_cols else df,
                f"replace-{commits[0]}",
            )

    def _prepared(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.columns)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files while splitting large partitions across tasks."""
        df = self._prepared(df)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _write(
        self, df: DataFrame, commit_type: str, partition_dirs: Iterable[str] = ()
    ) -> int:
        commit = max(self._numbers(), default=0) + 1
        sort_cols = self.partition_by + self.key
        commit_dir = StoragePath(self.spark, self._path(commit))
        (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write.partitionBy(
            self.partition_by
        ).parquet(commit_dir.uri)
        # On an object store, an empty write may not create a directory.
        for directory in (commit_dir, *(commit_dir / name for name in partition_dirs)):
            directory.make_folder()
        (self.folder / f"_{commit}.{commit_type}").create()
        return commit

    def _numbers(self) -> list[int]:
        return [
            int(match[1])
            for name in self.folder.names()
            if (match := _COMMIT_DIR_PATTERN.fullmatch(name))
        ]

    def _live_commits(self) -> list[int]:
        markers = (
            match
            for name in self.folder.names()
            if (match := _COMMIT_MARKER_PATTERN.fullmatch(name))
        )
        live: list[int] = []
        for marker in sorted(markers, key=lambda match: int(match["number"])):
            if marker["replace"]:
                live = [commit for commit in live if commit < int(marker["first"] or 0)]
            live.append(int(marker["number"]))
        return live

    def _path(self, commit: int) -> str:
        return (
            f"{self.folder.uri}/{COMMIT_COLUMN}={commit}"
            if commit
            else (self.folder / _ORIGIN_PATH_FILE).read_text()
        )

    def _scan(self, commits: Sequence[int]) -> DataFrame:
        """Read the rows of ``commits``, tagged with their commit number."""
        df = self._scan_folders([self._path(commit) for commit in commits if commit])
        if 0 in commits:
            origin_df = self.spark.read.schema(self.columns).parquet(
                escape_glob_path(self._path(0))
            )
            df = df.unionByName(origin_df.withColumn(COMMIT_COLUMN, lit(0)))
        return df

    def _scan_folders(self, paths: Sequence[str]) -> DataFrame:
        read_schema = schema(self.columns, **{COMMIT_COLUMN: LONG})
        if not paths:
            return self.spark.createDataFrame([], read_schema).limit(0)
        reader = self.spark.read.schema(read_schema).option("basePath", self.folder.uri)
        return reader.parquet(*map(escape_glob_path, paths)).select(*read_schema.names)


class UpsertTable(Table):
    """A merge-on-read table in which appended rows supersede earlier rows with the same key."""

    def upsert(self, df: DataFrame) -> None:
        """Append ``df``, then compact the table if needed."""
        self.append(df)
        self.tidy()

    def _resolve(self, commits: Sequence[int]) -> DataFrame:
        df = self._scan(commits)
        if len(commits) > 1:
            latest_commits_df = (
                self._scan(commits[1:])
                .groupBy(*self.key)
                .agg(F.max(COMMIT_COLUMN).alias("newest"))
            )
            is_current = col("newest").isNull() | (col("newest") == col(COMMIT_COLUMN))
            df = df.join(latest_commits_df, self.key, "left").filter(is_current)
        return df.select(*self.columns.names)


class AggregatingTable(UpsertTable):
    """A table that aggregates all rows appended for a key using ``agg_fn``, which must be order-independent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        key: Sequence[str],
        agg_fn: Transform,
    ) -> None:
        super().__init__(spark, path, table_schema, key)
        self.fold = agg_fn

    def _resolve(self, commits: Sequence[int]) -> DataFrame:
        return self.fold(self._scan(commits).drop(COMMIT_COLUMN)).select(
            *self.columns.names
        )


class PartitionedTable(Table):
    """A table that supports overwriting individual partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        partition_col: str,
    ) -> None:
        super().__init__(spark, path, table_schema, partition_by=[partition_col])

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable[object]
    ) -> None:
        """Overwrite the partitions in ``partition_values`` with ``df``. Those with no rows in ``df`` are emptied."""
        self._write(
            self._gathered(df),
            "append",
            [f"{self.partition_by[0]}={value}" for value in partition_values],
        )

    def _merge(self, commits: Sequence[int]) -> None:
        # Merge all commits: a partial merge would drop emptied partitions and expose their old rows again.
        super()._merge(self._live_commits())

    def _resolve(self, commits: Sequence[int]) -> DataFrame:
        latest_partitions = {}
        for commit in commits:
            latest_partitions |= StoragePath(
                self.spark, self._path(commit)
            ).partitions()
        with optimize_small_file_reads(self.spark):
            return self._scan_folders(
                [directory.uri for directory in latest_partitions.values()]
            ).drop(COMMIT_COLUMN)
