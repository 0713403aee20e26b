"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quietdesk.operators.skew import Transform
from quietdesk.runtime.scratch import scratch_scope
from quietdesk.runtime.session import optimize_small_file_reads
from quietdesk.sources.tables import AggregatingTable, UpsertTable


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one directory on shared storage.

    A new instance with the same path resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process ``stream_df`` every ``interval``, such as "1 minute"; if omitted, process available data and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Start the job and block until it terminates."""
        with optimize_small_file_reads(self.spark):
            self.start(stream_df, interval).awaitTermination()

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Updated rows are passed to ``write_batch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the job's tables. Must be idempotent, as a batch may be retried."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def _table(
        self,
        name: str,
        table_schema: StructType,
        key_cols: Sequence[str],
        aggregate: Transform | None = None,
    ) -> UpsertTable:
        table_args = (self.spark, f"{self.path}/{name}", table_schema, key_cols)
        return (
            UpsertTable(*table_args)
            if aggregate is None
            else AggregatingTable(*table_args, aggregate)
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.write_batch(batch_df, batch_id)
