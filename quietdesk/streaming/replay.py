"""Replay a stored table through a streaming job, to backfill its state before it goes live or to test it.

The table is split into batches that are moved into an inbox directory one at a time. The job restarts
from its checkpoint for each batch, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from quietdesk.runtime.scratch import ScratchDirectory, checkpoint
from quietdesk.runtime.storage import escape_glob_path
from quietdesk.sources.export_archive import unpack_archive
from quietdesk.streaming.exports import ExportImporter
from quietdesk.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def assign_unordered_batches(
    key_cols: Sequence[str], num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Assign rows evenly to batches by key hash, so that each batch mixes old and new rows."""
    return pmod(xxhash64(*key_cols), lit(num_batches))


def assign_range_batches(
    column: str, df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Assign the rows of ``df`` to roughly equal-sized batches by ascending ranges of ``column``."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    # Approximate percentiles can vary between evaluations, so compute them only once.
    bounds = checkpoint(df.agg(percentile_approx(column, quantiles))).scalar()
    exceeds_bounds = [
        coalesce(col(column) > get(bounds, i), lit(False))
        for i in range(num_batches - 1)
    ]
    return sum((exceeds_bound.cast("int") for exceeds_bound in exceeds_bounds), lit(0))


def replay_rows(job: StreamJob, df: DataFrame, batch_col: Column) -> DataFrame:
    """Stream ``df`` through ``job`` in order of the batch numbers in ``batch_col``, and return the job's result."""
    scratch_dir = ScratchDirectory(job.spark, "replay")
    staging_dir = scratch_dir / "waiting"
    inbox_dir = scratch_dir / "inbox"
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        staging_dir.uri
    )
    inbox_dir.make_folder()
    reader = job.spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    stream_df = reader.parquet(escape_glob_path(inbox_dir.uri))
    partitions = staging_dir.partitions()
    for batch_number in sorted(partitions, key=int):
        partitions[batch_number].move_to(inbox_dir / batch_number)
        job.run(stream_df)
    return job.read()


def replay_exports(
    job: ExportImporter, archive_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay archived export files through the job's inbox in ``file_id`` order, and return the job's result."""
    batch_col = assign_range_batches("file_id", archive_df, num_batches)
    for batch_number in range(num_batches):
        unpack_archive(archive_df.filter(batch_col == batch_number), job.inbox.uri)
        # A batch's files are written in arbitrary order, so they must be read in a single micro-batch.
        job.run(job.arrivals(files_per_batch=None))
    return job.read()
