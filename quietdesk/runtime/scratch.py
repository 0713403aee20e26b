"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quietdesk.runtime.session import apply_default_settings
from quietdesk.runtime.storage import StoragePath, escape_glob_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


class _ManagedDirectory(StoragePath):
    """A directory created by this run and therefore safe to delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if (scope := _current_scope.get()) is not None:
            scope.append(self)

    def discard(self) -> None:
        self._files.delete(self._path, True)


class ScratchDirectory(_ManagedDirectory):
    """A directory with a unique random name under the cluster's shared checkpoint root."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        app_id = spark.sparkContext.applicationId
        super().__init__(
            spark,
            f"{get_checkpoint_root(spark)}/quietdesk-{app_id}/{label}-{uuid.uuid4().hex}",
        )


class _Checkpoint(_ManagedDirectory):
    """A newly checkpointed DataFrame and the directory that Spark wrote it to."""

    def __init__(self, rows: DataFrame) -> None:
        get_checkpoint_root(rows.sparkSession)
        self.rows = rows.checkpoint()
        checkpoint_rdd = self.rows._jdf.queryExecution().logical().rdd()
        super().__init__(rows.sparkSession, checkpoint_rdd.getCheckpointFile().get())


_current_scope: ContextVar[list[_ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories and checkpoints created within the block.

    DataFrames built in the block may read from those directories, so write or show them before it exits.
    """
    directories: list[_ManagedDirectory] = []
    token = _current_scope.set(directories)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for directory in directories:
            directory.discard()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quietdesk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation. Use for results that are reread in full."""
    return _Checkpoint(rows).rows


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to avoid recomputation.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics, so
    later joins broadcast it exactly when it is under the session's broadcast threshold. Upstream
    shuffle files are cleaned up immediately.
    """
    scratch_dir = ScratchDirectory(rows.sparkSession, label)
    with apply_default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(scratch_dir.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob_path(scratch_dir.uri)
    )
