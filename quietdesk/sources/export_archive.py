"""Unpack an archive table (one row per export file) into a directory of CSV files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, format_string, lit

from quietdesk.runtime.scratch import materialize
from quietdesk.runtime.storage import StoragePath
from quietdesk.sources.csv_exports import MANIFEST_SCHEMA, ExportFiles


def unpack_archive(
    archive_df: DataFrame, folder: str, output_name: Column | None = None
) -> ExportFiles:
    """Write each row's ``content`` to a file in ``folder`` named ``output_name`` (default ``<file_id>.csv``).

    ``file_id`` defines the import order. Rows with null content appear in the manifest but produce no file.
    Executors write the files, so ``folder`` must be on shared storage. Each file is written to a temporary
    path and renamed when complete, and task retries are idempotent.
    """
    output_dir = StoragePath(archive_df.sparkSession, folder)
    output_dir.make_folder()
    arrow_uri = output_dir.arrow_uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(arrow_uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for batch in batches:
            for path, content in zip(
                batch["source_path"].to_pylist(), batch["content"]
            ):
                if content.is_valid:
                    with fs.open_output_stream(temp_path) as file:
                        file.write(content.as_buffer())
                    fs.move(temp_path, f"{root}/{path.rpartition('/')[2]}")
            yield batch.drop_columns("content")

    output_name = (
        format_string("%d.csv", "file_id") if output_name is None else output_name
    )
    contents_df = archive_df.select(
        col("file_id").alias("source_id"),
        "file_name",
        concat(lit(f"{output_dir.uri}/"), output_name).alias("source_path"),
        "content",
    )
    return ExportFiles.of(
        materialize(contents_df.mapInArrow(write_files, MANIFEST_SCHEMA), "manifest")
    )
