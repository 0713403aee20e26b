"""Read ticket exports: UTF-8 CSV files, optionally compressed, whose column order can vary per file.

All files are read in one distributed pass, which also detects missing and corrupt files. A file's
name and size do not affect which records are read from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quietdesk.functions.csv_text import (
    split_cells,
    parse_header_names,
    missing_headers,
)
from quietdesk.functions.text import fill_missing
from quietdesk.runtime.scratch import materialize
from quietdesk.runtime.storage import StoragePath
from quietdesk.schemas import EXPORT_HEADERS, LONG, STRING, schema
from quietdesk.sources.export_blocks import read_in_blocks, read_whole_files

MANIFEST_SCHEMA = schema(source_id=LONG, file_name=STRING, source_path=STRING)
FAILED_FILE_SCHEMA = schema(
    MANIFEST_SCHEMA, outcome=STRING, missing_headers=STRING, error=STRING
)

# Possible ``outcome`` values, in addition to ``absent`` and ``unreadable``.
EMPTY = "empty"
BAD_HEADERS = "bad_headers"
IMPORTED = "imported"
MISSING_HEADER_ERROR = "the file has no header line"

_FILES_PER_TASK = 200


@dataclass(frozen=True)
class ExportFiles:
    """Export files in import order.

    ``manifest`` holds each file's ``source_id``, ``file_name`` and ``source_path``. ``paths`` holds the
    distinct ``source_path`` values, partitioned across the read tasks.
    """

    manifest: DataFrame
    paths: DataFrame

    @classmethod
    def of(cls, manifest_df: DataFrame) -> ExportFiles:
        """Create an instance from a materialized manifest with no duplicate paths."""
        num_files = manifest_df.count()
        parallelism = manifest_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            num_files // _FILES_PER_TASK, min(num_files, parallelism), 1
        )
        return cls(
            manifest_df, manifest_df.select("source_path").repartition(num_partitions)
        )

    @classmethod
    def at(cls, spark: SparkSession, paths: Sequence[str]) -> ExportFiles:
        """List the files at ``paths``, numbered from 1. Directories expand to their export files, sorted by name."""
        if isinstance(paths, str):
            raise TypeError("paths must be a list, even of one path")
        uris = []
        for location in (StoragePath(spark, path) for path in paths):
            if location.is_folder():
                uris += [
                    f"{location.uri}/{name}"
                    for name in sorted(location.file_sizes())
                    if is_export_file(name)
                ]
            else:
                uris.append(location.uri)
        return cls.listed(spark, uris)

    @classmethod
    def listed(cls, spark: SparkSession, uris: Sequence[str]) -> ExportFiles:
        """Create an instance from fully qualified file URIs, numbered from 1."""
        columns = [
            range(1, len(uris) + 1),
            [uri.rpartition("/")[2] for uri in uris],
            uris,
        ]
        manifest_table = pa.table(columns, schema=to_arrow_schema(MANIFEST_SCHEMA))
        paths_table = pa.table({"source_path": manifest_table["source_path"].unique()})
        return cls(
            spark.createDataFrame(manifest_table), spark.createDataFrame(paths_table)
        )


@dataclass(frozen=True)
class ParsedExports:
    """The result of parsing a set of export files.

    ``files`` is the manifest plus ``accepted``, ``outcome``, ``missing_headers`` and an ``error``
    message. ``records`` holds every record from the accepted files, with the source columns and the
    eleven ticket fields as nullable strings.
    """

    files: DataFrame
    records: DataFrame

    def failed_files(self) -> DataFrame:
        return self.files.where(~col("accepted")).select(*FAILED_FILE_SCHEMA.names)


def is_export_file(name: str) -> bool:
    """Return whether a file in a directory should be imported. Excludes names like ``.unfinished`` and ``_SUCCESS``."""
    return not name.startswith(".") and (
        not name.startswith("_") or ".csv" in name.lower()
    )


def read_exports(files: ExportFiles) -> ParsedExports:
    """Read and validate exports. Files that are absent, corrupt anywhere, empty or missing headers yield no records."""
    rows_df = _parse_records(read_whole_files(files.paths))
    large_files_df = rows_df.where(col("size").isNotNull())
    if not large_files_df.isEmpty():
        rows_df = rows_df.union(_parse_records(read_in_blocks(large_files_df)))

    validated_df = materialize(_validate_files(files.manifest, rows_df), "export-files")
    accepted_df = validated_df.where("accepted").select(
        "source_id", "source_path", "places"
    )
    records_df = rows_df.where(col("row_no") > 0).join(accepted_df, "source_path")
    fields = [
        get("cells", col("places")[index]).alias(name)
        for index, name in enumerate(EXPORT_HEADERS.values())
    ]
    return ParsedExports(
        validated_df.drop("places"),
        records_df.select("source_id", "source_path", "row_no", *fields),
    )


def _parse_records(rows_df: DataFrame) -> DataFrame:
    """Parse each record into a ``cells`` array. Row 0 holds the file's header names."""
    record = col("record")
    values = transform(split_cells(record), lambda cell: fill_missing(cell, None))
    parsed_df = rows_df.withColumn(
        "cells", when(col("row_no") == 0, parse_header_names(record)).otherwise(values)
    )
    return materialize(parsed_df.drop("record"), "export-records")


def _validate_files(manifest_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return the manifest with each file's outcome and the column indexes of its required headers (``places``)."""
    file_summary = rows_df.where(
        (col("row_no") == 0) | col("fault").isNotNull()
    ).groupBy("source_path")
    file_summary = file_summary.agg(
        F.max("cells").alias("names"), F.max(struct("fault", "error")).alias("worst")
    )

    headers = col("names")
    read_error = col("worst.fault")
    missing = when(
        read_error.isNull(), missing_headers(coalesce(headers, array()))
    ).otherwise("")

    def map_failure(
        if_read_error: str, if_empty: str, if_bad_headers: Column | str
    ) -> Column:
        return coalesce(
            if_read_error,
            when(headers.isNull(), if_empty).when(missing != "", if_bad_headers),
        )

    failure = map_failure("worst.fault", EMPTY, BAD_HEADERS)
    positions = transform(
        lit(list(EXPORT_HEADERS)),
        lambda name: array_position(headers, name).cast("int") - 1,
    )
    return manifest_df.join(file_summary, "source_path", "left").select(
        *MANIFEST_SCHEMA.names,
        failure.isNull().alias("accepted"),
        coalesce(failure, lit(IMPORTED)).alias("outcome"),
        missing.alias("missing_headers"),
        map_failure(
            "worst.error",
            MISSING_HEADER_ERROR,
            concat(lit("it lacks the headers "), missing),
        ).alias("error"),
        positions.alias("places"),
    )
