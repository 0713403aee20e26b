"""Watch a directory for CSV exports and import them as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, substring_index
from pyspark.sql.types import BinaryType, TimestampType

from quietdesk.operators.cleaning import (
    MAIL_AND_PHISHING,
    NoiseRule,
    clean,
    filter_storable,
)
from quietdesk.runtime.scratch import materialize
from quietdesk.runtime.storage import StoragePath, escape_glob_path
from quietdesk.schemas import EXPORT_HEADERS, LONG, STRING, schema
from quietdesk.sources.csv_exports import (
    EMPTY,
    FAILED_FILE_SCHEMA,
    MISSING_HEADER_ERROR,
    ExportFiles,
    is_export_file,
    read_exports,
)
from quietdesk.sources.ticket_store import TicketStore
from quietdesk.streaming.job import StreamJob

_HIDDEN_FILE_ERROR = "a stream doesn't see names that start with an underscore; rename the file or import it directly"
_FILE_SCHEMA = schema(
    path=STRING, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)


class ExportImporter(StreamJob):
    """Ingest new tickets from exports in ``inbox`` into a store. Move files there only once fully written.

    Files in the same batch are ordered by their numeric file name prefix, which becomes their
    ``source_id``, and then by path. The store is the only state: it deduplicates tickets no matter how
    late they arrive, which also makes batch retries idempotent.
    """

    def __init__(
        self,
        store: TicketStore,
        inbox: str,
        path: str,
        noise: NoiseRule = MAIL_AND_PHISHING,
        time_formats: Sequence[str] = (),
    ) -> None:
        super().__init__(store.spark, path)
        self.store = store
        self.inbox = StoragePath(store.spark, inbox)
        self.noise = noise
        self.time_formats = time_formats
        self.rejected = self._table("rejected", FAILED_FILE_SCHEMA, ["source_path"])

    def arrivals(self, files_per_batch: int | None = 10_000) -> DataFrame:
        """Return the job's input stream, containing the ``path`` of each new file.

        A backlog larger than ``files_per_batch`` is processed in several batches, oldest files first. Contents
        are read by the regular import reader, so large files are split and corrupt files are reported.
        """
        # A moved file keeps its modification time, so files must never be skipped because of their age.
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .option("maxFileAge", "36500d")
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(escape_glob_path(self.inbox.uri)).select("path")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate: the source repeats all paths for each name that looks like a glob, such as "export [1].csv".
        files_df = (
            batch_df.distinct()
            .select(substring_index("path", "/", -1), "path")
            .toDF("file_name", "source_path")
        )
        manifest_df = materialize(
            files_df.withColumn("source_id", _extract_file_number()), "manifest"
        )
        exports = read_exports(ExportFiles.of(manifest_df))
        self.rejected.upsert(exports.failed_files())
        self.store.add(
            filter_storable(clean(exports.records, self.time_formats), self.noise)
        )

    def read(self) -> DataFrame:
        """Return the stored tickets that came from export files."""
        return self.store.read().filter(col("source_path").isNotNull())

    def rejected_files(self) -> DataFrame:
        """Return the files that were not imported, with the reason. The stream does not retry them.

        Files that the source skips (empty, or named like ``_april.csv``) are found by listing the inbox at call time.
        """
        sizes = {
            name: size
            for name, size in self.inbox.file_sizes().items()
            if is_export_file(name)
        }
        skipped_by_error = {
            (EMPTY, ", ".join(EXPORT_HEADERS), MISSING_HEADER_ERROR): [
                name for name in sizes if not sizes[name]
            ],
            ("hidden", "", _HIDDEN_FILE_ERROR): [
                name for name in sizes if sizes[name] and name.startswith("_")
            ],
        }
        rejected_df = self.rejected.read()
        for error_fields, names in skipped_by_error.items():
            skipped_df = ExportFiles.listed(
                self.spark, [f"{self.inbox.uri}/{name}" for name in names]
            ).manifest
            skipped_df = skipped_df.select(
                _extract_file_number(),
                "file_name",
                "source_path",
                *map(lit, error_fields),
            )
            rejected_df = rejected_df.union(skipped_df)
        return rejected_df


def _extract_file_number() -> Column:
    return regexp_extract("file_name", r"\A-?\d+", 0).try_cast("long")
