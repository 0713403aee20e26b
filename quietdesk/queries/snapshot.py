"""Snapshot table readers and settings for the standard review."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quietdesk.models.base import Model
from quietdesk.models.replay import replay_model
from quietdesk.periods import ReviewCalendar, ReviewWindow
from quietdesk.plans.review import Desk
from quietdesk.runtime.scratch import ScratchDirectory
from quietdesk.runtime.storage import StoragePath, escape_glob_path
from quietdesk.schemas import (
    CACHE_SCHEMA,
    EXPORT_FILE_SCHEMA,
    EXPORT_ROW_SCHEMA,
    REPLY_LOG_SCHEMA,
    STORED_TICKET_SCHEMA,
)
from quietdesk.sources.csv_exports import ExportFiles
from quietdesk.sources.export_archive import unpack_archive

AS_OF = date(2026, 5, 1)
LAST_30_DAYS = ReviewWindow.of(days=30, as_of=AS_OF)
ALL_TIME = ReviewWindow.of(as_of=AS_OF)
FORTNIGHTLY_CALENDAR = ReviewCalendar(anchor=AS_OF)
CURRENT_MODEL = "stub-1"


@dataclass(frozen=True)
class Snapshot:
    """A directory containing one Parquet file or directory per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def tickets(self) -> DataFrame:
        """Read the ticket store."""
        return self._read("tickets", STORED_TICKET_SCHEMA)

    def recent_tickets(self) -> DataFrame:
        """Read the tickets in the standard 30-day window."""
        return LAST_30_DAYS.select(self.tickets())

    def export_files(self) -> DataFrame:
        """Read the CSV exports pending import, one whole file per row."""
        return self._read("export_files", EXPORT_FILE_SCHEMA)

    def export_rows(self) -> DataFrame:
        """Read the other pending exports, which are staged as rows of raw text."""
        return self._read("export_rows", EXPORT_ROW_SCHEMA)

    def cache(self) -> DataFrame:
        """Read the answers cached by earlier reviews."""
        return self._read("recommendation_cache", CACHE_SCHEMA)

    def reply_log(self) -> DataFrame:
        """Read the log of requests to the model service."""
        return self._read("model_replies", REPLY_LOG_SCHEMA)

    def replies_of_model(self) -> DataFrame:
        return self.reply_log().filter(col("model") == CURRENT_MODEL)

    def model(self) -> Model:
        """Return a model that replays the current model's logged replies."""
        return replay_model(CURRENT_MODEL, self.replies_of_model())

    def desk(self, with_tickets: bool = True) -> Desk:
        """Create a scratch ``Desk`` seeded with the snapshot's cache and, optionally, its tickets, if they exist."""
        desk = Desk(self.spark, self.scratch("desk"))
        targets = {"recommendation_cache": desk.cache} | (
            {"tickets": desk.store} if with_tickets else {}
        )
        for table, target in targets.items():
            if StoragePath(self.spark, self._path(table)).exists():
                target.start_from(self._path(table))
        return desk

    def csv_files(self, archive_df: DataFrame | None = None) -> ExportFiles:
        """Unpack ``archive_df`` (by default, the snapshot's export files) to CSV files in a scratch directory."""
        return unpack_archive(
            self.export_files() if archive_df is None else archive_df,
            self.scratch("exports"),
        )

    def scratch(self, label: str) -> str:
        return ScratchDirectory(self.spark, label).uri

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob_path(self._path(table))
        )
