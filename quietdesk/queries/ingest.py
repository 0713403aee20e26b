"""Queries that read, clean, validate and import ticket exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, percentile_approx

from quietdesk.functions.csv_text import parse_header_names, missing_headers
from quietdesk.operators import cleaning, patterns, quality
from quietdesk.plans import imports
from quietdesk.plans.review import Desk
from quietdesk.queries.snapshot import LAST_30_DAYS, Snapshot
from quietdesk.schemas import TICKET_FIELDS
from quietdesk.sources.csv_exports import read_exports
from quietdesk.streaming.replay import DEFAULT_NUM_BATCHES, assign_range_batches

_TYPED_FIELDS = ("created", *cleaning.HOUR_FIELDS)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as strings from the export files that have every required header."""
    records = read_exports(Snapshot(spark, folder).csv_files()).records
    return records.select(col("source_id").alias("file_id"), "row_no", *TICKET_FIELDS)


def check_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Check each export file for the eleven required headers and list any that are missing."""
    header_names = parse_header_names(col("content"))
    files = (
        Snapshot(spark, folder)
        .export_files()
        .withColumn("missing_headers", missing_headers(header_names))
    )
    return files.select(
        "file_id", (col("missing_headers") == "").alias("accepted"), "missing_headers"
    )


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the timestamp and hours fields of each staged row into typed values."""
    return cleaning.coerce_types(Snapshot(spark, folder).export_rows()).select(
        "export_id", "row_no", *_TYPED_FIELDS
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls and trim whitespace in the text fields of each staged row."""
    return cleaning.clean_text(Snapshot(spark, folder).export_rows()).drop(
        "exported_at", *_TYPED_FIELDS
    )


def exclude_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Filter email and phishing tickets out of the staged rows."""
    filtered = cleaning.exclude_noise(
        cleaning.clean_text(Snapshot(spark, folder).export_rows())
    )
    return filtered.select("export_id", "row_no", "issue_type", "sub_issue_type")


def import_new_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Import the staged rows and return the newly inserted tickets."""
    snapshot = Snapshot(spark, folder)
    new_tickets = imports.import_staged_rows(
        snapshot.desk().store, snapshot.export_rows()
    ).added
    return new_tickets.select(
        *TICKET_FIELDS, col("source_id").alias("export_id"), "row_no"
    )


def import_report(spark: SparkSession, folder: str) -> DataFrame:
    """Import the staged rows and count the new, skipped, excluded and rejected rows per export."""
    snapshot = Snapshot(spark, folder)
    return imports.import_staged_rows(
        snapshot.desk().store, snapshot.export_rows()
    ).report


def import_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Import the export files and return a per-file report."""
    snapshot = Snapshot(spark, folder)
    report = imports.import_exports(snapshot.desk().store, snapshot.csv_files()).report
    return report.select(
        "file_id", "file_name", "imported", "missing_headers", *imports.COUNT_COLUMNS
    )


def import_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an import interrupted halfway, rerun it with all files and return the stored tickets."""
    snapshot = Snapshot(spark, folder)
    export_files = snapshot.export_files()
    desk = snapshot.desk()
    median_file_id = export_files.agg(percentile_approx("file_id", 0.5)).scalar()
    imports.import_exports(
        desk.store,
        snapshot.csv_files(export_files.filter(col("file_id") <= median_file_id)),
    )

    store = Desk(spark, desk.path).store
    imports.import_exports(store, snapshot.csv_files())
    return store.read().select(
        *TICKET_FIELDS, col("source_id").isNotNull().alias("is_new")
    )


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Append the tickets in batches, compact the store and return each ticket with its data file."""
    snapshot = Snapshot(spark, folder)
    desk = snapshot.desk(with_tickets=False)
    tickets = snapshot.tickets()
    batch_column = assign_range_batches("imported_at", tickets)
    for batch_id in range(DEFAULT_NUM_BATCHES):
        desk.store.take_over(tickets.filter(batch_column == batch_id))
    desk.compact()
    return desk.store.read().select(
        *tickets.columns, input_file_name().alias("data_file")
    )


def merge_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each ticket in the export files."""
    merged = imports.merge_exports(spark, Snapshot(spark, folder).csv_files()).tickets
    return merged.select(*TICKET_FIELDS, col("source_id").alias("file_id"))


def import_pattern_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find patterns in the last 30 days that importing the staged rows would create or grow."""
    snapshot = Snapshot(spark, folder)
    valid_rows = cleaning.filter_storable(cleaning.clean(snapshot.export_rows()))
    new_tickets = cleaning.find_new_tickets(
        valid_rows, snapshot.tickets(), ["export_id", "row_no"]
    )
    return patterns.pattern_changes(
        snapshot.recent_tickets(), LAST_30_DAYS.select(new_tickets)
    )


def export_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the data quality issues in each staged export."""
    return quality.profile_export_quality(Snapshot(spark, folder).export_rows())


def skipped_ticket_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find corrections in the staged exports that the insert-only store ignores."""
    snapshot = Snapshot(spark, folder)
    return quality.find_ignored_corrections(snapshot.export_rows(), snapshot.tickets())
