"""The insert-only ticket store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from quietdesk.functions.times import month_number, utc_now
from quietdesk.operators.cleaning import find_new_tickets
from quietdesk.schemas import CREATED_MONTH, LONG, STORED_TICKET_SCHEMA, STRING, schema
from quietdesk.sources.tables import Table

# Ticket lineage: the source export's ID and path, and the row number within it. Also defines the import order.
SOURCE_SCHEMA = schema(source_id=LONG, source_path=STRING, row_no=LONG)
SOURCE_ORDER = tuple(SOURCE_SCHEMA.names)

_STORE_SCHEMA = schema(STORED_TICKET_SCHEMA, SOURCE_SCHEMA, **{CREATED_MONTH: LONG})


class _MonthPartitionedTable(Table):
    def _prepared(self, df: DataFrame) -> DataFrame:
        return super()._prepared(
            df.withColumn(CREATED_MONTH, coalesce(month_number(col("created")), lit(0)))
        )


class TicketStore:
    """Stores one immutable row per ticket number, partitioned by month and sorted by ticket number."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = _MonthPartitionedTable(
            spark, path, _STORE_SCHEMA, ["ticket_number"], partition_by=[CREATED_MONTH]
        )

    def start_from(self, parquet_path: str) -> TicketStore:
        """Initialize the store from an existing Parquet table without copying it."""
        self.table.start_from(parquet_path)
        return self

    def read(self) -> DataFrame:
        return self.table.read()

    def find(
        self,
        *,
        numbers: Sequence[str] | None = None,
        account: str | None = None,
        issue_type: str | None = None,
    ) -> DataFrame:
        """Return the tickets that match all given filters. The filters are pushed down to the scan."""
        tickets_df = (
            self.read()
            if numbers is None
            else self.read().filter(col("ticket_number").isin(list(numbers)))
        )
        for column, value in {"account": account, "issue_type": issue_type}.items():
            tickets_df = (
                tickets_df if value is None else tickets_df.filter(col(column) == value)
            )
        return tickets_df

    def add(self, tickets_df: DataFrame) -> DataFrame:
        """Atomically insert the first occurrence of each new ticket number and return the inserted rows.

        ``tickets_df`` must be cleaned, have a ticket number in every row and include the source columns.
        """
        new_tickets_df = find_new_tickets(tickets_df, self.read(), SOURCE_ORDER)
        inserted_df = self.table.append(
            new_tickets_df.withColumn("imported_at", utc_now())
        )
        self.table.tidy()
        return inserted_df

    def take_over(self, tickets_df: DataFrame) -> None:
        """Migrate tickets from another store, preserving ``imported_at`` and skipping those already stored."""
        null_source_cols = dict.fromkeys(SOURCE_ORDER, lit(None))
        new_tickets_df = find_new_tickets(
            tickets_df, self.read(), ["imported_at"], expect_many=True
        )
        self.table.append(new_tickets_df.withColumns(null_source_cols))
