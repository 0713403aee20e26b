"""Cache of model answers, keyed by pattern fingerprint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from quietdesk.functions.times import utc_now
from quietdesk.operators.patterns import pattern_issue_type
from quietdesk.operators.skew import SkewAwareGroups, attach
from quietdesk.schemas import CACHE_SCHEMA, LONG, PATTERN_KEY, schema
from quietdesk.sources.tables import UpsertTable

_ANSWER_COLUMNS = [
    column for column in CACHE_SCHEMA.names if column != "ticket_numbers"
]


class AnswerCache:
    """Stores model answers and their associated patterns. Entries never expire.

    Each entry is one row, except for hot patterns, whose ticket numbers are split across rows indexed by ``page``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(
            spark, path, schema(CACHE_SCHEMA, page=LONG), key=["cache_key"]
        )

    def start_from(self, parquet_path: str) -> AnswerCache:
        """Initialize the cache from an existing Parquet table without copying it."""
        self.table.start_from(parquet_path)
        return self

    def answers(self) -> DataFrame:
        """Return one row per entry, excluding ticket numbers."""
        return (
            self.table.read()
            .filter(col("page").isNull() | (col("page") == 0))
            .select(*_ANSWER_COLUMNS)
        )

    def entries(self, cache_keys: Sequence[str] | None = None) -> DataFrame:
        """Return one row per entry with all its ticket numbers in one array, optionally filtered by ``cache_keys``."""
        cache_df = self.table.read()
        if cache_keys is not None:
            cache_df = cache_df.filter(col("cache_key").isin(list(cache_keys)))
        pages = SkewAwareGroups(
            _ANSWER_COLUMNS,
            cache_df.filter(isnull("page")),
            cache_df.filter(isnotnull("page")),
        )
        return pages.join_pages("ticket_numbers").select(*CACHE_SCHEMA.names)

    def upsert(self, answers_df: DataFrame, ticket_number_pages_df: DataFrame) -> None:
        """Upsert ``answers_df``, which must have the pattern key, ``cache_key``, ``model`` and ``result_json``.

        Existing data is not read or rewritten. Call ``table.tidy()`` after a series of upserts to compact them.
        """
        answers_df = answers_df.select(
            *PATTERN_KEY, "cache_key", "model", "result_json"
        )
        entries_df = attach(ticket_number_pages_df, answers_df, PATTERN_KEY)
        self.table.append(
            entries_df.withColumns(
                {"issue_type": pattern_issue_type(), "created_at": utc_now()}
            )
        )

    def clear(self) -> int:
        """Clear the cache and return the number of entries removed."""
        removed_count = self.answers().count()
        self.table.replace(self.table.read().limit(0))
        return removed_count
