"""Maintain the latest version of each ticket and the latest valid answer for each pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from quietdesk.models.replay import resolve_logged_answers
from quietdesk.operators.answers import is_convertible
from quietdesk.operators.cleaning import (
    MAIL_AND_PHISHING,
    NoiseRule,
    clean,
    filter_storable,
)
from quietdesk.operators.skew import Transform, first_per_group
from quietdesk.runtime.scratch import materialize
from quietdesk.schemas import (
    ANSWER_SCHEMA,
    LONG,
    PATTERN_KEY_SCHEMA,
    STRING,
    TICKET_SCHEMA,
    schema,
)
from quietdesk.streaming.job import StreamJob

_ANSWER_KEY_SCHEMA = schema(schema(model=STRING), PATTERN_KEY_SCHEMA)
_REQUEST_SCHEMA = schema(_ANSWER_KEY_SCHEMA, reply_id=LONG)


class LatestTickets(StreamJob):
    """Maintain the latest row per ticket from a stream of staged export rows, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, path: str, noise: NoiseRule = MAIL_AND_PHISHING
    ) -> None:
        super().__init__(spark, path)
        self.noise = noise
        table_schema = schema(TICKET_SCHEMA, export_id=LONG, row_no=LONG)
        version_cols = ["export_id", "row_no"]
        self.tickets = self._table(
            "tickets",
            table_schema,
            ["ticket_number"],
            _deduplicate_by_version(["ticket_number"], version_cols),
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return filter_storable(clean(stream_df), self.noise)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tickets.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.tickets.read()


class LatestAnswers(StreamJob):
    """Maintain the latest convertible answer per model and pattern from a stream of logged model requests.

    Requests without one go to the ``failures`` table with a ``reason`` and leave existing answers unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        table_schema = schema(_REQUEST_SCHEMA, ANSWER_SCHEMA)
        key_cols = _ANSWER_KEY_SCHEMA.names
        self.answers = self._table(
            "answers",
            table_schema,
            key_cols,
            _deduplicate_by_version(key_cols, ["reply_id"]),
        )
        self.failures = self._table(
            "failures", schema(_REQUEST_SCHEMA, reason=STRING), ["reply_id"]
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return resolve_logged_answers(stream_df).drop("json_text")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = materialize(batch_df, "requests")
        reason = when(col("was_delivered"), col("answer_state")).otherwise(
            "call_failed"
        )
        failed_df = requests_df.filter(~is_convertible()).select(
            *_REQUEST_SCHEMA.names, reason.alias("reason")
        )
        self.failures.upsert(failed_df.distinct())
        self.answers.upsert(requests_df.filter(is_convertible()))

    def read(self) -> DataFrame:
        return self.answers.read()


def _deduplicate_by_version(key_cols: list[str], version_cols: list[str]) -> Transform:
    """Return a transform that keeps the highest-version row per key, regardless of arrival order or duplicates."""
    return lambda df: first_per_group(
        df, key_cols, [desc(column) for column in version_cols]
    )
