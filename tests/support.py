"""Helpers for building inputs and comparing results."""

import csv
import io
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema

from quietdesk import schemas

TABLE_SCHEMAS = {
    "tickets": schemas.STORED_TICKET_SCHEMA,
    "export_files": schemas.EXPORT_FILE_SCHEMA,
    "export_rows": schemas.EXPORT_ROW_SCHEMA,
    "recommendation_cache": schemas.CACHE_SCHEMA,
    "model_replies": schemas.REPLY_LOG_SCHEMA,
}


def make_ticket(number, created="2026-04-10 09:00", **fields):
    """Build a stored ticket record with neutral defaults, overridden by ``fields``."""
    return {
        "ticket_number": number,
        "title": "",
        "description": "",
        "account": "Acme",
        "resources": "",
        "status": "Complete",
        "created": (
            datetime.fromisoformat(created) if isinstance(created, str) else created
        ),
        "total_hours": 0.0,
        "billed_hours": 0.0,
        "sub_issue_type": "",
        "issue_type": "",
        "imported_at": datetime(2026, 4, 30),
        **fields,
    }


def create_dataframe(spark, rows, schema=schemas.STORED_TICKET_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def evaluate_column_function(spark, function, values, kind=schemas.STRING):
    """Apply a column function to each of ``values`` and return the results."""
    df = create_dataframe(
        spark, ({"value": value} for value in values), schemas.schema(value=kind)
    )
    return [row[0] for row in df.select(function(df["value"])).collect()]


def format_csv(records, headers=tuple(schemas.EXPORT_HEADERS), **dialect):
    """Format ``records``, which are keyed by column name, as a CSV export."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(headers)
    writer.writerows(
        [record.get(schemas.EXPORT_HEADERS.get(name.strip())) for name in headers]
        for record in records
    )
    return buffer.getvalue()


def write_export(path, *ticket_numbers, **fields):
    """Write a CSV export with one ticket per ticket number and return its path."""
    path.write_text(
        format_csv([make_ticket(number, **fields) for number in ticket_numbers]),
        newline="",
    )
    return str(path)


def write_snapshot(folder, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(snapshot, statement):
    """Run a DuckDB statement against a snapshot and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{snapshot}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, df.select(*columns or ["*"]).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )


def assert_same_rows(actual, expected):
    """Assert that a DataFrame matches the expected dicts in any row order, comparing floats to 12 significant digits."""

    def normalize_value(value):
        return f"{value:z.12g}" if isinstance(value, float) else value

    def to_multiset(rows):
        return Counter(
            tuple((name, normalize_value(value)) for name, value in row.items())
            for row in rows
        )

    actual_counts = to_multiset(row.asDict() for row in actual.collect())
    expected_counts = to_multiset(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], []), "(unexpected, missing)"


def get_physical_plan(df):
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator incremented each time a row is read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def record_read():
        read_counter.add(1)
        return True

    return df.where(udf(record_read, "boolean").asNondeterministic()()), read_counter


@contextmanager
def temporary_settings(spark, values):
    """Set session config values for the block, then unset them. Assumes the keys were not already set."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
