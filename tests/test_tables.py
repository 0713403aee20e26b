"""Tests for atomic table writes, backfills and scratch directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from quietdesk import ReviewCalendar
from quietdesk.plans.backfill import backfill_pattern_history
from quietdesk.runtime.scratch import (
    ScratchDirectory,
    checkpoint,
    scratch_scope,
    get_checkpoint_root,
)
from quietdesk.schemas import LONG, STRING, schema
from quietdesk.sources.tables import AggregatingTable, UpsertTable
from tests.support import create_dataframe, make_ticket, collect_sorted_tuples

TABLE_SCHEMA = schema(key=STRING, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(spark, f"{tmp_path}/table", TABLE_SCHEMA, ["key"])


def rows(spark, **values):
    return create_dataframe(
        spark,
        ({"key": key, "value": value} for key, value in values.items()),
        TABLE_SCHEMA,
    )


def test_unwritten_table_is_empty(table):
    assert (table.read().dtypes, collect_sorted_tuples(table.read())) == (
        [("key", "string"), ("value", "bigint")],
        [],
    )


def test_upsert_replaces_by_key_without_changing_source_or_earlier_snapshots(
    spark, table, tmp_path
):
    rows(spark, a=1, b=1).write.parquet(f"{tmp_path}/origin")
    table.start_from(f"{tmp_path}/origin")
    table.upsert(rows(spark, b=2, c=2))
    snapshot_df = table.read()
    table.upsert(rows(spark, c=3))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 2), ("c", 2)]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/origin")) == [
        ("a", 1),
        ("b", 1),
    ]
    with pytest.raises(FileExistsError):
        table.start_from(f"{tmp_path}/origin")


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(rows(spark, a=1))
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "if(id < 7, id, raise_error('stopped')) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.upsert(rows(spark, b=2))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_table_is_compacted_when_max_commits_is_exceeded(spark, table):
    for value in range(4):
        table.upsert(rows(spark, same=value, **{f"own{value}": value}))
        table.tidy(max_commits=3)
    assert collect_sorted_tuples(table.read()) == [
        ("own0", 0),
        ("own1", 1),
        ("own2", 2),
        ("own3", 3),
        ("same", 3),
    ]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "commit=5"
    }
    assert [Path(directory).name for directory in table.unused_folders()] == [
        f"commit={n}" for n in (1, 2, 3, 4)
    ]


def test_small_commits_are_compacted_without_rewriting_large_base(spark, table):
    table.upsert(spark.range(50_000).selectExpr("string(id) AS key", "id AS value"))
    for value in range(4):
        table.upsert(rows(spark, **{"7": -value}))
        table.tidy(max_commits=2)
    assert [Path(directory).name for directory in table.live_folders()] == [
        "commit=1",
        "commit=8",
    ]
    assert table.read().count() == 50_000 and collect_sorted_tuples(
        table.read().filter("key = '7'")
    ) == [("7", -3)]


def test_older_version_does_not_overwrite_newer_version(spark, tmp_path):
    table = AggregatingTable(
        spark,
        tmp_path,
        TABLE_SCHEMA,
        ["key"],
        lambda df: df.groupBy("key").max().toDF(*TABLE_SCHEMA.names),
    )
    table.upsert(rows(spark, a=5, b=5).union(rows(spark, a=2)))
    table.upsert(rows(spark, a=4, b=6))
    assert collect_sorted_tuples(table.read()) == [("a", 5), ("b", 6)]
    table.compact()
    assert collect_sorted_tuples(spark.read.parquet(*table.live_folders())) == [
        ("a", 5),
        ("b", 6),
    ]


def test_backfill_rerun_overwrites_only_requested_review_date(spark, tmp_path):
    calendar = ReviewCalendar(date(2026, 5, 1))
    path = f"{tmp_path}/history"
    tickets = [make_ticket(ticket_number, "2026-04-10") for ticket_number in "abcd"]
    backfill_pattern_history(create_dataframe(spark, tickets[:3]), calendar, path)
    history_df = backfill_pattern_history(
        create_dataframe(spark, tickets), calendar, path, [date(2026, 4, 17)]
    )
    assert collect_sorted_tuples(history_df, "review_date", "ticket_count") == [
        (date(2026, 4, 17), 4),
        (date(2026, 5, 1), 3),
    ]
    remaining_history_df = backfill_pattern_history(
        create_dataframe(spark, tickets[:1]), calendar, path, [date(2026, 4, 17)]
    )
    assert collect_sorted_tuples(
        remaining_history_df, "review_date", "ticket_count"
    ) == [(date(2026, 5, 1), 3)]
    with pytest.raises(ValueError, match="no review"):
        backfill_pattern_history(
            create_dataframe(spark, tickets), calendar, path, [date(2026, 4, 18)]
        )


def test_backfill_counts_duplicates_and_ignores_null_account_contact_or_date(
    spark, tmp_path
):
    calendar = ReviewCalendar(date(2026, 5, 1))
    previous_review = date(2026, 4, 17)
    latest_review = date(2026, 5, 1)
    tickets = [
        *[make_ticket("twice", "2026-04-16 00:00", issue_type="Login", resources="Ann")]
        * 2,
        make_ticket("nulls", "2026-04-16 23:59", issue_type=None, resources=None),
        make_ticket("blank", "2026-04-17 00:00", issue_type="Login"),
        make_ticket("undated", None, issue_type="Login", resources="Ann"),
        *[make_ticket("last day", "2026-04-30 23:59", resources=None)] * 3,
        *[make_ticket("too late", "2026-05-01 00:00", issue_type="Login")] * 3,
        *[make_ticket("no account", account=None, issue_type="Login", resources="Ann")]
        * 3,
    ]
    assert collect_sorted_tuples(
        backfill_pattern_history(
            create_dataframe(spark, tickets), calendar, f"{tmp_path}/history"
        )
    ) == [
        (previous_review, "recurring_issue", "Acme", "Login", 2, 1, 3),
        (previous_review, "repeat_contact", "Acme", "Ann", 2, 1, 3),
        (previous_review, "same_day_burst", "Acme", "2026-04-16", 3, 1, 3),
        (latest_review, "recurring_issue", "Acme", "Login", 3, 2, 7),
        (latest_review, "repeat_contact", "Acme", "Ann", 2, 1, 7),
        (latest_review, "same_day_burst", "Acme", "2026-04-16", 3, 1, 7),
        (latest_review, "same_day_burst", "Acme", "2026-04-30", 3, 0, 7),
    ]


def test_scratch_scope_deletes_only_directories_created_within_it(spark):
    outer_dir = ScratchDirectory(spark, "outer")
    outer_dir.make_folder()
    with scratch_scope():
        inner_dir = ScratchDirectory(spark, "inner")
        inner_dir.make_folder()
    assert (outer_dir.exists(), inner_dir.exists()) == (True, False)


def test_scratch_scope_deletes_checkpoints_on_exit(spark):
    def list_checkpoints():
        return set(
            Path(get_checkpoint_root(spark).removeprefix("file:")).rglob("rdd-*")
        )

    existing_checkpoints = list_checkpoints()
    with scratch_scope():
        checkpointed_df = checkpoint(spark.range(5))
        assert (
            list_checkpoints() - existing_checkpoints and checkpointed_df.count() == 5
        )
    assert not list_checkpoints() - existing_checkpoints


def test_cluster_requires_configured_checkpoint_directory():
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda directory: None,
    )
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
