"""Tests for importing into the ticket store and merging exports."""

from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, struct, to_json, trunc, xxhash64

from quietdesk import Desk, ReviewWindow, TicketStore, import_exports, merge_exports
from quietdesk.operators.cleaning import KEEP_EVERYTHING, find_new_tickets
from quietdesk.queries import ingest
from quietdesk.queries.snapshot import Snapshot
from quietdesk.runtime.storage import StoragePath
from tests.support import (
    assert_same_rows,
    with_read_counter,
    format_csv,
    create_dataframe,
    get_physical_plan,
    temporary_settings,
    make_ticket,
    collect_sorted_tuples,
    write_export,
)


@pytest.fixture
def store(spark, tmp_path):
    return TicketStore(spark, f"{tmp_path}/ticket store [1]")


def test_import_keeps_first_version_and_merge_keeps_last(
    spark, store, tmp_path, caplog
):
    versions = [
        make_ticket("1", status="noise", issue_type="Email"),
        make_ticket("1", status="first"),
        make_ticket("1"),
        make_ticket(""),
    ]
    (tmp_path / "a.csv").write_text(format_csv(versions), newline="")
    (tmp_path / "b.csv").write_text(
        format_csv([make_ticket("2")])
        .replace("Account", "Client")
        .replace("Created", "On")
    )
    paths = [
        tmp_path / "a.csv",
        tmp_path / "b.csv",
        write_export(tmp_path / "c.csv", "1", "3", status="last"),
    ]

    caplog.set_level("INFO", "quietdesk")
    assert collect_sorted_tuples(import_exports(store, paths).report) == [
        (1, "a.csv", True, "", 1, 1, 1, 1, 0, "imported", None),
        (
            2,
            "b.csv",
            False,
            "Account, Created",
            0,
            0,
            0,
            0,
            0,
            "bad_headers",
            "it lacks the headers Account, Created",
        ),
        (3, "c.csv", True, "", 1, 1, 0, 0, 0, "imported", None),
    ]
    assert "'b.csv': it lacks the headers Account, Created" in caplog.text
    assert (
        "import: new_count=2, skipped_count=2, excluded_count=1, rejected_count=1"
        in caplog.text
    )
    assert collect_sorted_tuples(store.read(), "ticket_number", "status") == [
        ("1", "first"),
        ("3", "last"),
    ]

    merged = merge_exports(spark, paths)
    assert collect_sorted_tuples(merged.tickets, "ticket_number", "status") == [
        ("1", "last"),
        ("3", "last"),
    ]
    assert collect_sorted_tuples(merged.files.filter("NOT accepted"), "file_name") == [
        ("b.csv",)
    ]


def test_quarantines_corrupt_file_and_ignores_extra_fields(spark, tmp_path, caplog):
    # Both malformed files are synthetic test data.
    (tmp_path / "a b.csv").write_text(
        format_csv([make_ticket("1")]) + "," * 30_000 + "\n", newline=""
    )
    (tmp_path / "b.csv.gz").write_bytes(b"not compressed at all")
    write_export(tmp_path / "c.csv", "2")
    desk = Desk(spark, f"{tmp_path}/desk")
    assert collect_sorted_tuples(
        desk.import_exports([tmp_path]).report, "file_name", "imported"
    ) == [
        ("a b.csv", True),
        ("b.csv.gz", False),
        ("c.csv", True),
    ]
    [(path, outcome, error)] = collect_sorted_tuples(
        desk.quarantine.read(), "source_path", "outcome", "error"
    )
    assert (path, outcome) == (
        f"file:{tmp_path}/b.csv.gz",
        "unreadable",
    ) and error in caplog.text
    assert collect_sorted_tuples(desk.store.read(), "ticket_number") == [("1",), ("2",)]


def test_import_falls_back_to_custom_time_formats(store, tmp_path):
    cases = {
        "3/4/2026 9:15": datetime(2026, 3, 4, 9, 15),
        "24/4/2026 9:15": datetime(2026, 4, 24, 9, 15),
        "2026-03-08 02:30:00.25": datetime(2026, 3, 8, 2, 30, 0, 250_000),
        "31/4/2026 9:15": None,
        "24/4/0000 9:15": None,
    }
    (tmp_path / "a.csv").write_text(
        format_csv(make_ticket(text) | {"created": text} for text in cases), newline=""
    )
    added_df = import_exports(
        store, [tmp_path], time_formats=["d/M/yyyy H:mm", "yyyy-MM-dd HH:mm:ss.SSSSSS"]
    ).added
    assert dict(collect_sorted_tuples(added_df, "ticket_number", "created")) == cases


def test_noise_filter_can_be_disabled(store, tmp_path):
    path = write_export(tmp_path / "mail.csv", "1", issue_type="Email")
    assert collect_sorted_tuples(
        import_exports(store, [path], KEEP_EVERYTHING).added, "ticket_number"
    ) == [("1",)]


def test_interrupted_import_commits_nothing_and_can_be_retried(
    store, tmp_path, monkeypatch
):
    paths = [
        write_export(tmp_path / "a.csv", "1"),
        write_export(tmp_path / "b.csv", "2", "3"),
    ]
    rows_before = collect_sorted_tuples(import_exports(store, paths[:1]).added)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "create", raise_interrupted)
        import_exports(store, paths)
    assert collect_sorted_tuples(store.read()) == rows_before

    assert collect_sorted_tuples(
        import_exports(store, paths).report, "new_count", "skipped_count"
    ) == [(0, 1), (2, 0)]
    assert collect_sorted_tuples(store.read())[:1] == rows_before
    assert store.read().select("imported_at").dropna().distinct().count() == 2
    assert import_exports(store, paths).added.isEmpty()


def test_compaction_preserves_all_tickets(store, tmp_path):
    for name, created in {"a": "2026-03-31", "b": "2026-04-01", "c": None}.items():
        import_exports(
            store, [write_export(tmp_path / f"{name}.csv", name, created=created)]
        )
    rows_before = collect_sorted_tuples(store.read())
    store.table.compact()
    assert (collect_sorted_tuples(store.read()), len(store.table.unused_folders())) == (
        rows_before,
        3,
    )


def test_review_window_prunes_month_partitions(store, tmp_path):
    created_dates = {
        "old": "2026-02-28",
        "early": "2026-03-01",
        "in": "2026-03-15",
        "undated": None,
    }
    (tmp_path / "a.csv").write_text(
        format_csv(make_ticket(*item) for item in created_dates.items()), newline=""
    )
    import_exports(store, [tmp_path / "a.csv"])
    selected_df = ReviewWindow.of(since="2026-03-15", as_of="2026-05-01").select(
        store.read()
    )
    assert collect_sorted_tuples(selected_df, "ticket_number") == [("in",)]
    assert (
        "202603"
        in get_physical_plan(selected_df)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )


def test_ingesting_large_batch_makes_one_full_source_scan(
    spark, store, sample, tmp_path
):
    Snapshot(spark, sample).tickets().repartition(8).write.parquet(f"{tmp_path}/other")
    source_df = spark.read.parquet(f"{tmp_path}/other")
    store.take_over(source_df.limit(2_000))
    incoming_df, read_counter = with_read_counter(source_df)
    with temporary_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.files.minPartitionNum": "8",
        },
    ):
        store.take_over(incoming_df)
    assert store.read().count() == 10_000 and read_counter.value < 15_000


def test_ingesting_small_batch_does_not_shuffle_large_store(spark, sample):
    stored_df = Snapshot(spark, sample).tickets()
    incoming_df = stored_df.filter(
        col("ticket_number") == stored_df.first().ticket_number
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        new_df = find_new_tickets(
            incoming_df, stored_df, ["imported_at"], expect_many=True
        )
        assert "LeftSemi, BuildRight" in get_physical_plan(new_df) and new_df.isEmpty()


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_ingesting_keeps_first_versions_and_one_null_key_row_per_batch(
    spark, store, threshold
):
    batches = [
        [make_ticket("1", status="first"), make_ticket(None, status="first")],
        [],
        [
            make_ticket("1", status="second"),
            make_ticket("2", status="second"),
            make_ticket("2", None, status="first", imported_at=datetime(2026, 1, 1)),
            *[make_ticket(None, status="second")] * 2,
        ],
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for batch in batches:
            store.take_over(create_dataframe(spark, batch))
        store.table.compact()
    stored_rows = collect_sorted_tuples(store.read(), "ticket_number", "status")
    assert stored_rows == [
        ("1", "first"),
        ("2", "first"),
        (None, "first"),
        (None, "second"),
    ]


def test_compaction_writes_few_files_with_disjoint_key_ranges(spark, large_sample):
    stored_df = ingest.compact_store(spark, large_sample)
    tickets_df = Snapshot(spark, large_sample).tickets()
    checksum_exprs = [
        count("*"),
        bit_xor(xxhash64(to_json(struct(*tickets_df.columns)))),
    ]
    assert (
        stored_df.agg(*checksum_exprs).first()
        == tickets_df.agg(*checksum_exprs).first()
    )
    grouped_by_file = stored_df.groupBy(
        trunc(col("created").cast("date"), "month"), "data_file"
    )
    key_ranges = collect_sorted_tuples(
        grouped_by_file.agg(F.min("ticket_number"), F.max("ticket_number")).drop(
            "data_file"
        )
    )
    assert all(
        previous[2] < current[1]
        for previous, current in pairwise(key_ranges)
        if previous[0] == current[0]
    )
    assert 0 < len(key_ranges) - len({month for month, _, _ in key_ranges}) <= 10


def test_lookup_filters_are_pushed_down_after_compaction(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    desk = snapshot.desk()
    ticket = snapshot.tickets().first()
    cache_entry = snapshot.cache().first()
    desk.compact()
    assert collect_sorted_tuples(desk.status()) == [
        (snapshot.tickets().count(), snapshot.cache().count())
    ]
    result_df = desk.store.find(
        numbers=[ticket.ticket_number],
        account=ticket.account,
        issue_type=ticket.issue_type,
    )
    assert_same_rows(result_df.select(*ticket.asDict()), [ticket.asDict()])
    assert "ticket_number" in get_physical_plan(result_df).split("PushedFilters")[1]
    result_df = desk.cache.entries([cache_entry.cache_key])
    assert result_df.collect() == [
        cache_entry
    ] and "EqualTo(cache_key" in get_physical_plan(result_df)
