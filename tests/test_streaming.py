"""Tests that streaming jobs publish each batch immediately and recover from failures without data loss or double counting."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, greatest, lit

from quietdesk import TicketStore
from quietdesk.queries import ingest_sql, prompting_sql, streams_sql
from quietdesk.queries.snapshot import LAST_30_DAYS, Snapshot
from quietdesk.runtime.storage import StoragePath
from quietdesk.schemas import STORED_TICKET_SCHEMA
from quietdesk.sources.tables import UpsertTable
from quietdesk.streaming.alerts import SignificanceAlerts, StaleAnswers
from quietdesk.streaming.counts import PatternScores, SameDayBursts
from quietdesk.streaming.exports import ExportImporter
from quietdesk.streaming.job import StreamJob
from quietdesk.streaming.latest import LatestAnswers, LatestTickets
from quietdesk.streaming.replay import (
    assign_unordered_batches,
    assign_range_batches,
    replay_rows,
)
from tests.support import (
    assert_same_rows,
    create_dataframe,
    run_sql,
    make_ticket,
    collect_sorted_tuples,
    write_export,
)


@pytest.fixture
def failing_runs(monkeypatch):
    """Make each batch fail after its first table write, then after its second, and succeed on the third attempt."""
    original_create, original_run = StoragePath.create, StreamJob.run
    writes_until_failure = None

    def create_with_injected_failure(path, text=""):
        nonlocal writes_until_failure
        original_create(path, text)
        if (
            writes_until_failure is not None
            and (writes_until_failure := writes_until_failure - 1) == 0
        ):
            raise InterruptedError("stopped by the test")

    def run_with_retries(job, stream):
        nonlocal writes_until_failure
        for writes_until_failure in (1, 2, None):
            try:
                return original_run(job, stream)
            except StreamingQueryException as exc:
                assert "stopped by the test" in str(exc)

    monkeypatch.setattr(StoragePath, "create", create_with_injected_failure)
    monkeypatch.setattr(StreamJob, "run", run_with_retries)


@pytest.fixture
def snapshot(spark, awkward):
    return Snapshot(spark, awkward)


def test_batch_does_not_scan_earlier_commits(spark, snapshot, tmp_path, monkeypatch):
    original_scan = UpsertTable._scan
    scanned_commits = []
    monkeypatch.setattr(
        UpsertTable,
        "_scan",
        lambda table, commits: scanned_commits.append(commits)
        or original_scan(table, commits),
    )
    replay_rows(
        LatestTickets(spark, tmp_path),
        snapshot.export_rows(),
        assign_unordered_batches(["row_no"], 2),
    )
    assert scanned_commits == [[1], [2], [1, 2]]


def test_bursts_recover_from_failures(spark, snapshot, tmp_path, failing_runs):
    result = replay_rows(
        SameDayBursts(spark, tmp_path),
        snapshot.tickets(),
        assign_unordered_batches(["title"], 2),
    )
    assert_same_rows(result, run_sql(snapshot.folder, streams_sql.BURSTS))


def test_alerts_recover_from_failures(spark, snapshot, tmp_path, failing_runs):
    job = SignificanceAlerts(spark, tmp_path, LAST_30_DAYS)
    tickets = snapshot.tickets()
    result = replay_rows(job, tickets, assign_range_batches("imported_at", tickets, 2))
    assert_same_rows(result, run_sql(snapshot.folder, streams_sql.SIGNIFICANCE_ALERTS))


def test_stale_answers_are_preserved_across_failures_and_compaction(
    spark, snapshot, tmp_path, failing_runs, monkeypatch
):
    job = StaleAnswers(spark, tmp_path, snapshot.cache())
    result = replay_rows(
        job, snapshot.tickets(), assign_unordered_batches(["ticket_number"], 2)
    )
    assert_same_rows(result, run_sql(snapshot.folder, streams_sql.STALE_ANSWERS))
    monkeypatch.undo()
    job.outdated.compact()
    assert collect_sorted_tuples(job.read()) == collect_sorted_tuples(result)


def test_latest_tickets_recover_from_failures(spark, snapshot, tmp_path, failing_runs):
    result = replay_rows(
        LatestTickets(spark, tmp_path),
        snapshot.export_rows(),
        assign_unordered_batches(["row_no"], 2),
    )
    assert_same_rows(result, run_sql(snapshot.folder, ingest_sql.LATEST_STAGED_TICKETS))


def test_latest_answers_recover_from_failures_and_record_each_failed_request_once(
    spark, snapshot, tmp_path, failing_runs
):
    job = LatestAnswers(spark, tmp_path)
    result = replay_rows(
        job, snapshot.reply_log(), assign_unordered_batches(["reply_id"], 2)
    )
    assert_same_rows(result, run_sql(snapshot.folder, streams_sql.LATEST_GOOD_ANSWERS))
    failed_replies_sql = f"SELECT reply_id FROM {prompting_sql.LOGGED_ANSWERS} WHERE answer_state NOT IN ('ok', 'empty')"
    assert_same_rows(
        job.failures.read().select("reply_id"),
        run_sql(snapshot.folder, failed_replies_sql),
    )


def test_scores_update_with_account_total_across_batches(spark, tmp_path):
    def ingest_and_get_scores(*tickets):
        create_dataframe(spark, tickets).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        job = PatternScores(spark, f"{tmp_path}/job", LAST_30_DAYS)
        job.run(
            spark.readStream.schema(STORED_TICKET_SCHEMA).parquet(f"{tmp_path}/inbox")
        )
        return collect_sorted_tuples(
            job.read(), "group_key", "ticket_count", "account_noise_ratio"
        )

    assert ingest_and_get_scores(
        make_ticket("1", issue_type="Login"), make_ticket("2", issue_type="Login")
    ) == [("Login", 2, 1.0)]
    assert ingest_and_get_scores(
        make_ticket("3", "2026-04-20"), make_ticket("4", "2026-01-01")
    ) == [("Login", 2, 0.667)]


def test_running_job_updates_burst_for_late_arriving_ticket(spark, tmp_path):
    def ingest_and_get_bursts(*tickets):
        create_dataframe(spark, tickets).coalesce(1).write.mode("append").parquet(
            str(input_dir)
        )
        query.processAllAvailable()
        return collect_sorted_tuples(job.read(), "burst_date", "ticket_count")

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = SameDayBursts(spark, f"{tmp_path}/job")
    burst_date = date(2025, 1, 6)
    query = job.start(
        spark.readStream.schema(STORED_TICKET_SCHEMA).parquet(str(input_dir)),
        "100 milliseconds",
    )
    try:
        assert ingest_and_get_bursts(
            *(make_ticket(ticket_number, str(burst_date)) for ticket_number in "123"),
            make_ticket("4", "2030-01-01"),
        ) == [(burst_date, 3)]
        assert ingest_and_get_bursts(make_ticket("5", str(burst_date))) == [
            (burst_date, 4)
        ]
    finally:
        query.stop()


def test_importer_ingests_files_once_and_reports_rejected_files(
    spark, tmp_path, failing_runs
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    importer = ExportImporter(
        TicketStore(spark, f"{tmp_path}/store"), str(input_dir), f"{tmp_path}/job"
    )

    write_export(input_dir / "10 later.csv", "1", status="second")
    write_export(input_dir / "9 earlier.csv", "1", status="first")
    # These three malformed files are synthetic test data.
    (input_dir / "notes [1].csv").write_text("Ticket Number;Title\n")
    (input_dir / "broken.csv.gz").write_text("not compressed at all")
    (input_dir / "empty.csv").touch()
    importer.run(importer.arrivals())
    assert collect_sorted_tuples(
        importer.read(), "ticket_number", "status", "source_id"
    ) == [("1", "first", 9)]

    write_export(input_dir / "unnumbered.csv", "1", "2", status="third")
    write_export(input_dir / "_april.csv", "3")
    importer.run(importer.arrivals())
    assert collect_sorted_tuples(importer.read(), "ticket_number", "status") == [
        ("1", "first"),
        ("2", "third"),
    ]
    assert collect_sorted_tuples(importer.rejected_files(), "file_name", "outcome") == [
        ("_april.csv", "hidden"),
        ("broken.csv.gz", "unreadable"),
        ("empty.csv", "empty"),
        ("notes [1].csv", "bad_headers"),
    ]


def test_file_backlog_is_fully_processed_in_bounded_batches(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for ticket_number in "123":
        write_export(tmp_path / "inbox" / f"{ticket_number}.csv", ticket_number)
    importer = ExportImporter(
        TicketStore(spark, f"{tmp_path}/store"), f"{tmp_path}/inbox", f"{tmp_path}/job"
    )
    importer.run(importer.arrivals(files_per_batch=2))
    assert [
        spark.read.parquet(folder).count()
        for folder in importer.store.table.live_folders()
    ] == [2, 1]


def test_alert_is_emitted_once_in_batch_containing_third_ticket(spark, tmp_path):
    tickets = create_dataframe(
        spark, [make_ticket(ticket_number) for ticket_number in "1234"]
    )
    job = SignificanceAlerts(spark, tmp_path, LAST_30_DAYS)
    replay_rows(job, tickets, greatest(col("ticket_number").cast("int"), lit(2)))
    alerts_by_batch = [
        collect_sorted_tuples(spark.read.parquet(folder), "trigger_ticket")
        for folder in job.alerts.live_folders()
    ]
    assert alerts_by_batch == [[], [("3",)], []]
