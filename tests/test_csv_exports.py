"""Tests for reading CSV exports."""

import csv
import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quietdesk.functions.text import NULL_TOKENS
from quietdesk.queries import ingest, ingest_sql
from quietdesk.schemas import EXPORT_HEADERS, TICKET_FIELDS
from quietdesk.sources import export_blocks
from quietdesk.sources.csv_exports import ExportFiles, read_exports
from tests import support
from tests.support import (
    assert_same_rows,
    format_csv,
    count_spark_jobs,
    run_sql,
    make_ticket,
    collect_sorted_tuples,
    write_export,
    write_snapshot,
)

CELL_VALUES = st.text(" \0\t\n,;\"'\\#0aé\U0001f600", max_size=5) | st.sampled_from(
    NULL_TOKENS
)
CSV_FILES = st.fixed_dictionaries(
    {
        "records": st.lists(
            st.fixed_dictionaries(dict.fromkeys(TICKET_FIELDS, CELL_VALUES)), max_size=5
        ),
        "headers": st.permutations([*EXPORT_HEADERS, "Queue"]),
        "lineterminator": st.sampled_from(["\n", "\r\n"]),
        "quoting": st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    }
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(CSV_FILES, min_size=5, max_size=5))
def test_records_round_trip_through_csv(spark, tmp_path_factory, files):
    folder = tmp_path_factory.mktemp("exports")
    for index, file in enumerate(files):
        (folder / f"{index}.csv").write_bytes(
            format_csv(**file).encode("utf-8-sig" if index % 2 else "utf-8")
        )
    expected = [
        (
            source_id,
            row_no,
            *(
                None if record[field] in ("", *NULL_TOKENS) else record[field]
                for field in TICKET_FIELDS
            ),
        )
        for source_id, file in enumerate(files, start=1)
        for row_no, record in enumerate(file["records"], start=1)
    ]
    assert (
        collect_sorted_tuples(
            read_exports(ExportFiles.at(spark, [folder])).records.drop("source_path")
        )
        == expected
    )


def test_preserves_header_and_row_numbers_across_arrow_batches(spark, tmp_path):
    paths = [
        write_export(tmp_path / f"{name}.csv", *(f"{name}{n}" for n in range(1, 30)))
        for name in "ab"
    ]
    with support.temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        records_df = read_exports(ExportFiles.at(spark, paths)).records
    expected = [
        (source_id, n, f"{name}{n}")
        for source_id, name in enumerate("ab", start=1)
        for n in range(1, 30)
    ]
    assert (
        collect_sorted_tuples(records_df, "source_id", "row_no", "ticket_number")
        == expected
    )


def test_preserves_long_multiline_fields(spark, tmp_path):
    description = 'a "log" line,\r\n' * 200_000 + "end"
    (tmp_path / "long.csv").write_text(
        format_csv([make_ticket("1", description=description)]), newline=""
    )
    assert (
        read_exports(ExportFiles.at(spark, [tmp_path])).records.first().description
        == description
    )


def test_reads_files_in_input_order_regardless_of_name(spark, tmp_path):
    special_chars_path = write_export(tmp_path / "z [1] {a,b} 100%25 +é#.csv", "1")
    plain_path = write_export(tmp_path / "a.csv", "2")
    exports = read_exports(
        ExportFiles.at(
            spark,
            [
                special_chars_path,
                tmp_path / "absent.csv",
                plain_path,
                special_chars_path,
            ],
        )
    )
    assert collect_sorted_tuples(exports.files, "source_id", "accepted") == [
        (1, True),
        (2, False),
        (3, True),
        (4, True),
    ]
    assert collect_sorted_tuples(exports.records, "source_id", "ticket_number") == [
        (1, "1"),
        (3, "2"),
        (4, "1"),
    ]


def test_rejects_string_instead_of_path_list(spark):
    with pytest.raises(TypeError):
        ExportFiles.at(spark, "april.csv")


def test_missing_file_yields_no_records(spark, tmp_path):
    exports = read_exports(ExportFiles.at(spark, [tmp_path / "absent.csv"]))
    assert collect_sorted_tuples(exports.files, "file_name", "accepted") == [
        ("absent.csv", False)
    ]
    assert exports.records.isEmpty()


def test_splitting_files_into_blocks_preserves_records(spark, awkward):
    with support.temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "333"}
    ):
        records_df = ingest.csv_scan(spark, awkward)
    assert_same_rows(records_df, run_sql(awkward, ingest_sql.CSV_RECORDS))


def test_field_can_span_blocks_after_unescaped_quote(spark, tmp_path):
    description = 'a "log" line,\r\n\n' * 300
    rows = [make_ticket(str(number), description=description) for number in range(3)]
    (tmp_path / "a +1%.csv").write_bytes(
        format_csv(rows, quoting=csv.QUOTE_ALL).encode("utf-8-sig")
    )
    (tmp_path / "b.csv").write_bytes(
        format_csv(rows).replace("\n1,", '\n1,a 5" disk').encode()
    )
    with support.temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"}
    ):
        records_df = read_exports(ExportFiles.at(spark, [tmp_path])).records
    assert collect_sorted_tuples(
        records_df, "source_id", "row_no", "title", "description"
    ) == [
        (
            source_id,
            row_no,
            'a 5" disk' if (source_id, row_no) == (2, 2) else None,
            description,
        )
        for source_id in (1, 2)
        for row_no in (1, 2, 3)
    ]


@pytest.fixture(params=[1 << 27, 100], ids=["whole", "in blocks"])
def either_size(request, monkeypatch):
    monkeypatch.setattr(export_blocks, "bytes_per_task", lambda spark: request.param)


def test_reader_and_header_check_agree_on_edge_cases(spark, tmp_path, either_size):
    *leading_headers, last_header = EXPORT_HEADERS
    header = ",".join(EXPORT_HEADERS)
    contents = [
        ",".join([*leading_headers, *[""] * 25, last_header])
        + "\nwide"
        + "," * 35
        + "Login\n",
        f"{header}\nsurplus{',' * 21_000}\n",
        f'"Notes\nmore",{header}\n,split header\n',
        f"{header}\r\ncr\r,,,,,,,,,,Login\r\n",
    ]
    folder = write_snapshot(
        tmp_path,
        export_files=[
            {"file_id": n, "content": text} for n, text in enumerate(contents)
        ],
    )
    records = collect_sorted_tuples(
        ingest.csv_scan(spark, folder), "file_id", "ticket_number", "issue_type"
    )
    assert records == [(0, "wide", "Login"), (1, "surplus", None), (3, "cr\r", "Login")]
    report = collect_sorted_tuples(
        ingest.import_exports(spark, folder), "file_id", "imported", "missing_headers"
    )
    assert report == collect_sorted_tuples(ingest.check_headers(spark, folder))


def test_failed_files_report_correct_reason_and_yield_no_records(
    spark, tmp_path, either_size
):
    valid_csv = format_csv([make_ticket(str(number)) for number in range(20)]).encode()
    # The corrupt files are synthetic test data.
    files = {
        "_april.csv": (valid_csv, "imported"),
        "packed.csv.gz": (gzip.compress(valid_csv), "imported"),
        "cut.csv.gz": (gzip.compress(valid_csv)[:-10], "unreadable"),
        "stump.csv.gz": (gzip.compress(b"")[:10], "unreadable"),
        "latin.csv": (valid_csv + b"\xff", "unreadable"),
        "blank.csv": (b"\xef\xbb\xbf" + b"\r\n" * 99 + b"\r", "empty"),
        "other.csv": (valid_csv.replace(b",", b";"), "bad_headers"),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "_SUCCESS").touch()
    exports = read_exports(ExportFiles.at(spark, [tmp_path, tmp_path / "mistyped.csv"]))
    file_rows = exports.files.collect()
    expected = {name: outcome for name, (_, outcome) in files.items()} | {
        "mistyped.csv": "absent"
    }
    assert {row.file_name: row.outcome for row in file_rows} == expected
    assert (
        all(bool(row.error) != row.accepted for row in file_rows)
        and exports.records.count() == 40
    )


def test_job_count_does_not_grow_with_corrupt_files(spark, tmp_path):
    # The corrupt files are synthetic test data.
    paths = [tmp_path / f"{index}.csv.gz" for index in range(12)]
    for path in paths:
        path.write_text("not compressed at all")
    subset_job_count, full_job_count = (
        count_spark_jobs(
            spark, lambda: read_exports(ExportFiles.at(spark, input_paths))
        )
        for input_paths in (paths[:2], paths)
    )
    assert subset_job_count == full_job_count
