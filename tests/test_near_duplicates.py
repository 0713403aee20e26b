"""Tests for near-duplicate detection when a week of one account's tickets is too large for a single task."""

from quietdesk.queries import overlaps, overlaps_sql
from tests.busy_account import write_skewed_snapshot, measure_peak_table_rows
from tests.support import run_sql, collect_sorted_tuples


def test_finds_near_duplicates_in_skewed_account_without_row_per_shingle(
    spark, tmp_path, monkeypatch
):
    folder, n_tickets = write_skewed_snapshot(tmp_path)
    duplicates_df, peak_rows = measure_peak_table_rows(
        spark, monkeypatch, lambda: overlaps.near_duplicate_tickets(spark, folder)
    )
    reference_matches = {
        tuple(row.values()) for row in run_sql(folder, overlaps_sql.TICKET_MATCHES)
    }
    actual = collect_sorted_tuples(duplicates_df)
    assert set(actual) <= reference_matches
    assert [row[0] for row in actual] == sorted(
        {match[0] for match in reference_matches}
    )
    assert peak_rows <= 2 * n_tickets
