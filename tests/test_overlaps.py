"""Tests for near-duplicate detection and pattern cover against brute-force reference results."""

from collections import defaultdict
from datetime import datetime, timedelta

from quietdesk.operators import duplicates
from quietdesk.operators.components import connected_components
from quietdesk.queries import overlaps, overlaps_sql
from quietdesk.queries.snapshot_sql import SIGNIFICANT_MEMBERS
from tests.busy_account import write_skewed_snapshot, measure_peak_table_rows
from tests.support import (
    assert_same_rows,
    create_dataframe,
    run_sql,
    make_ticket,
    collect_sorted_tuples,
)

SENTENCE = [f"word{index}" for index in range(60)]


def test_finds_every_near_duplicate_with_valid_match(spark, awkward, either_route):
    valid_matches = {
        tuple(row.values()) for row in run_sql(awkward, overlaps_sql.TICKET_MATCHES)
    }
    actual = collect_sorted_tuples(overlaps.near_duplicate_tickets(spark, awkward))
    assert set(actual) <= valid_matches
    assert [row[0] for row in actual] == sorted({match[0] for match in valid_matches})


def test_match_thresholds_are_inclusive(spark):
    def make_ticket_with_words(ticket_number, created, word_count, account="Acme"):
        return make_ticket(
            ticket_number,
            created,
            description=" ".join(SENTENCE[:word_count]),
            account=account,
        )

    rows = [
        make_ticket_with_words("first", "2026-04-01 12:00", 10),
        make_ticket_with_words("a week later and just similar", "2026-04-08 12:00", 12),
        make_ticket_with_words("a moment too late", "2026-04-15 12:00:00.000001", 12),
        make_ticket_with_words("too short", "2026-04-01 13:00", 9),
        make_ticket_with_words("too different", "2026-04-01 13:00", 16),
        make_ticket_with_words("elsewhere", "2026-04-01 13:00", 10, account="acme"),
        make_ticket_with_words("undated", None, 10),
    ]
    assert collect_sorted_tuples(
        duplicates.near_duplicates(create_dataframe(spark, rows))
    ) == [("a week later and just similar", "Acme", "first", 0.8)]


def test_groups_alert_storms_with_bounded_edges_per_ticket(spark, monkeypatch):
    def make_alert_storm(prefix, start, interval):
        descriptions = (f"{' '.join(SENTENCE)} {prefix}{n}" for n in range(6000))
        return [
            make_ticket(f"{prefix}{n}", start + n * interval, description=text)
            for n, text in enumerate(descriptions)
        ]

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    edge_counts = []
    monkeypatch.setattr(duplicates, "connected_components", connected_components_spy)
    rows = [
        make_ticket(
            "decoy", datetime(2026, 3, 31), description=" ".join(SENTENCE[:40])
        ),
        *make_alert_storm("lasting", datetime(2026, 4, 1), timedelta(minutes=3)),
        *make_alert_storm("sudden", datetime(2026, 4, 25), timedelta()),
    ]
    groups_df = (
        duplicates.find_duplicate_groups(create_dataframe(spark, rows))
        .groupBy("original_ticket", "group_size")
        .count()
    )
    assert collect_sorted_tuples(groups_df) == [
        ("lasting0", 6000, 6000),
        ("sudden0", 6000, 6000),
    ]
    assert max(edge_counts) < 8 * len(rows)


def test_groups_skewed_account_without_materializing_row_per_shingle(
    spark, tmp_path, monkeypatch
):
    snapshot_dir, n_tickets = write_skewed_snapshot(tmp_path)
    groups_df, peak_rows = measure_peak_table_rows(
        spark,
        monkeypatch,
        lambda: overlaps.duplicate_ticket_groups(spark, snapshot_dir),
    )
    assert_same_rows(groups_df, run_sql(snapshot_dir, overlaps_sql.DUPLICATE_GROUPS))
    assert peak_rows <= 2 * n_tickets


def test_pattern_cover_matches_greedy_set_cover(spark, awkward, either_route):
    patterns_by_account = defaultdict(lambda: defaultdict(set))
    for row in run_sql(awkward, f"FROM {SIGNIFICANT_MEMBERS}"):
        patterns_by_account[row["account"]][row["pattern_type"], row["group_key"]].add(
            row["ticket_number"]
        )
    expected = []
    for account, patterns in patterns_by_account.items():
        covered = set()
        for pick_no in range(1, 21):
            negated_gain, best_pattern = min(
                (-len(ticket_numbers - covered), pattern)
                for pattern, ticket_numbers in patterns.items()
            )
            if -negated_gain < 3:
                break
            covered |= patterns[best_pattern]
            expected.append(
                (account, pick_no, *best_pattern, -negated_gain, len(covered))
            )
    assert collect_sorted_tuples(overlaps.pattern_cover(spark, awkward)) == sorted(
        expected
    )
