"""Tests for pattern detection, history, evidence and prompts on small datasets with hand-computed results."""

import json
from datetime import date

import pytest

from quietdesk import ReviewWindow, analyze
from quietdesk.operators import evidence, history, members, patterns
from quietdesk.operators.fingerprints import compute_fingerprints
from quietdesk.operators.prompts import build_prompts
from quietdesk.queries import detection, detection_sql, prompting, prompting_sql
from quietdesk.runtime.scratch import materialize
from quietdesk.schemas import ANSWER_FIELDS, LONG, PATTERN_KEY, schema
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
    run_sql,
    temporary_settings,
    make_ticket,
    collect_sorted_tuples,
)

WINDOW = ReviewWindow.of(days=10, as_of="2024-01-31")
TICKETS = [
    make_ticket(
        ticket_number,
        created,
        account=account,
        issue_type=issue,
        sub_issue_type=sub_issue,
        resources=resources,
    )
    for ticket_number, account, issue, sub_issue, resources, created in [
        ("T01", "Acme", "Printer", "Jam", "Ann (primary); Bob", "2024-01-22 09:00"),
        ("T02", "Acme", "Printer", "Jam", "Bob; Ann (primary)", "2024-01-22 10:00"),
        ("T03", "Acme", "Network", "VPN", "Ann", "2024-01-22 23:00"),
        ("T04", "Acme", "Printer", "Queue", "", "2024-01-29 08:00"),
        ("T05", "Acme", "", "", "Ann (Primary)", "2024-01-30 12:00"),
        ("T06", "Acme", "Printer", "Jam", "Bob", "2024-01-11 00:00"),
        ("T07", "Acme", "Printer", "Toner", "Bob", "2024-01-20 23:59:59"),
        ("T08", "Acme", "Printer", "Jam", "Bob", "2023-12-01 08:00"),
        ("T09", "Birch", "Login", "MFA", "Cy", "2024-01-21 00:00"),
        ("T10", "Birch", "Login", "MFA", "Cy; Ann", "2024-01-23 01:00"),
    ]
]


@pytest.fixture
def tickets(spark):
    return create_dataframe(spark, TICKETS)


def test_patterns_are_scored_and_ranked(tickets):
    assert collect_sorted_tuples(analyze(tickets, WINDOW).patterns) == [
        (1, "recurring_issue", "Acme", "Printer", "Printer", 3, 3, 6, 3.5, 0.6),
        (2, "repeat_contact", "Acme", "Ann", "(multiple)", 3, 3, 0, 21.0, 0.6),
        (3, "same_day_burst", "Acme", "2024-01-22", "(multiple)", 3, 3, 0, 21.0, 0.6),
        (4, "recurring_issue", "Birch", "Login", "Login", 2, 2, 2, 7.0, 1.0),
        (5, "repeat_contact", "Birch", "Cy", "(multiple)", 2, 2, 2, 7.0, 1.0),
    ]


def test_analysis_summarizes_window(tickets):
    analysis = analyze(tickets, WINDOW, top=1)
    assert collect_sorted_tuples(analysis.overview()) == [(7, 2)]
    assert collect_sorted_tuples(analysis.top_accounts()) == [
        (1, "Acme", 5),
        (2, "Birch", 2),
    ]
    assert collect_sorted_tuples(analysis.top_issue_types()) == [
        (1, "Printer", 3),
        (2, "Login", 2),
        (3, "", 1),
        (4, "Network", 1),
    ]
    assert collect_sorted_tuples(analysis.pattern_table()) == [
        (1, "recurring_issue", "Acme", "Printer", 3, 3, "3.5/wk", "60.0%")
    ]


def test_rejects_limit_below_one(tickets):
    with pytest.raises(ValueError):
        analyze(tickets, WINDOW, top=0)


def test_top_pattern_can_come_from_small_account(spark):
    large_account_rows = [
        make_ticket(f"B{n}", None, account="Busy", issue_type=f"Issue {n // 3}")
        for n in range(30)
    ]
    small_account_rows = [
        make_ticket(
            f"S{n}", None, account="Small", issue_type="Login", resources=f";{n}"
        )
        for n in range(3)
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert collect_sorted_tuples(
            patterns.get_top_patterns(
                create_dataframe(spark, large_account_rows + small_account_rows), top=1
            ),
            "account",
        ) == [("Small",)]


def test_pruning_small_accounts_in_large_store_preserves_ranking(spark, sample):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        top_patterns_df = detection.analyze_all_time(spark, sample)
        assert_same_rows(
            top_patterns_df, run_sql(sample, detection_sql.TOP_ALL_TIME_PATTERNS)
        )
    assert "LeftSemi, BuildRight" in get_physical_plan(top_patterns_df)


def test_cluster_age_uses_elapsed_time_and_is_null_without_dates(spark):
    dated_rows = [
        make_ticket("1", "2026-01-01 23:00", issue_type="Dated"),
        make_ticket("2", "2026-01-03 01:00", issue_type="Dated"),
    ]
    undated_rows = [
        make_ticket(ticket_number, None, issue_type="Undated")
        for ticket_number in "345"
    ]
    patterns_df = patterns.detect_patterns(
        create_dataframe(spark, dated_rows + undated_rows)
    )
    assert collect_sorted_tuples(
        patterns_df, "group_key", "cluster_age_days", "recurrence_rate"
    ) == [
        ("Dated", 1, 14.0),
        ("Undated", None, None),
    ]


def test_history_counts_per_issue_and_per_account(tickets):
    assert collect_sorted_tuples(history.compute_history_counts(tickets, WINDOW)) == [
        ("Acme", "(multiple)", 8, date(2023, 12, 1), 5, 2),
        ("Acme", "Network", 1, date(2024, 1, 22), 1, 0),
        ("Acme", "Printer", 6, date(2023, 12, 1), 3, 2),
        ("Birch", "(multiple)", 2, date(2024, 1, 21), 2, 0),
        ("Birch", "Login", 2, date(2024, 1, 21), 2, 0),
    ]


def test_classifies_trends_by_rounded_percent_change(spark):
    expected_labels = {
        (0, 0): "No data in prior period (new or recently emerged pattern)",
        (8, 10): "-20.0% vs prior period (DECREASING)",
        (9, 10): "-10.0% vs prior period (STABLE)",
        (11, 10): "10.0% vs prior period (STABLE)",
        (20, 1): "+1900.0% vs prior 10-day period (INCREASING)",
        (9999, 10000): "-0.0% vs prior period (STABLE)",
        (11004, 10000): "10.0% vs prior period (STABLE)",
    }
    rows = [
        {"recent_count": recent, "prior_count": prior}
        for recent, prior in expected_labels
    ]
    trends_df = history.classify_trends(
        create_dataframe(spark, rows, schema(recent_count=LONG, prior_count=LONG)),
        WINDOW,
    )
    assert {
        (row.recent_count, row.prior_count): row.trend_label
        for row in trends_df.collect()
    } == expected_labels


def test_sample_prioritizes_category_diversity_over_description_length(spark):
    rows = [
        make_ticket(f"T{n}", sub_issue_type="X" if n > 5 else "Y", description="d" * n)
        for n in (5, 70, 80, 90)
    ]
    sample_df = evidence.representative_sample(create_dataframe(spark, rows), size=3)
    assert collect_sorted_tuples(
        sample_df, "position", "description_length", "tier"
    ) == [(1, 90, 1), (2, 5, 1), (3, 80, 2)]
    assert (
        evidence.representative_sample(create_dataframe(spark, rows), size=1).count()
        == 1
    )


def test_pattern_fingerprint_depends_only_on_members_and_model(spark):
    def compute_cache_key(rows, model="stub-1"):
        window_df = WINDOW.select(create_dataframe(spark, rows))
        fingerprints_df = compute_fingerprints(
            members.paginate_ticket_numbers(window_df), model
        )
        return fingerprints_df.filter("group_key = 'Printer'").first().cache_key

    # The SHA-256 of "recurring_issue|Acme|Printer|T01,T02,T04|stub-1".
    expected_key = "636a0e3dc055b668f641b0abf38ee7735c65b4d6ecbdfeb65d9120c6b160fd36"
    assert (
        compute_cache_key(row | {"title": "edited"} for row in reversed(TICKETS))
        == expected_key
    )
    assert compute_cache_key(TICKETS, "stub-2") != expected_key
    assert (
        compute_cache_key(
            [*TICKETS, make_ticket("T11", "2024-01-30", issue_type="Printer")]
        )
        != expected_key
    )


def build_prompts_by_group(tickets, window):
    patterns_df = materialize(
        patterns.detect_patterns(window.select(tickets)), "patterns"
    )
    return dict(
        collect_sorted_tuples(
            build_prompts(patterns_df, tickets, window), "group_key", "prompt"
        )
    )


def test_prompt_includes_applicable_facts(tickets):
    prompts = build_prompts_by_group(tickets, WINDOW)
    _, facts, sample, instructions = prompts["Printer"].split("\n\n")
    assert dict(line.split(": ", 1) for line in facts.splitlines()) == {
        "Pattern type": "recurring_issue",
        "Account": "Acme",
        "Issue type": "Printer",
        "Tickets under review": "3",
        "Share of the account's tickets": "60.0%",
        "Unique contacts": "3",
        "Tickets per week": "3.5",
        "Span in days": "6",
        "Tickets by category": json.dumps({"Jam": 2, "Queue": 1}, separators=",:"),
        "Tickets of all time": "6",
        "First seen": "2023-12-01",
        "Trend": "+50.0% vs prior 10-day period (INCREASING)",
    }
    assert sample.splitlines() == [
        "Sample (3 of 3 tickets):",
        "  [T01]  | Printer / Jam | ",
        "  [T04]  | Printer / Queue | ",
        "  [T02]  | Printer / Jam | ",
    ]
    assert all(f'"{field}"' in instructions for field in ANSWER_FIELDS)
    assert "Contact: Ann" in prompts["Ann"]


def test_all_time_burst_prompt_includes_day_and_omits_span_contact_and_history(tickets):
    prompt = build_prompts_by_group(tickets, ReviewWindow.of())["2024-01-22"]
    assert "Burst day: 2024-01-22" in prompt
    assert not any(
        label in prompt for label in ["Span", "Contact:", "Trend", "First seen"]
    )


def test_builds_prompt_with_evidence_for_every_significant_pattern(spark, awkward):
    prompts_df = materialize(prompting.build_prompts(spark, awkward), "prompts")
    assert_same_rows(
        prompts_df.drop("prompt"), run_sql(awkward, prompting_sql.PROMPT_FACTS)
    )
    for row in prompts_df.collect():
        assert all(
            row[column] in row.prompt
            for column in [*PATTERN_KEY, "evidence", "trend_label"]
        )
