"""Edge-case tests for queries, using hand-calculated expected results and synthetic cached responses."""

import hashlib
import json
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from quietdesk.queries import caching, detection, overlaps, tickets
from quietdesk.schemas import IMPACT_COLUMN
from tests.support import make_ticket, collect_sorted_tuples, write_snapshot


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, ticket_rows=(), cache_entries=()):
        return collect_sorted_tuples(
            query(
                spark,
                write_snapshot(
                    tmp_path,
                    tickets=list(ticket_rows),
                    recommendation_cache=list(cache_entries),
                ),
            )
        )

    return run_query


@pytest.fixture
def raised():
    """Return a factory that creates one ticket per timestamp, numbered sequentially from t1."""
    ticket_counter = count(1)
    return lambda *timestamps, **fields: [
        make_ticket(f"t{next(ticket_counter)}", timestamp, **fields)
        for timestamp in timestamps
    ]


def make_cache_entry(
    ticket_numbers,
    response,
    pattern_type="recurring_issue",
    issue_type="Login",
    model="stub-1",
    day="2026-04-17",
    key=None,
):
    hash_input = "|".join(
        [pattern_type, "Acme", issue_type, ",".join(ticket_numbers), model]
    )
    return {
        "cache_key": key or hashlib.sha256(hash_input.encode()).hexdigest(),
        "pattern_type": pattern_type,
        "account": "Acme",
        "issue_type": issue_type,
        "ticket_numbers": ticket_numbers,
        "result_json": json.dumps(response),
        "model": model,
        "created_at": datetime.fromisoformat(day),
    }


def make_april_dates(*days):
    return [f"2026-04-{day:02}" for day in days]


def test_top_pattern_with_two_tickets_is_not_significant(run, raised):
    ticket_rows = raised(*make_april_dates(1, 2, 3), issue_type="Login") + raised(
        *make_april_dates(4, 5), issue_type="Printing"
    )
    assert len(run(detection.top_patterns, ticket_rows)) == 2
    assert run(detection.significant_patterns, ticket_rows) == [
        (1, "recurring_issue", "Acme", "Login", 3)
    ]


def test_gap_of_exactly_two_hours_continues_episode(run, raised):
    ticket_rows = raised(
        "2026-04-01 21:00", "2026-04-01 23:00", issue_type="b"
    ) + raised("2026-04-02 01:00", issue_type="a")
    ticket_rows += raised("2026-04-02 03:00:00.000001", "2026-04-02 04:00")
    expected_episode = (
        "Acme",
        datetime(2026, 4, 1, 21),
        datetime(2026, 4, 2, 1),
        3,
        2,
        "b",
    )
    assert run(tickets.incident_episodes, ticket_rows) == [expected_episode]


def test_exactly_three_times_baseline_is_not_a_spike(run, raised):
    prior_dates = [datetime(2026, 4, 29) - timedelta(days) for days in range(1, 30)]
    ticket_rows = raised(*prior_dates[:28], issue_type="Level")
    ticket_rows += raised(*prior_dates[1:], issue_type="Spike")
    for account in "abc":
        ticket_rows += [
            raised("2026-04-29", account=account, issue_type=issue_type)[0]
            for issue_type in ("Level", "Spike")
        ]
    assert run(tickets.cross_account_spikes, ticket_rows) == [
        ("Spike", date(2026, 4, 29), 3, 3, pytest.approx(27 / 28))
    ]


def test_weeks_end_on_sunday_and_prior_week_counts_include_unranked_accounts(
    run, raised
):
    ticket_rows = [raised("2026-04-05 23:59", account=account)[0] for account in "abcd"]
    ticket_rows += raised("2026-04-06", account="d", issue_type="y") + raised(
        "2026-04-12", account="d", issue_type="x"
    )
    expected_first_week = [
        (date(2026, 3, 30), rank, account, 1, 0, "")
        for rank, account in enumerate("abc", 1)
    ]
    assert run(tickets.weekly_top_accounts, ticket_rows) == [
        *expected_first_week,
        (date(2026, 4, 6), 1, "d", 2, 1, "x"),
    ]


def test_median_logged_hours_averages_middle_two_values_for_even_count(run, raised):
    hours = (1.0, 2.0, 5.0, 9.0, 0.0, float("nan"))
    ticket_rows = [
        raised(None, resources="Kim", total_hours=total, billed_hours=2.0)[0]
        for total in hours
    ] + raised(None)
    assert run(tickets.hours_logging_audit, ticket_rows) == [
        ("", 1, 0, 0.0, 0, None),
        ("Kim", 6, 4, 4 / 6, 3, 3.5),
    ]


def test_pattern_lifecycle_classifies_all_four_states(run, raised):
    ticket_rows = raised(*make_april_dates(17, 18), issue_type="a") + raised(
        *make_april_dates(15, 16), issue_type="b"
    )
    ticket_rows += raised(
        "2026-02-10", "2026-02-11", *make_april_dates(20, 21), issue_type="c"
    )
    ticket_rows += raised("2026-03-30", "2026-03-31", issue_type="d")
    assert [row[2:] for row in run(detection.pattern_lifecycle, ticket_rows)] == [
        ("a", date(2026, 5, 1), date(2026, 5, 1), 1, 2, 1, "new"),
        ("b", date(2026, 4, 17), date(2026, 5, 1), 2, 2, 2, "ongoing"),
        ("c", date(2026, 2, 20), date(2026, 5, 1), 3, 2, 2, "returned"),
        ("d", date(2026, 4, 3), date(2026, 4, 17), 2, 2, 2, "likely_resolved"),
    ]


def test_overlap_of_exactly_half_the_smaller_pattern_forms_family(run, raised):
    ticket_rows = raised(
        *make_april_dates(1, 2), issue_type="Login", resources="Kim"
    ) + raised(*make_april_dates(3, 4), resources="Kim")
    ticket_rows += raised(
        *make_april_dates(5), issue_type="Login", resources="Lee"
    ) + raised(*make_april_dates(6, 7), resources="Lee")
    ticket_rows += raised(*make_april_dates(8, 9), issue_type="Login")
    assert [row[2:] for row in run(overlaps.pattern_families, ticket_rows)] == [
        ("Login", "recurring_issue", "Login", 2, 7),
        ("Kim", "recurring_issue", "Login", 2, 7),
        ("Lee", "repeat_contact", "Lee", 1, 3),
    ]


def test_cache_audit_matches_window_or_all_time_keys_using_entry_model(run, raised):
    ticket_rows = raised(
        "2026-03-31 23:59", *make_april_dates(1, 2), issue_type="Login"
    )
    cache_entries = [
        make_cache_entry(["t2", "t3"], {}, model="x"),
        make_cache_entry(["t1", "t2", "t3"], {IMPACT_COLUMN: "some"}, model="y"),
    ]
    cache_entries += [make_cache_entry(["t1", "t2"], [], model="z")]
    expected = {
        ("x", "window", "empty"),
        ("y", "all_time", "bad_impact"),
        ("z", "stale", "not_object"),
    }
    assert {
        row[1:] for row in run(caching.cache_audit, ticket_rows, cache_entries)
    } == expected


def test_nearest_cached_answer_selects_most_similar_valid_entry_and_breaks_ties_by_recency(
    run, raised
):
    cache_entries = [
        make_cache_entry(["t1", "t2", "t3"], {}, key="unusable"),
        make_cache_entry(
            ["t1", "t2"], {IMPACT_COLUMN: 1}, day="2026-04-03", key="earlier"
        ),
        make_cache_entry(["t2", "t3", "t3"], {IMPACT_COLUMN: 1}, key="later"),
        make_cache_entry(
            ["t1", "t2", "t3", "t8", "t9"],
            {IMPACT_COLUMN: 1},
            day="2026-04-30",
            key="less alike",
        ),
    ]
    matches = run(
        caching.nearest_cached_answer,
        raised(*make_april_dates(1, 2, 3), issue_type="Login"),
        cache_entries,
    )
    assert matches == [("recurring_issue", "Acme", "Login", "later", 2, 2 / 3)]


def test_net_impact_uses_max_share_for_ticket_in_two_patterns(run, raised):
    ticket_rows = raised(*make_april_dates(1, 2), issue_type="Login") + raised(
        *make_april_dates(3), issue_type="Login", resources="Kim"
    )
    ticket_rows += raised(*make_april_dates(4, 5), resources="Kim")
    cache_entries = [make_cache_entry(["t1", "t2", "t3"], {IMPACT_COLUMN: 6})]
    cache_entries += [
        make_cache_entry(
            ["t3", "t4", "t5"], {IMPACT_COLUMN: 3}, "repeat_contact", "(multiple)"
        )
    ]
    assert run(caching.net_impact_by_account, ticket_rows, cache_entries) == [
        ("Acme", 2, 9, 5, pytest.approx(8))
    ]


def test_model_agreement_compares_only_identical_ticket_sets(run):
    cache_entries = [
        make_cache_entry(
            ["t1", "t2"], {IMPACT_COLUMN: 1, "priority": "medium"}, model="a"
        ),
        make_cache_entry(
            ["t2", "t1"],
            {IMPACT_COLUMN: 5, "recommendation_type": "training"},
            model="b",
        ),
        make_cache_entry(["t3"], {IMPACT_COLUMN: 2, "priority": "high"}, model="a"),
        make_cache_entry(["t3"], {IMPACT_COLUMN: 1, "priority": "High"}, model="b"),
        make_cache_entry(["t1"], {IMPACT_COLUMN: 99}, model="b"),
    ]
    assert run(caching.model_agreement, cache_entries=cache_entries) == [
        ("a", "b", "recurring_issue", 2, 1, 1, 2.5)
    ]


def test_outcomes_count_tickets_thirty_days_before_and_after_recommendation(
    run, raised
):
    ticket_rows = raised(
        "2026-03-01",
        "2026-03-02",
        "2026-03-31",
        *make_april_dates(30),
        issue_type="Login",
    )
    cache_entries = [
        make_cache_entry([], {}, day=day, key=day)
        for day in ("2026-03-02", "2026-04-01", "2026-04-02")
    ]
    outcomes = [
        row[4:]
        for row in run(caching.recommendation_outcomes, ticket_rows, cache_entries)
    ]
    assert outcomes == [
        (1, 2, "still_recurring"),
        (2, 1, "likely_resolved"),
        (1, 1, "too_early"),
    ]
