"""Tests for review windows and the review calendar."""

from datetime import date

import pytest

from quietdesk import ReviewCalendar, ReviewWindow
from tests.support import create_dataframe, make_ticket, collect_sorted_tuples

MAY_1 = date(2026, 5, 1)


def test_builds_window_from_days_or_start_date():
    window = ReviewWindow.of(days=30, as_of=MAY_1)
    assert window == ReviewWindow.of(since="2026-04-01", as_of="2026-05-01")
    assert (window.length_days, window.prior_since) == (30, date(2026, 3, 2))


def test_unbounded_or_zero_day_window_is_all_time():
    assert ReviewWindow.of().is_all_time
    assert ReviewWindow.of(days=0).is_all_time


def test_window_starting_on_as_of_date_uses_previous_day_as_prior_period():
    assert ReviewWindow.of(since=MAY_1, as_of=MAY_1).prior_since == date(2026, 4, 30)


@pytest.mark.parametrize(
    "bounds",
    [
        {"since": "April"},
        {"since": "2026-02-30"},
        {"since": "2026-05-02"},
        {"days": -1},
        {"days": 1, "since": MAY_1},
    ],
)
def test_rejects_invalid_window_bounds(bounds):
    with pytest.raises(ValueError):
        ReviewWindow.of(as_of=MAY_1, **bounds)


def test_window_starts_at_midnight_and_has_no_upper_bound(spark):
    created_by_ticket = {
        "before": "2026-03-31 23:59:59.999999",
        "first": "2026-04-01",
        "future": "2027-01-01",
        "undated": None,
    }
    tickets = create_dataframe(
        spark, (make_ticket(*item) for item in created_by_ticket.items())
    )
    assert collect_sorted_tuples(
        ReviewWindow.of(days=30, as_of=MAY_1).select(tickets), "ticket_number"
    ) == [("first",), ("future",)]
    assert ReviewWindow.of().select(tickets).count() == 4


def test_review_covers_preceding_days_and_excludes_review_date(spark):
    tickets = create_dataframe(
        spark,
        [
            make_ticket("a", "2026-04-01"),
            make_ticket("b", "2026-04-17"),
            make_ticket("c", None),
        ],
    )
    assert collect_sorted_tuples(
        ReviewCalendar(MAY_1).assign(tickets), "ticket_number", "review_date"
    ) == [
        ("a", date(2026, 4, 3)),
        ("a", date(2026, 4, 17)),
        ("a", MAY_1),
        ("b", MAY_1),
        ("b", date(2026, 5, 15)),
    ]
