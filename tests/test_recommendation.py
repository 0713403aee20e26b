"""Tests for the recommendation job and its cache, using stub models with synthetic answers."""

import json
import re

import pytest

from quietdesk import CallPolicy, Desk, Model, Reply, ReviewWindow, recommend
from quietdesk.schemas import IMPACT_COLUMN
from tests.support import (
    with_read_counter,
    create_dataframe,
    make_ticket,
    collect_sorted_tuples,
)

WINDOW = ReviewWindow.of(days=30, as_of="2026-05-01")


def make_recurring_tickets(spark, **sizes):
    """Create tickets so that each account has one recurring issue of the given size and no other pattern."""
    rows = [
        make_ticket(
            f"{account}{day}", f"2026-04-{day:02}", account=account, issue_type="Login"
        )
        for account, size in sizes.items()
        for day in range(1, size + 1)
    ]
    return create_dataframe(spark, rows)


def make_stub_model(spark, **answers_by_account):
    """Return a stub model with a fixed answer per account and an accumulator that counts its calls."""
    call_counter = spark.sparkContext.accumulator(0)

    def complete(request):
        call_counter.add(1)
        return Reply(
            json.dumps(
                answers_by_account[re.search(r"Account: (\w+)", request.prompt)[1]]
            )
        )

    return Model("made-up", complete), call_counter


@pytest.fixture
def desk(spark, tmp_path):
    return Desk(spark, str(tmp_path))


def test_only_valid_non_empty_answers_are_cache_hits(spark, desk, caplog):
    tickets = make_recurring_tickets(spark, good=6, empty=5, bad=4, silent=3, small=2)
    model, call_counter = make_stub_model(
        spark, good={IMPACT_COLUMN: 4}, empty={}, bad={IMPACT_COLUMN: "about 5"}
    )

    caplog.set_level("INFO", "quietdesk")
    first_run = recommend(tickets, WINDOW, model, desk.cache)
    assert collect_sorted_tuples(first_run.summary()) == [(1, 4, 0, 2, 2, 4)]
    assert collect_sorted_tuples(first_run.failures(), "account", "error") == [
        ("bad", f"{IMPACT_COLUMN} is not an integer"),
        ("silent", "KeyError('silent')"),
    ]
    assert "no recommendation for recurring_issue at 'bad'" in caplog.text
    assert (
        "cache_hits=0, model_answers=2, failed_count=2, total_impact=4" in caplog.text
    )
    assert collect_sorted_tuples(desk.cache.answers(), "account") == [
        ("empty",),
        ("good",),
    ]
    assert call_counter.value == 4

    second_run = recommend(tickets, WINDOW, model, desk.cache)
    assert collect_sorted_tuples(second_run.summary()) == [(1, 4, 1, 1, 2, 4)]
    assert call_counter.value == 4 + 3


def test_unchanged_rerun_uses_cache_until_refreshed_or_cleared(
    spark, desk, either_route
):
    tickets = make_recurring_tickets(spark, acme=12)
    model, call_counter = make_stub_model(spark, acme={"priority": "low"})
    recommend(tickets, WINDOW, model, desk.cache)
    assert collect_sorted_tuples(
        recommend(tickets, WINDOW, model, desk.cache).ranked(), "from_cache"
    ) == [(True,)]
    assert call_counter.value == 1

    updated_model, _ = make_stub_model(spark, acme={"priority": "high"})
    recommend(tickets, WINDOW, updated_model, desk.cache, force_refresh=True)
    ticket_numbers = sorted(f"acme{day}" for day in range(1, 13))
    assert collect_sorted_tuples(
        desk.cache.entries(), "result_json", "ticket_numbers"
    ) == [('{"priority": "high"}', ticket_numbers)]
    assert (desk.cache.clear(), desk.cache.clear()) == (1, 0)


def test_run_interrupted_between_batches_resumes_from_cached_answers(
    spark, desk, monkeypatch
):
    accounts = [f"account{letter}" for letter in "abcdefghijkl"]
    tickets = make_recurring_tickets(spark, **dict.fromkeys(accounts, 3))
    policy = CallPolicy(concurrency=2, requests_per_task=2)
    model, call_counter = make_stub_model(
        spark, **dict.fromkeys(accounts, {IMPACT_COLUMN: 1})
    )
    original_upsert = desk.cache.upsert

    def upsert_then_fail(answers, number_pages):
        original_upsert(answers, number_pages)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(desk.cache, "upsert", upsert_then_fail)
        recommend(tickets, WINDOW, model, desk.cache, policy=policy)
    calls_before_failure = call_counter.value
    assert 0 < calls_before_failure < 12

    resumed_run = recommend(tickets, WINDOW, model, desk.cache, policy=policy)
    assert collect_sorted_tuples(resumed_run.summary()) == [
        (0, 12, calls_before_failure, 12 - calls_before_failure, 0, 12)
    ]
    assert call_counter.value == desk.cache.answers().count() == 12


def test_batches_read_only_their_own_ticket_lists_and_cache_is_compacted_once(
    spark, desk, monkeypatch
):
    accounts = [f"account{index}x" for index in range(200)]
    model, call_counter = make_stub_model(
        spark, **dict.fromkeys(accounts, {IMPACT_COLUMN: 1})
    )
    original_upsert = desk.cache.upsert
    files_by_batch = []

    def upsert_spy(answers, number_pages):
        files_by_batch.append(number_pages.inputFiles())
        original_upsert(answers, number_pages)

    monkeypatch.setattr(desk.cache, "upsert", upsert_spy)
    tickets = make_recurring_tickets(spark, **dict.fromkeys(accounts, 3))
    policy = CallPolicy(concurrency=1, requests_per_task=6)
    recommend(tickets, WINDOW, model, desk.cache, max_patterns=None, policy=policy)
    assert (
        len(files_by_batch) > 32
        and spark.read.parquet(
            *(file for batch_files in files_by_batch for file in batch_files)
        ).count()
        == 200
    )
    assert call_counter.value == desk.cache.answers().count() == 200
    assert sum("replace" in name for name in desk.cache.table.folder.names()) == 1


def test_unlimited_run_scans_store_once_for_window_and_once_for_history(spark, desk):
    tickets, read_counter = with_read_counter(
        make_recurring_tickets(spark, acme=6, birch=4)
    )
    model, _ = make_stub_model(spark, acme={IMPACT_COLUMN: 1}, birch={IMPACT_COLUMN: 2})
    recommend(tickets, WINDOW, model, desk.cache, max_patterns=None)
    assert read_counter.value == 2 * 10

    rerun = recommend(tickets, WINDOW, model, desk.cache, max_patterns=None)
    assert (collect_sorted_tuples(rerun.summary()), read_counter.value) == (
        [(0, 2, 2, 0, 0, 3)],
        3 * 10,
    )


def test_limited_and_unlimited_runs_build_same_prompts(spark):
    rows = [
        make_ticket("long", "2026-04-01", issue_type="Login", description="é\n" * 150),
        make_ticket("longer", "2026-04-02", issue_type="Login", description="x" * 400),
        make_ticket(
            "nulls",
            "2026-04-03",
            issue_type="Login",
            title=None,
            description=None,
            resources=None,
        ),
        *[make_ticket("twice", "2026-04-04", issue_type="Login")] * 2,
        make_ticket(
            "twice", "2026-03-15", issue_type="Login", description="before the window"
        ),
        make_ticket("undated", None, issue_type="Login"),
        *[make_ticket("no account", account=None, issue_type="Login")] * 3,
    ]
    echo_model = Model(
        "made-up", lambda request: json.dumps({"root_cause": request.prompt})
    )
    limited_run, unlimited_run = (
        recommend(create_dataframe(spark, rows), WINDOW, echo_model, max_patterns=limit)
        for limit in (20, None)
    )
    assert collect_sorted_tuples(unlimited_run.outcomes) == collect_sorted_tuples(
        limited_run.outcomes
    )
    [(prompt,)] = collect_sorted_tuples(unlimited_run.outcomes, "root_cause")
    assert (
        prompt.index("[longer]") < prompt.index("[long]")
        and "Tickets of all time: 7" in prompt
    )


def test_report_ranks_by_priority_then_impact(spark):
    model, _ = make_stub_model(
        spark,
        a={"priority": "low", IMPACT_COLUMN: 9, "recommendation_type": "training"},
        b={"priority": "High", IMPACT_COLUMN: 5, "recommendation_type": "prayer"},
        c={"priority": "medium", IMPACT_COLUMN: 4},
        d={"priority": "high", IMPACT_COLUMN: 1, "recommendation_type": "automation"},
    )
    report_df = recommend(
        make_recurring_tickets(spark, a=10, b=3, c=8, d=3), WINDOW, model
    ).report()
    assert collect_sorted_tuples(
        report_df, "rank", "priority_label", "type_label", "ticket_list", "total_impact"
    ) == [
        (1, "*** HIGH ***", "Automation", "d1, d2, d3", 19),
        (2, "HIGH", "prayer", "b1, b2, b3", 19),
        (3, "MEDIUM", "Process Change", "c1, c2, c3, c4, c5, c6, c7, c8", 19),
        (4, "LOW", "User Training", "a1, a2, a3, a4, a5, a6, a7, a8 ...", 19),
    ]


def test_listing_more_patterns_does_not_increase_model_calls(spark, desk, tmp_path):
    accounts = [f"account{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    make_recurring_tickets(spark, **dict.fromkeys(accounts, 3)).write.parquet(
        f"{tmp_path}/origin"
    )
    desk.store.start_from(f"{tmp_path}/origin")
    model, call_counter = make_stub_model(
        spark, **dict.fromkeys(accounts, {IMPACT_COLUMN: 1})
    )
    assert desk.review(WINDOW, top=25, model=model).analysis.patterns.count() == 25
    assert call_counter.value == 20
    assert collect_sorted_tuples(desk.status()) == [(78, 20)]
