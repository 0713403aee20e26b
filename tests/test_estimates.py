"""Tests that sketch estimates stay within their error bounds of the exact results."""

import pytest

from quietdesk.operators.estimates import find_heavy_hitters
from quietdesk.queries import tickets, tickets_sql
from tests.support import run_sql


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def test_issue_reach_is_within_five_percent(spark, snapshot):
    exact = {
        (row["issue_type"], row["year_month"]): row
        for row in run_sql(snapshot, tickets_sql.EXACT_ISSUE_REACH)
    }
    estimates = tickets.approx_issue_reach(spark, snapshot).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        expected = exact[row[:2]]
        assert row.ticket_count == expected["ticket_count"]
        assert row.approx_accounts == pytest.approx(
            expected["accounts"], rel=0.05, abs=2
        )
        assert row.approx_contacts == pytest.approx(
            expected["contacts"], rel=0.05, abs=2
        )


def test_heavy_hitters_include_all_frequent_pairs_and_exclude_rare_pairs(
    spark, snapshot
):
    counts = run_sql(snapshot, tickets_sql.EXACT_PAIR_COUNTS)
    exact = {(row["account"], row["issue_type"]): row["ticket_count"] for row in counts}
    total = sum(exact.values())
    estimates = tickets.approx_heavy_patterns(spark, snapshot).collect()
    assert {pair for pair, count in exact.items() if count >= total / 1000} <= {
        row[:2] for row in estimates
    }
    for row in estimates:
        assert row.total_count == total
        assert exact[row[:2]] >= total / 2000
        assert row.approx_count == pytest.approx(exact[row[:2]], abs=total / 5000)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    account_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 IN (1, 2, 4) THEN 'hundredth' ELSE string(id) END"
    df = spark.range(300_000, numPartitions=20).selectExpr(
        f"{account_expr} AS account", "'Login' AS issue_type"
    )
    counts = {
        row.account: row.approx_count
        for row in find_heavy_hitters(df, one_in=100).collect()
    }
    assert counts == pytest.approx({"third": 100_000, "hundredth": 3_000}, abs=600)


def test_recurrence_gap_quantiles_are_within_rank_error_bound(spark, snapshot):
    exact = {
        row["issue_type"]: row["gaps"]
        for row in run_sql(snapshot, tickets_sql.EXACT_RECURRENCE_GAPS)
    }
    estimates = tickets.approx_recurrence_gaps(spark, snapshot).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (issue, len(gaps)) for issue, gaps in exact.items()
    )
    for issue, count, *quantiles in estimates:
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            ranks = [
                rank
                for rank, gap in enumerate(exact[issue], start=1)
                if gap == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )
