"""Tests for scans and shuffles in the queries' physical plans."""

import re

import pytest

from quietdesk.operators.cleaning import clean, find_new_tickets, filter_storable
from quietdesk.operators.lifecycle import patterns_by_review
from quietdesk.operators.skew import prefilter_by_key_ranges
from quietdesk.queries import (
    caching,
    detection,
    ingest,
    ingest_sql,
    overlaps,
    prompting,
    recommending,
    tickets,
)
from quietdesk.queries.snapshot import FORTNIGHTLY_CALENDAR, Snapshot
from quietdesk.runtime.scratch import materialize
from quietdesk.schemas import TICKET_FIELDS
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    temporary_settings,
)


@pytest.mark.parametrize(
    "query", [tickets.top_accounts, detection.analyze_window, overlaps.pattern_overlap]
)
def test_detection_pushes_down_window_filter_and_prunes_free_text_columns(
    spark, sample, query
):
    plan = get_physical_plan(query(spark, sample))
    assert "GreaterThanOrEqual(created,2026-04-01T00:00)" in plan
    assert "description" not in plan and "title" not in plan


@pytest.mark.parametrize(
    "query",
    [
        ingest.clean_text,
        ingest.coerce_types,
        detection.attach_history,
        prompting.project_recommendations,
    ],
)
def test_cleaning_scoring_and_parsing_use_no_python_udfs(spark, sample, query):
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(query(spark, sample)))


@pytest.mark.parametrize(
    "query",
    [
        prompting.representative_sample,
        detection.account_top_patterns,
        ingest.skipped_ticket_changes,
    ],
)
def test_window_group_limit_applies_before_shuffle(spark, sample, query):
    assert re.search(
        r"WindowGroupLimit .*, Partial", get_physical_plan(query(spark, sample))
    )


@pytest.mark.parametrize(("threshold", "narrows"), [("32k", True), ("1k", False)])
def test_import_prefilters_large_store_only_if_keys_fit_broadcast_threshold(
    spark, sample, threshold, narrows
):
    snapshot = Snapshot(spark, sample)
    order_columns = ["export_id", "row_no"]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        new_tickets_df = find_new_tickets(
            filter_storable(clean(snapshot.export_rows())),
            snapshot.tickets(),
            order_columns,
        )
        assert ("LeftSemi, BuildRight" in get_physical_plan(new_tickets_df)) == narrows
        assert_same_rows(
            new_tickets_df.select(*TICKET_FIELDS, *order_columns),
            run_sql(sample, ingest_sql.NEW_STAGED_TICKETS),
        )


def test_small_key_set_is_pushed_down_to_large_table_as_range_filters(spark, sample):
    stored_df = Snapshot(spark, sample).tickets()
    keys_df = materialize(stored_df.select("ticket_number").limit(100), "wanted")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        filtered_df = prefilter_by_key_ranges(stored_df, keys_df, "ticket_number")
        assert (
            "PushedFilters: [Or(Or(" in get_physical_plan(filtered_df)
            and filtered_df.count() == 100
        )


def test_noise_ratio_does_not_shuffle_by_resources(spark, sample):
    assert not re.search(
        r"hashpartitioning\(.*resources",
        get_physical_plan(detection.account_noise_ratio(spark, sample)),
    )


def test_backfill_aggregates_pattern_types_separately_and_bursts_once_across_reviews(
    spark, sample
):
    plan = get_physical_plan(
        patterns_by_review(Snapshot(spark, sample).tickets(), FORTNIGHTLY_CALENDAR)
    )
    resource_shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*resources.*)", plan
    )
    assert sorted("review_date" in keys for keys in resource_shuffle_keys) == [
        False,
        True,
        True,
    ]
    assert "description" not in plan and "title" not in plan


def test_cache_audit_does_not_explode_patterns_across_all_models(spark, sample):
    assert "Generate explode([stub" not in get_physical_plan(
        caching.cache_audit(spark, sample)
    )


def test_evidence_is_sampled_before_text_is_attached(spark, sample):
    plan = get_physical_plan(prompting.build_prompts(spark, sample))
    assert "line#" not in plan.partition("WindowGroupLimit")[2].partition("FileScan")[0]


def test_replies_are_parsed_outside_inference_tasks(spark, sample):
    plan = get_physical_plan(prompting.repair_responses(spark, sample))
    assert "from_json" in plan and "MapInArrow" not in plan


@pytest.mark.parametrize(
    "query",
    [
        recommending.recommend_window,
        recommending.recommendation_tickets,
        recommending.recommendation_report,
    ],
)
def test_completed_run_lists_tickets_without_rescanning_store(spark, sample, query):
    assert not any(
        "tickets.parquet" in path for path in query(spark, sample).inputFiles()
    )
