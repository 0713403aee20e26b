"""Tests that every query expressible in SQL returns exactly the same rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quietdesk.queries import (
    caching,
    caching_sql,
    detection,
    detection_sql,
    ingest,
    ingest_sql,
    overlaps,
    overlaps_sql,
    prompting,
    prompting_sql,
    recommending,
    recommending_sql,
    streams,
    streams_sql,
    tickets,
    tickets_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    ingest.csv_scan: ingest_sql.CSV_RECORDS,
    ingest.check_headers: ingest_sql.HEADER_CHECKS,
    ingest.coerce_types: ingest_sql.TYPED_VALUES,
    ingest.clean_text: ingest_sql.CLEANED_TEXT,
    ingest.exclude_noise: ingest_sql.ROWS_WITHOUT_NOISE,
    ingest.import_new_tickets: ingest_sql.NEW_STAGED_TICKETS,
    ingest.import_report: ingest_sql.STAGED_IMPORT_REPORT,
    ingest.import_exports: ingest_sql.FILE_IMPORT_REPORT,
    ingest.import_restart: ingest_sql.STORE_AFTER_IMPORT,
    ingest.merge_exports: ingest_sql.MERGED_EXPORTS,
    ingest.import_pattern_changes: ingest_sql.PATTERN_CHANGES,
    ingest.export_quality_report: ingest_sql.EXPORT_QUALITY,
    ingest.skipped_ticket_changes: ingest_sql.IGNORED_CORRECTIONS,
    tickets.window_scan: tickets_sql.RECENT_TICKETS,
    tickets.window_overview: tickets_sql.OVERVIEW,
    tickets.top_accounts: tickets_sql.TOP_ACCOUNTS,
    tickets.top_issue_types: tickets_sql.TOP_ISSUE_TYPES,
    tickets.primary_resource: tickets_sql.CONTACTS,
    tickets.ticket_excerpts: tickets_sql.EXCERPTS,
    tickets.weekly_top_accounts: tickets_sql.WEEKLY_TOP_ACCOUNTS,
    tickets.ticket_volume_rollup: tickets_sql.MONTHLY_ROLLUP,
    tickets.cross_account_spikes: tickets_sql.SPIKES,
    tickets.incident_episodes: tickets_sql.EPISODES,
    tickets.account_name_variants: tickets_sql.NAME_VARIANTS,
    tickets.hours_logging_audit: tickets_sql.HOURS_LOGGING,
    detection.analyze_window: detection_sql.RECENT_PATTERN_TABLE,
    detection.top_patterns: detection_sql.TOP_RECENT_PATTERNS,
    detection.significant_patterns: detection_sql.TOP_SIGNIFICANT_PATTERNS,
    detection.analyze_all_time: detection_sql.TOP_ALL_TIME_PATTERNS,
    detection.pattern_report: detection_sql.ALL_TIME_PATTERN_TABLE,
    detection.import_and_analyze: detection_sql.TOP_PATTERNS_AFTER_IMPORT,
    detection.recurring_issue: detection_sql.RECURRING_ISSUES,
    detection.repeat_contact: detection_sql.REPEAT_CONTACTS,
    detection.same_day_burst: detection_sql.SAME_DAY_BURSTS,
    detection.all_patterns: detection_sql.ALL_RECENT_PATTERNS,
    detection.cluster_stats: detection_sql.CLUSTER_STATS,
    detection.account_noise_ratio: detection_sql.NOISE_RATIOS,
    detection.account_top_patterns: detection_sql.TOP_PATTERNS_PER_ACCOUNT,
    detection.pattern_members: detection_sql.MEMBERS,
    detection.pattern_breakdown: detection_sql.BREAKDOWN,
    detection.history_counts: detection_sql.HISTORY_COUNTS,
    detection.trend_classify: detection_sql.TRENDS,
    detection.attach_history: detection_sql.PATTERNS_WITH_HISTORY,
    detection.pattern_history_backfill: detection_sql.PATTERN_HISTORY,
    detection.pattern_lifecycle: detection_sql.LIFECYCLES,
    overlaps.pattern_overlap: overlaps_sql.PATTERN_OVERLAP,
    overlaps.account_noise_profile: overlaps_sql.NOISE_PROFILES,
    overlaps.pattern_families: overlaps_sql.PATTERN_FAMILIES,
    overlaps.duplicate_ticket_groups: overlaps_sql.DUPLICATE_GROUPS,
    prompting.representative_sample: prompting_sql.REPRESENTATIVE_SAMPLES,
    prompting.batch_inference: prompting_sql.CALL_OUTCOMES,
    prompting.parse_responses: prompting_sql.PARSED_REPLIES,
    prompting.repair_responses: prompting_sql.REPAIRED_REPLIES,
    prompting.project_recommendations: prompting_sql.TYPED_ANSWERS,
    caching.store_status: caching_sql.STORE_STATUS,
    caching.cache_clear: caching_sql.CLEARED_CACHE_COUNTS,
    caching.pattern_fingerprint: caching_sql.FINGERPRINTS,
    caching.cache_lookup: caching_sql.CACHE_STATES,
    caching.cache_upsert: caching_sql.UPSERTED_CACHE,
    caching.cache_audit: caching_sql.CACHE_AUDIT,
    caching.nearest_cached_answer: caching_sql.NEAREST_ANSWERS,
    caching.net_impact_by_account: caching_sql.NET_IMPACTS,
    caching.model_agreement: caching_sql.MODEL_AGREEMENT,
    caching.recommendation_outcomes: caching_sql.RECOMMENDATION_OUTCOMES,
    recommending.recommend_window: recommending_sql.TOP_RECOMMENDATIONS,
    recommending.recommendation_tickets: recommending_sql.SOURCE_TICKETS,
    recommending.recommendation_report: recommending_sql.RECOMMENDATION_REPORT,
    recommending.run_summary: recommending_sql.RUN_SUMMARY,
    recommending.recommend_all_significant: recommending_sql.ALL_OUTCOMES,
    recommending.recommendation_failures: recommending_sql.UNANSWERED_PATTERNS,
    recommending.rank_recommendations: recommending_sql.ALL_RANKED,
    recommending.recommend_rerun: recommending_sql.RERUN_SUMMARIES,
    recommending.recommend_force_refresh: recommending_sql.REFRESHED_RECOMMENDATIONS,
    recommending.import_and_recommend: recommending_sql.REPORT_AFTER_IMPORT,
    streams.stream_import_exports: ingest_sql.NEW_FILE_TICKETS,
    streams.stream_merge_exports: ingest_sql.LATEST_STAGED_TICKETS,
    streams.stream_answer_upsert: streams_sql.LATEST_GOOD_ANSWERS,
    streams.stream_same_day_bursts: streams_sql.BURSTS,
    streams.stream_review_windows: streams_sql.REVIEW_COUNTS,
    streams.stream_pattern_scores: streams_sql.PATTERN_SCORES,
    streams.stream_stale_answers: streams_sql.STALE_ANSWERS,
    streams.stream_significance_alerts: streams_sql.SIGNIFICANCE_ALERTS,
}

# Queries with a separate code path for skewed groups.
SKEWED_GROUP_QUERIES = [
    tickets.incident_episodes,
    tickets.hours_logging_audit,
    detection.all_patterns,
    detection.pattern_members,
    detection.pattern_breakdown,
    overlaps.pattern_families,
    overlaps.duplicate_ticket_groups,
    caching.cache_upsert,
    caching.cache_audit,
    caching.model_agreement,
    recommending.recommend_window,
    streams.stream_stale_answers,
]

# Together, these queries cover every step of the import and review pipelines.
END_TO_END_JOBS = [
    ingest.import_exports,
    detection.analyze_window,
    detection.analyze_all_time,
    detection.pattern_history_backfill,
    overlaps.duplicate_ticket_groups,
    recommending.recommend_all_significant,
    recommending.import_and_recommend,
    streams.stream_pattern_scores,
]


@pytest.fixture(scope="module")
def edge_case_results(request, spark, awkward):
    """Run the selected queries concurrently, since per-job latency dominates on such a small dataset."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "on_edge_cases" in item.name
    ]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(query, spark, awkward) for query in selected_queries}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_edge_cases(awkward, edge_case_results, query):
    expected = run_sql(awkward, SQL_BY_QUERY[query])
    assert expected, "the snapshot doesn't exercise this query"
    assert_same_rows(edge_case_results[query].result(), expected)


@pytest.mark.parametrize("query", SKEWED_GROUP_QUERIES)
def test_matches_sql_on_skewed_groups(spark, awkward, hot_groups, query):
    assert_same_rows(query(spark, awkward), run_sql(awkward, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", END_TO_END_JOBS)
def test_matches_sql_on_sample_data(spark, sample, query):
    assert_same_rows(query(spark, sample), run_sql(sample, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", END_TO_END_JOBS)
def test_matches_sql_on_empty_tables(spark, empty, query):
    assert_same_rows(query(spark, empty), run_sql(empty, SQL_BY_QUERY[query]))
