"""Queries that run the recommendation job end to end, replaying model responses from the reply log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, isnotnull, lit

from quietdesk.models.replay import REPLAY_POLICY
from quietdesk.operators.patterns import DEFAULT_TOP_N
from quietdesk.operators.skew import left_join_lookup
from quietdesk.plans.recommendation import RecommendationResult, recommend
from quietdesk.plans.review import Desk
from quietdesk.queries.snapshot import ALL_TIME, LAST_30_DAYS, Snapshot
from quietdesk.schemas import ANSWER_FIELDS, IMPACT_COLUMN, PATTERN_KEY


def recommend_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranked recommendations for the standard 30-day review, each with all its ticket numbers."""
    ranked_df = _run_recommendations(
        Snapshot(spark, folder), DEFAULT_TOP_N
    ).ranked_with_tickets()
    ticket_numbers = array_join("ticket_numbers", ",").alias("source_ticket_numbers")
    return ranked_df.select(
        "rank", *PATTERN_KEY, *ANSWER_FIELDS, ticket_numbers, "from_cache"
    )


def recommendation_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per source ticket of each recommendation in the standard 30-day review."""
    return _run_recommendations(Snapshot(spark, folder), DEFAULT_TOP_N).source_tickets()


def recommendation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommendations for the standard 30-day review, formatted for display."""
    return _run_recommendations(Snapshot(spark, folder), DEFAULT_TOP_N).report()


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the standard review: skipped patterns, cache hits, model answers, failures and total impact."""
    return _run_recommendations(Snapshot(spark, folder), DEFAULT_TOP_N).summary()


def recommend_all_significant(spark: SparkSession, folder: str) -> DataFrame:
    """Return a recommendation or a failure for every significant pattern in the last 30 days."""
    candidates_df = _run_recommendations(
        Snapshot(spark, folder), max_patterns=None
    ).candidates()
    return candidates_df.select(*PATTERN_KEY, "ticket_count", "source", *ANSWER_FIELDS)


def recommendation_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure log entries for significant patterns in the last 30 days that received no answer."""
    snapshot = Snapshot(spark, folder)
    desk = snapshot.desk()
    return desk.log_failures(_run_recommendations(snapshot, None, desk)).drop(
        "error", "found_at"
    )


def rank_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank cached and new recommendations for all significant patterns together by urgency."""
    ranked_df = _run_recommendations(
        Snapshot(spark, folder), max_patterns=None
    ).ranked()
    return ranked_df.select(
        "rank", *PATTERN_KEY, "priority", IMPACT_COLUMN, "from_cache"
    )


def recommend_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize two runs over all significant patterns. The second run reuses the answers cached by the first."""
    snapshot = Snapshot(spark, folder)
    path = snapshot.desk().path
    first_run_df, second_run_df = (
        _run_recommendations(snapshot, None, Desk(spark, path))
        .summary()
        .select(lit(run_no).cast("long").alias("run_no"), "*")
        for run_no in (1, 2)
    )
    return first_run_df.union(second_run_df)


def recommend_force_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Regenerate recommendations for the top all-time patterns and flag those that replaced a cache entry."""
    snapshot = Snapshot(spark, folder)
    desk = snapshot.desk()
    existing_keys_df = desk.cache.answers().select(
        "cache_key", lit(True).alias("was_held")
    )
    review = desk.review(
        ALL_TIME, model=snapshot.model(), force_refresh=True, policy=REPLAY_POLICY
    )
    return left_join_lookup(
        review.recommendations.ranked(), existing_keys_df, "cache_key"
    ).select(
        "rank",
        *PATTERN_KEY,
        *ANSWER_FIELDS,
        "cache_key",
        isnotnull("was_held").alias("replaced"),
    )


def import_and_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full review: import the export files, then report on the last 30 days of the updated store."""
    snapshot = Snapshot(spark, folder)
    review = snapshot.desk().review(
        LAST_30_DAYS,
        exports=snapshot.csv_files(),
        model=snapshot.model(),
        policy=REPLAY_POLICY,
    )
    return review.recommendations.report()


def _run_recommendations(
    snapshot: Snapshot, max_patterns: int | None, desk: Desk | None = None
) -> RecommendationResult:
    desk = desk or snapshot.desk()
    return recommend(
        desk.store.read(),
        LAST_30_DAYS,
        snapshot.model(),
        desk.cache,
        max_patterns=max_patterns,
        policy=REPLAY_POLICY,
    )
