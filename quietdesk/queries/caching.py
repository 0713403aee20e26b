"""Queries that read, update and audit the answer cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit, when

from quietdesk.models.replay import get_latest_requests, resolve_logged_answers
from quietdesk.operators import cache_checks, lifecycle, overlap
from quietdesk.operators.answers import HIT, is_convertible, parse_answers
from quietdesk.operators.fingerprints import compute_fingerprints
from quietdesk.operators.members import paginate_ticket_numbers
from quietdesk.operators.patterns import significant_patterns
from quietdesk.operators.skew import left_join_lookup
from quietdesk.queries.snapshot import AS_OF, LAST_30_DAYS, CURRENT_MODEL, Snapshot
from quietdesk.runtime.scratch import materialize
from quietdesk.schemas import PATTERN_KEY

NEXT_MODEL = "stub-3"


def store_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored tickets and cached recommendations."""
    return Snapshot(spark, folder).desk().status()


def cache_clear(spark: SparkSession, folder: str) -> DataFrame:
    """Clear the cache and count the removed entries, remaining entries and stored tickets."""
    desk = Snapshot(spark, folder).desk()
    removed_count = desk.cache.clear()
    return desk.status().select(
        lit(removed_count).cast("long").alias("removed_count"),
        col("cached_recommendations").alias("cache_count_after"),
        col("ticket_count").alias("ticket_count_after"),
    )


def pattern_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ``NEXT_MODEL`` cache key for each pattern in the last 30 days."""
    tickets = Snapshot(spark, folder).recent_tickets()
    return compute_fingerprints(paginate_ticket_numbers(tickets), NEXT_MODEL).drop(
        "model"
    )


def cache_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each significant pattern in the last 30 days has a usable cached answer."""
    return _look_up_significant_patterns(Snapshot(spark, folder)).select(
        *PATTERN_KEY, "cache_key", "cache_state", "result_json"
    )


def cache_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest logged answer for each significant pattern and return the full updated cache."""
    snapshot = Snapshot(spark, folder)
    tickets = snapshot.recent_tickets()
    cache = snapshot.desk().cache
    existing_keys = cache.answers().select("cache_key", lit(True).alias("was_held"))

    pages = paginate_ticket_numbers(
        tickets, significant_patterns(tickets)
    ).materialized()
    requests = get_latest_requests(snapshot.replies_of_model()).drop("model")
    valid_answers = resolve_logged_answers(
        compute_fingerprints(pages, CURRENT_MODEL).join(requests, list(PATTERN_KEY))
    ).filter(is_convertible())
    updates = valid_answers.select(
        *PATTERN_KEY, "cache_key", "model", col("json_text").alias("result_json")
    )
    updates = materialize(updates, "fresh-answers")
    cache.upsert(updates, pages.union())

    upserted = left_join_lookup(updates, existing_keys, "cache_key")
    changes = upserted.select(
        "cache_key",
        when(col("was_held"), "replaced").otherwise("inserted").alias("change"),
    )
    entries = parse_answers(cache.entries(), col("result_json"))
    return entries.join(changes, "cache_key", "left").select(
        "cache_key",
        "pattern_type",
        "account",
        "issue_type",
        array_join("ticket_numbers", ",").alias("ticket_numbers"),
        "model",
        coalesce("change", lit("kept")).alias("change"),
        "priority",
        "result_json",
    )


def cache_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which cached answers still match a current pattern and which are stale, empty or invalid."""
    snapshot = Snapshot(spark, folder)
    return cache_checks.audit_cache(snapshot.cache(), snapshot.tickets(), LAST_30_DAYS)


def nearest_cached_answer(spark: SparkSession, folder: str) -> DataFrame:
    """For each cache miss, find the cached answer with the most similar set of tickets."""
    snapshot = Snapshot(spark, folder)
    misses = materialize(
        _look_up_significant_patterns(snapshot).filter(col("cache_state") != HIT),
        "misses",
    )
    return cache_checks.find_nearest_answers(
        snapshot.recent_tickets(), misses, snapshot.cache()
    )


def net_impact_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many tickets each account's cached recommendations would prevent, gross and net of overlaps."""
    snapshot = Snapshot(spark, folder)
    hits = materialize(
        _look_up_significant_patterns(snapshot).filter(col("cache_state") == HIT),
        "hits",
    )
    return overlap.net_impact(snapshot.recent_tickets(), hits)


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between different models' cached answers for the same tickets."""
    return cache_checks.model_agreement(Snapshot(spark, folder).cache())


def recommendation_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether each recurring issue stopped after its recommendation was stored."""
    snapshot = Snapshot(spark, folder)
    return lifecycle.evaluate_recommendation_outcomes(
        snapshot.cache(), snapshot.tickets(), AS_OF
    )


def _look_up_significant_patterns(snapshot: Snapshot) -> DataFrame:
    tickets = snapshot.recent_tickets()
    return cache_checks.look_up_patterns(
        tickets, significant_patterns(tickets), CURRENT_MODEL, snapshot.cache()
    )
