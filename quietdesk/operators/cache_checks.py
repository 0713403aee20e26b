"""Analyze the answer cache: reusable and stale entries, nearest matches, and agreement between models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from quietdesk.functions.numbers import widen_integer
from quietdesk.operators.answers import (
    look_up_cache,
    parse_answers,
    get_reusable_answers,
)
from quietdesk.operators.fingerprints import compute_fingerprints
from quietdesk.operators.history import SCOPE_KEY
from quietdesk.operators.members import paginate_ticket_numbers
from quietdesk.operators.patterns import explode_memberships, pattern_issue_type
from quietdesk.operators.skew import (
    SkewAwareGroups,
    attach,
    first_per_group,
    prefilter_by_keys,
)
from quietdesk.periods import ReviewWindow
from quietdesk.runtime.scratch import checkpoint, materialize
from quietdesk.schemas import IMPACT_COLUMN, PATTERN_KEY


def look_up_patterns(
    tickets: DataFrame, patterns: DataFrame, model: str, cache: DataFrame | None
) -> DataFrame:
    """Fingerprint ``patterns`` for ``model`` and look them up with ``look_up_cache``."""
    cache_keys = compute_fingerprints(paginate_ticket_numbers(tickets, patterns), model)
    return look_up_cache(patterns.join(cache_keys, list(PATTERN_KEY)), cache)


def audit_cache(
    cache: DataFrame, tickets: DataFrame, window: ReviewWindow
) -> DataFrame:
    """Return each entry's ``answer_state`` and ``reach``, which indicates the review that would still look up its key.

    ``reach`` is ``window`` for a review of the window, else ``all_time`` for an all-time review, else ``stale``.
    A pattern is hashed only for models that have an entry with the same type, account and issue.
    """
    scope_keys = ["pattern_type", *SCOPE_KEY]
    models = materialize(cache.select(*scope_keys, "model").distinct(), "cached-models")

    def join_models(pages: DataFrame) -> DataFrame:
        return attach(
            pages.withColumn("issue_type", pattern_issue_type()), models, scope_keys
        )

    def compute_cache_keys(reviewed_tickets: DataFrame, in_window: bool) -> DataFrame:
        pages = paginate_ticket_numbers(
            prefilter_by_keys(reviewed_tickets, models, ["account"])
        ).apply(join_models, join_models)
        return compute_fingerprints(pages, col("model")).select(
            "cache_key", "model", lit(in_window).alias("in_window")
        )

    current_keys = compute_cache_keys(window.select(tickets), True).union(
        compute_cache_keys(tickets, False)
    )
    reachable_keys = current_keys.groupBy("cache_key", "model")
    reachable_keys = reachable_keys.agg(
        when(bool_or("in_window"), "window").otherwise("all_time").alias("reach")
    )
    states = parse_answers(cache, col("result_json")).select(
        "cache_key", "model", "answer_state"
    )
    audited = states.join(reachable_keys, ["cache_key", "model"], "left").fillna(
        {"reach": "stale"}
    )
    return audited.select("cache_key", "model", "reach", "answer_state")


def find_nearest_answers(
    tickets: DataFrame, patterns: DataFrame, cache: DataFrame
) -> DataFrame:
    """Return each pattern's nearest reusable entry of the same type and account, by Jaccard similarity of tickets.

    Entries and patterns are joined on their tickets. A ticket belongs to one pattern per type, so the cost
    scales with the length of the entries' ticket lists rather than the cross product of entries and patterns.
    """
    join_keys = ("pattern_type", "account", "ticket_number")
    cached_tickets = (
        get_reusable_answers(cache)
        .withColumn("ticket_numbers", _distinct_ticket_numbers())
        .withColumn("listed_count", array_size("ticket_numbers"))
        .withColumn("ticket_number", explode("ticket_numbers"))
        .select(*join_keys, "cache_key", "created_at", "listed_count")
    )
    pattern_sizes = patterns.select(*PATTERN_KEY, "ticket_count")
    members = attach(
        explode_memberships(tickets, "ticket_number"), pattern_sizes, PATTERN_KEY
    )
    pairs = attach(cached_tickets, members, join_keys).groupBy(
        *pattern_sizes.columns, "cache_key", "created_at", "listed_count"
    )
    shared_count = count("*")
    scored = pairs.agg(
        shared_count.alias("shared_count"),
        (
            shared_count / (col("ticket_count") + col("listed_count") - shared_count)
        ).alias("jaccard"),
    )
    nearest = first_per_group(
        scored, PATTERN_KEY, [desc("jaccard"), desc("created_at"), "cache_key"]
    )
    return nearest.select(*PATTERN_KEY, "cache_key", "shared_count", "jaccard")


def find_stale_entries(entries: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the ``entries`` made stale by newer ``tickets``, with those tickets' count and earliest import time.

    A direct join would pair every entry of a high-volume issue with each of its tickets. Instead, both are unioned
    into one timeline, newest first, with a running ticket count in ``place``. An entry predates the tickets whose
    ``place`` is at most its own, and only the tickets it lists need to be checked individually. Each ticket's
    ``listed_in`` column holds the keys of the entries that list it, so the entries' ticket lists are never read.
    """
    entries = prefilter_by_keys(entries, tickets, SCOPE_KEY)
    events = tickets.select(
        *SCOPE_KEY, "ticket_number", col("imported_at").alias("at")
    ).unionByName(
        entries.select(*SCOPE_KEY, "cache_key", col("created_at").alias("at")),
        allowMissingColumns=True,
    )
    is_ticket = col("cache_key").isNull()
    newest_first = [desc("at"), asc_nulls_last("cache_key"), "ticket_number"]
    timeline = SkewAwareGroups.of(events, SCOPE_KEY).running_totals(
        newest_first, place=is_ticket.cast("long")
    )
    timeline = materialize(timeline, "timeline")
    ranked_tickets = timeline.filter(is_ticket)
    stale_candidates = timeline.filter(~is_ticket & (col("place") > 0))
    stale_candidates = stale_candidates.select(
        "cache_key", *SCOPE_KEY, col("place").alias("later")
    )

    cached_tickets = tickets.select(
        explode("listed_in").alias("cache_key"), *SCOPE_KEY, "ticket_number"
    )
    cached_tickets = attach(
        cached_tickets, ranked_tickets.drop("cache_key"), [*SCOPE_KEY, "ticket_number"]
    )
    # The collected list is bounded by the entry's ticket numbers, which already fit in a single row.
    cached_ranks = cached_tickets.groupBy("cache_key").agg(
        sort_array(collect_list("place"), False).alias("places")
    )

    newer_count = col("later")
    covered_ranks = F.filter(
        coalesce("places", array()), lambda rank: rank <= newer_count
    )
    oldest_covered_ranks = F.filter(
        covered_ranks, lambda rank, index: rank == newer_count - index
    )
    stale_entries = stale_candidates.join(cached_ranks, "cache_key", "left").select(
        "cache_key",
        *SCOPE_KEY,
        (newer_count - array_size(covered_ranks)).alias("new_ticket_count"),
        (newer_count - array_size(oldest_covered_ranks)).alias("place"),
    )
    import_times = ranked_tickets.select(
        *SCOPE_KEY, "place", col("at").alias("stale_since")
    )
    return attach(stale_entries, import_times, [*SCOPE_KEY, "place"]).drop("place")


def model_agreement(cache: DataFrame) -> DataFrame:
    """Count how often each model pair agrees on priority and type for the same tickets, with the mean impact gap.

    Entry pairs are counted without being enumerated, so duplicates of a pattern cost no more than other entries.
    """
    subject = struct(
        "pattern_type", "account", "issue_type", sort_array(_distinct_ticket_numbers())
    )
    answers = checkpoint(
        get_reusable_answers(cache).select(
            sha2(to_json(subject), 256).alias("subject"),
            "pattern_type",
            "model",
            "priority",
            "recommendation_type",
            col(IMPACT_COLUMN).alias("impact"),
        )
    )
    comparison_keys = ["model_a", "model_b", "pattern_type"]
    # Two entries agree on a facet if their values match. The first facet is constant, so it counts all pairs.
    facets = {
        "pair_count": lit(""),
        "same_priority_count": col("priority"),
        "same_type_count": col("recommendation_type"),
    }
    facet_values = answers.withColumns(facets).unpivot(
        ["subject", "pattern_type", "model"], list(facets), "facet", "value"
    )
    join_keys = ["subject", "pattern_type", "facet", "value"]
    value_counts = facet_values.groupBy(*join_keys, "model").count()
    agreements = checkpoint(
        value_counts.toDF(*join_keys, "model_a", "count_a")
        .join(value_counts.toDF(*join_keys, "model_b", "count_b"), join_keys)
        .filter(col("model_a") < col("model_b"))
    )
    pair_counts = agreements.groupBy(*comparison_keys).pivot("facet", list(facets))
    pair_counts = pair_counts.agg(F.sum(col("count_a") * col("count_b"))).fillna(0)
    gaps = _impact_difference_terms(
        answers, agreements.filter(col("facet") == "pair_count")
    )
    gaps = gaps.groupBy(*comparison_keys).agg(F.sum("gap").cast("double").alias("gap"))
    mean_gap = col("gap") / col("pair_count")
    return pair_counts.join(gaps, comparison_keys).select(
        *pair_counts.columns, mean_gap.alias("mean_impact_gap")
    )


def _impact_difference_terms(answers: DataFrame, model_pairs: DataFrame) -> DataFrame:
    """Compute each answer's contribution to the sum of absolute differences between two models' impacts on a subject.

    An impact is added once for each lower impact from the other model, and subtracted once for each higher one.
    """
    exploded_pairs = model_pairs.withColumn(
        "model", explode(array("model_a", "model_b"))
    )
    impact_counts = answers.groupBy("subject", "model", "impact").agg(
        count("*").alias("entries")
    )
    is_model_a = col("model") == col("model_a")
    entry_count = col("entries")
    group_keys = ["subject", "model_a", "model_b"]
    sort_cols = ["impact", "model"]
    running_counts = SkewAwareGroups.of(
        attach(impact_counts, exploded_pairs, ["subject", "model"]), group_keys
    ).running_totals(
        sort_cols,
        a_so_far=when(is_model_a, entry_count).otherwise(0),
        b_so_far=when(is_model_a, 0).otherwise(entry_count),
    )
    lower_count = when(is_model_a, col("b_so_far")).otherwise(col("a_so_far"))
    higher_count = (
        when(is_model_a, col("count_b")).otherwise(col("count_a")) - lower_count
    )
    return running_counts.withColumn(
        "gap",
        widen_integer(col("impact")) * (entry_count * (lower_count - higher_count)),
    )


def _distinct_ticket_numbers() -> Column:
    return array_distinct(array_compact("ticket_numbers"))
