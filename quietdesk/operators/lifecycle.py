"""Track patterns and recommendations across reviews."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lit,
    max_by,
    unix_date,
    when,
)

from quietdesk.operators.history import SCOPE_KEY
from quietdesk.operators.patterns import (
    MIN_PATTERN_TICKETS,
    is_pattern,
    explode_memberships,
)
from quietdesk.operators.skew import attach
from quietdesk.periods import ReviewCalendar
from quietdesk.schemas import (
    PATTERN_KEY,
    RECURRING_ISSUE,
    REPEAT_CONTACT,
    SAME_DAY_BURST,
)


def patterns_by_review(tickets: DataFrame, calendar: ReviewCalendar) -> DataFrame:
    """Detect patterns for every review up to the calendar's anchor date.

    Most groups have one ticket, so partial aggregation barely reduces the data per task. Each pattern
    type is therefore aggregated separately, scanning only the columns it needs.
    """

    def get_members(pattern_type: str) -> DataFrame:
        return explode_memberships(
            tickets, "resources", "created", types=[pattern_type]
        )

    issues, contacts = (
        _detect_patterns_per_period(
            "review_date",
            _assign_to_past_reviews(get_members(pattern_type), calendar),
            pattern_type,
        )
        for pattern_type in (RECURRING_ISSUE, REPEAT_CONTACT)
    )
    # Reviews cover whole days, so aggregate each burst once before assigning it to its reviews.
    daily_members = get_members(SAME_DAY_BURST).withColumn(
        "created", col("created").cast("date")
    )
    bursts = _detect_patterns_per_period(
        "created",
        daily_members.filter(col("created") < calendar.anchor),
        SAME_DAY_BURST,
    )
    patterns = issues.unionByName(contacts).unionByName(
        _assign_to_past_reviews(bursts, calendar).drop("created")
    )

    totals = _assign_to_past_reviews(tickets, calendar).groupBy(
        "review_date", "account"
    )
    totals = totals.agg(count("*").alias("account_ticket_count"))
    return attach(patterns, totals, ["review_date", "account"])


def pattern_lifecycle(tickets: DataFrame, calendar: ReviewCalendar) -> DataFrame:
    """Return each pattern's detection history and its ``state`` as of the calendar's anchor review.

    A pattern absent from that review is ``likely_resolved``. Otherwise it is ``new`` on first detection,
    ``ongoing`` if the previous review also detected it, or else ``returned``. Bursts are excluded
    because they last a single day.
    """
    members = explode_memberships(
        tickets, "created", types=(RECURRING_ISSUE, REPEAT_CONTACT)
    )
    groups = _assign_to_past_reviews(members, calendar).groupBy(
        "review_date", *PATTERN_KEY
    )
    detections = groups.agg(count("*").alias("ticket_count")).filter(is_pattern())

    # Gaps and islands: with one row per pattern and review, review_date - row_number * interval is constant per streak.
    row_number = F.row_number().over(
        Window.partitionBy(*PATTERN_KEY).orderBy("review_date")
    )
    streaks = (
        detections.withColumn(
            "streak", date_sub("review_date", row_number * calendar.every_days)
        )
        .groupBy(*PATTERN_KEY, "streak")
        .agg(
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
            count("*").alias("reviews"),
            F.max("ticket_count").alias("peak_count"),
        )
    )
    state = (
        when(F.max("last_review") < calendar.anchor, "likely_resolved")
        .when(F.sum("reviews") == 1, "new")
        .when(max_by("reviews", "last_review") > 1, "ongoing")
        .otherwise("returned")
    )
    return streaks.groupBy(*PATTERN_KEY).agg(
        F.min("first_review").alias("first_review"),
        F.max("last_review").alias("last_review"),
        F.sum("reviews").alias("times_detected"),
        F.max("peak_count").alias("peak_count"),
        F.max("reviews").alias("longest_streak"),
        state.alias("state"),
    )


def evaluate_recommendation_outcomes(
    cache: DataFrame, tickets: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Count an issue's tickets in the ``days`` before and after each recommendation for it.

    The after period includes the recommendation date. ``verdict`` is ``too_early`` until that period ends,
    then ``likely_resolved`` if it had too few tickets to form a pattern, and ``still_recurring`` otherwise.
    """
    recommendations = cache.filter(col("pattern_type") == RECURRING_ISSUE).select(
        "cache_key", *SCOPE_KEY, col("created_at").cast("date").alias("day")
    )
    dated_tickets = tickets.filter(col("created").isNotNull())
    events = dated_tickets.select(
        *SCOPE_KEY,
        col("created").cast("date").alias("day"),
        lit(False).alias("is_entry"),
    )
    events = events.unionByName(
        recommendations.select(*SCOPE_KEY, "day", lit(True).alias("is_entry"))
    )
    daily_counts = events.groupBy(*SCOPE_KEY, "day").agg(
        count_if(~col("is_entry")).alias("tickets"),
        bool_or("is_entry").alias("has_entry"),
    )

    # Each window partition has at most one row per day, regardless of ticket and recommendation volume.
    scope_window = Window.partitionBy(*SCOPE_KEY).orderBy(unix_date("day"))
    rolling_counts = daily_counts.withColumns(
        {
            "before_count": coalesce(
                F.sum("tickets").over(scope_window.rangeBetween(-days, -1)), lit(0)
            ),
            "after_count": F.sum("tickets").over(
                scope_window.rangeBetween(0, days - 1)
            ),
        }
    )
    verdict = (
        when(col("day") > as_of - timedelta(days=days), "too_early")
        .when(col("after_count") < MIN_PATTERN_TICKETS, "likely_resolved")
        .otherwise("still_recurring")
    )
    return attach(
        recommendations, rolling_counts.filter("has_entry"), [*SCOPE_KEY, "day"]
    ).select(
        "cache_key",
        *SCOPE_KEY,
        col("day").alias("recommended_on"),
        "before_count",
        "after_count",
        verdict.alias("verdict"),
    )


def _detect_patterns_per_period(
    period_column: str, members: DataFrame, pattern_type: str
) -> DataFrame:
    """Detect patterns for each value of ``period_column``. All ``members`` must be of ``pattern_type``."""
    groups = members.groupBy(period_column, "account", "group_key").agg(
        count("*").alias("ticket_count"),
        count_distinct("resources").alias("unique_contacts"),
    )
    patterns = groups.withColumn("pattern_type", lit(pattern_type)).filter(is_pattern())
    return patterns.select(
        period_column, *PATTERN_KEY, "ticket_count", "unique_contacts"
    )


def _assign_to_past_reviews(df: DataFrame, calendar: ReviewCalendar) -> DataFrame:
    return calendar.assign(df).filter(col("review_date") <= calendar.anchor)
