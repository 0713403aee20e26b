"""Time windows and schedules for reviews."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, explode, lit, pmod, sequence

from quietdesk.functions.times import midnight, month_number
from quietdesk.schemas import CREATED_MONTH


@dataclass(frozen=True)
class ReviewWindow:
    """The time range of a review: from midnight on ``since`` onward, or all time if ``since`` is None.

    There is no upper bound. ``as_of`` is the review date; it determines the window's length, and
    therefore the prior period that trends are compared against.
    """

    since: date | None
    as_of: date

    def __post_init__(self) -> None:
        if self.since is not None and self.since > self.as_of:
            raise ValueError(
                f"since ({self.since}) lies after the day of the review ({self.as_of})"
            )

    @classmethod
    def of(
        cls,
        *,
        days: int | None = None,
        since: date | str | None = None,
        as_of: date | str | None = None,
    ) -> ReviewWindow:
        """Create a window over the last ``days`` days or starting at ``since``. Neither, or 0 days, means all time."""
        review_date = date.today() if as_of is None else _parse_day(as_of)
        if days is not None and since is not None:
            raise ValueError("give either a number of days or a since date, not both")
        if since is not None:
            return cls(_parse_day(since), review_date)
        if days is not None and days < 0:
            raise ValueError(f"a window cannot be {days} days long")
        return cls(review_date - timedelta(days=days) if days else None, review_date)

    @property
    def is_all_time(self) -> bool:
        return self.since is None

    @property
    def length_days(self) -> int:
        """Number of days from ``since`` to the review date, with a minimum of one."""
        if self.since is None:
            raise ValueError("an all-time window has no length and no prior period")
        return max((self.as_of - self.since).days, 1)

    @property
    def prior_since(self) -> date:
        """Start date of the equal-length period immediately before this window."""
        length = timedelta(days=self.length_days)
        return self.since - length

    def select(self, tickets: DataFrame) -> DataFrame:
        """Filter ``tickets`` to this window. Only the all-time window includes undated tickets."""
        if self.since is None:
            return tickets
        if CREATED_MONTH in tickets.columns:
            # Redundant with the filter below, but enables partition pruning by month in the ticket store.
            month = col(CREATED_MONTH)
            tickets = tickets.filter(
                month.isNull() | (month >= month_number(midnight(self.since)))
            )
        return tickets.filter(col("created") >= midnight(self.since))


@dataclass(frozen=True)
class ReviewCalendar:
    """A schedule with reviews on ``anchor`` and every ``every_days`` days before and after it.

    Each review covers the ``length_days`` days up to, but excluding, its own date, so reviews can overlap.
    """

    anchor: date
    every_days: int = 14
    length_days: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.every_days <= self.length_days:
            raise ValueError(
                "reviews must be at least a day apart and leave no day uncovered"
            )

    def assign(self, tickets: DataFrame) -> DataFrame:
        """Explode each dated ticket into one row per review that covers it, adding ``review_date``."""
        created_date = col("created").cast("date")
        days_to_next = self.every_days - pmod(
            datediff(created_date, lit(self.anchor)), lit(self.every_days)
        )
        day_offsets = sequence(
            days_to_next, lit(self.length_days), lit(self.every_days)
        )
        return (
            tickets.filter(col("created").isNotNull())
            .withColumn("review_date", explode(day_offsets))
            .withColumn("review_date", date_add(created_date, col("review_date")))
        )


def _parse_day(day: date | str) -> date:
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    try:
        return date.fromisoformat(day)
    except ValueError:
        raise ValueError(f"{day!r} is not a date of the form YYYY-MM-DD") from None
