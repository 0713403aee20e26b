"""Column expressions for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    month,
    regexp_replace,
    substring,
    trim,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

_YEAR = r"(?!0000)\d{4}"
_MINUTES = r":[0-5]\d(:[0-5]\d)?"
_ISO = rf"\A{_YEAR}-\d\d-\d\d([ T]\d\d{_MINUTES})?\z"
_MONTH_FIRST = (
    rf"\A\d\d?/\d\d?/{_YEAR}( \d\d?{_MINUTES}| (0?[1-9]|1[0-2]){_MINUTES} [AP]M)?\z"
)


def parse_timestamp_ntz(text: Column, further_formats: Sequence[str] = ()) -> Column:
    """Parse ``2026-04-24[ 09:15[:30]]`` or ``4/24/2026[ 9:15[:30][ AM]]``, returning null if unparseable.

    The format is detected per value, so an export may mix formats. If neither built-in format parses,
    ``further_formats`` are tried in order. These are Spark datetime patterns, such as ``d/M/yyyy H:mm``.
    """
    text = trim(text)
    year_first = regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)( [\d:]+)?.*", "$3-$1-$2$4")
    am_pm_offset = (
        when(
            text.endswith("AM") & text.contains(" 12:"),
            interval_literal(timedelta(hours=-12)),
        )
        .when(
            text.endswith("PM") & ~text.contains(" 12:"),
            interval_literal(timedelta(hours=12)),
        )
        .otherwise(interval_literal(timedelta()))
    )
    parsed = when(text.rlike(_ISO), text.try_cast("timestamp_ntz")).when(
        text.rlike(_MONTH_FIRST), year_first.try_cast("timestamp_ntz") + am_pm_offset
    )
    return coalesce(parsed, *(_parse_as(text, pattern) for pattern in further_formats))


def _parse_as(text: Column, pattern: str) -> Column:
    """Parse ``text`` with ``pattern``, forcing UTC because Spark's only non-throwing parser applies a time zone."""
    micros = unix_micros(try_to_timestamp(concat(text, lit("|Z")), lit(f"{pattern}|X")))
    timestamp = (
        midnight(date(1970, 1, 1))
        + interval_literal(timedelta(microseconds=1)) * micros
    )
    return when(timestamp >= midnight(date.min), timestamp)


def interval_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def midnight(day: date) -> Column:
    return lit(day.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so retried tasks write the same timestamp."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``: 26 hours count as one day.

    ``timestampdiff`` would shift timestamps that fall in a daylight saving gap of the session time zone.
    """
    return call_function("div", end - start, interval_literal(unit))


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the time bucket of width ``duration`` that contains ``timestamp``."""
    return elapsed(midnight(date.min), timestamp, duration)


def month_number(timestamp: Column) -> Column:
    """Return the month as a YYYYMM integer."""
    return year(timestamp) * 100 + month(timestamp)


def year_month(timestamp: Column) -> Column:
    """Return the month as a YYYY-MM string."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def week_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the Monday of its week."""
    return trunc(timestamp.cast("date"), "week")
