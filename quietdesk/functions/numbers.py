"""Column expressions for parsing, rounding and formatting numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    rint,
    signum,
    when,
)

_DECIMAL_NUMBER = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_VELTKAMP_SPLITTER = 2.0**27 + 1


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent, returning null for anything else."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(value) < math.inf), value)


def round_exactly(value: Column, digits: int) -> Column:
    """Round a double's exact binary value, with ties to even: 1/80 gives 0.013 and 1/16 gives 0.062.

    ``round`` and ``bround`` use the shortest decimal representation, which can introduce false ties.
    Scaling can too, so Dekker's exact product recovers the multiplication error to break those ties.
    """
    scale = 10.0**digits
    scaled = value * scale
    split_product = value * _VELTKAMP_SPLITTER
    high_bits = split_product - (split_product - value)
    product_error = (high_bits * scale - scaled) + (value - high_bits) * scale
    tie_breaker = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(product_error) / 4
    ).otherwise(0.0)
    return rint(scaled + tie_breaker) / scale


def format_fixed(value: Column, digits: int) -> Column:
    """Format ``value`` with exactly ``digits`` decimal places, without thousands separators or an exponent."""
    return value.cast(f"decimal(38, {digits})").cast("string")


def format_rate(rate: Column) -> Column:
    """Format a weekly rate with one decimal place, or two if needed: ``21.0``, ``4.67``."""
    return regexp_replace(format_fixed(rate, 2), "0$", "")


def format_percent(ratio: Column) -> Column:
    """Format a ratio with three decimal places as a percentage: ``60.0%``."""
    return concat(format_fixed(ratio * 100, 1), lit("%"))


def widen_integer(value: Column) -> Column:
    """Cast an integer to a decimal wide enough for sums and differences that would overflow 64 bits."""
    return value.cast("decimal(20, 0)")


def safe_sum(value: Column) -> Column:
    """Sum unvalidated integers, returning 0 for no rows and null on 64-bit overflow instead of failing the job."""
    return coalesce(F.sum(widen_integer(value)), lit(0)).try_cast("long")
