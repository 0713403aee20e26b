"""Clean exported records into typed tickets, and deduplicate ticket versions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc_nulls_first, lit

from quietdesk.functions.numbers import parse_number
from quietdesk.functions.text import fill_missing, strip
from quietdesk.functions.times import parse_timestamp_ntz
from quietdesk.operators.skew import first_per_group, prefilter_by_key_ranges
from quietdesk.runtime.scratch import materialize
from quietdesk.runtime.session import is_broadcastable, exceeds_broadcast_row_limit

# Defaults for missing text fields. These fields are stripped after the defaults are applied.
TEXT_DEFAULTS = {
    "title": "",
    "description": "",
    "account": "Unknown",
    "resources": "",
    "sub_issue_type": "",
    "issue_type": "",
}
VERBATIM_FIELDS = ("ticket_number", "status")
HOUR_FIELDS = ("total_hours", "billed_hours")


@dataclass(frozen=True)
class NoiseRule:
    """Ticket categories that are irrelevant to preventable work: by default, mail and phishing reports.

    A ticket is noise if it matches either list. Matching is case-sensitive.
    """

    issue_types: tuple[str, ...] = ("Email",)
    sub_issue_types: tuple[str, ...] = ("PHISH",)

    def matches(self) -> Column:
        """Return whether a cleaned ticket is noise."""
        matches_issue_type = col("issue_type").isin(list(self.issue_types))
        return matches_issue_type | col("sub_issue_type").isin(
            list(self.sub_issue_types)
        )


MAIL_AND_PHISHING = NoiseRule()
KEEP_EVERYTHING = NoiseRule(issue_types=(), sub_issue_types=())


def coerce_types(records: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse ``created`` using the default formats plus ``time_formats``, and the hour fields as numbers.

    Unparseable timestamps become null and unparseable hours become 0.
    """
    hours = {
        field: coalesce(parse_number(col(field)), lit(0.0)) for field in HOUR_FIELDS
    }
    return records.withColumns(
        {"created": parse_timestamp_ntz(col("created"), time_formats), **hours}
    )


def clean_text(records: DataFrame) -> DataFrame:
    """Fill missing text with its default and then strip it, so a blank account stays empty.

    The ticket number and the status become null if missing and are otherwise left as exported.
    """
    filled = {
        field: strip(fill_missing(col(field), default))
        for field, default in TEXT_DEFAULTS.items()
    }
    verbatim = {field: fill_missing(col(field), None) for field in VERBATIM_FIELDS}
    return records.withColumns({**filled, **verbatim})


def clean(records: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Convert exported records to cleaned, typed tickets. No rows are dropped and other columns pass through."""
    return coerce_types(clean_text(records), time_formats)


def exclude_noise(
    tickets: DataFrame, noise_rule: NoiseRule = MAIL_AND_PHISHING
) -> DataFrame:
    """Drop the cleaned tickets that match ``noise_rule``. Pass ``KEEP_EVERYTHING`` to disable the filter."""
    return tickets.filter(~noise_rule.matches())


def filter_storable(
    tickets: DataFrame, noise_rule: NoiseRule = MAIL_AND_PHISHING
) -> DataFrame:
    """Return the cleaned tickets that have a ticket number and are not noise.

    Applied before deduplication, so that a rejected row never supersedes a valid one.
    """
    return exclude_noise(tickets, noise_rule).filter(col("ticket_number").isNotNull())


def keep_first_versions(tickets: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by ticket number, keeping the entire first row in ``sort_cols`` order."""
    return first_per_group(
        tickets, ["ticket_number"], [asc_nulls_last(column) for column in sort_cols]
    )


def keep_last_versions(tickets: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by ticket number, keeping the entire last row in ``sort_cols`` order, even if it is less complete."""
    return first_per_group(
        tickets, ["ticket_number"], [desc_nulls_first(column) for column in sort_cols]
    )


def find_new_tickets(
    incoming: DataFrame,
    existing: DataFrame,
    sort_cols: Sequence[str],
    *,
    expect_many: bool = False,
) -> DataFrame:
    """Return the first version of each ``incoming`` ticket whose number is not in ``existing``.

    A large existing table is prefiltered by the incoming keys, so a small import never shuffles it
    and reads only the files that may contain those keys. Computing the incoming keys takes an extra pass,
    which is wasted on a large import; with ``expect_many``, a bounded row count decides whether to run it.
    """
    existing_keys = existing.select("ticket_number")
    if not is_broadcastable(existing_keys) and not (
        expect_many and exceeds_broadcast_row_limit(incoming)
    ):
        incoming_keys = materialize(
            incoming.select("ticket_number").distinct(), "offered"
        )
        existing_keys = prefilter_by_key_ranges(
            existing_keys, incoming_keys, "ticket_number"
        )
    return keep_first_versions(incoming, sort_cols).join(
        existing_keys, "ticket_number", "left_anti"
    )
