"""Sample and format the tickets included as evidence in model prompts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    desc,
    least,
    length,
    lit,
    replace,
    substring,
)

from quietdesk.functions.text import strip
from quietdesk.operators.costly import repartition_small_scan
from quietdesk.operators.members import member_order, get_pattern_members
from quietdesk.operators.patterns import MIN_SIGNIFICANT_TICKETS, explode_memberships
from quietdesk.operators.skew import (
    prefilter_by_key_ranges,
    top_per_group,
    group_window,
)
from quietdesk.runtime.scratch import materialize
from quietdesk.runtime.session import is_broadcastable
from quietdesk.schemas import PATTERN_KEY

# Maximum tickets per sample, and description length limits for evidence lines and short descriptions.
SAMPLE_SIZE = 15
EVIDENCE_CHARACTERS = 250
SHORT_DESCRIPTION_CHARACTERS = 300

_SAMPLING_COLUMNS = ("ticket_number", "created", "sub_issue_type", "description_length")


def format_evidence_line() -> Column:
    """Format a ticket as one indented line: ``[number] title | issue / sub-issue | excerpt``."""
    excerpt = replace(
        substring("description", 1, EVIDENCE_CHARACTERS), lit("\n"), lit(" ")
    )
    heading = concat(lit("  ["), "ticket_number", lit("] "), "title")
    return concat_ws(
        " | ", heading, concat_ws(" / ", "issue_type", "sub_issue_type"), excerpt
    )


def short_description() -> Column:
    return strip(substring("description", 1, SHORT_DESCRIPTION_CHARACTERS))


def project_evidence_columns(tickets: DataFrame) -> DataFrame:
    """Select the columns needed for patterns and their evidence.

    ``description`` is truncated to an excerpt; ``description_length`` holds its original length.
    """
    excerpt = substring("description", 1, EVIDENCE_CHARACTERS).alias("description")
    return _with_description_length(tickets).select(
        "account", "issue_type", "resources", *_SAMPLING_COLUMNS, "title", excerpt
    )


def representative_sample(tickets: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample up to ``size`` tickets per significant pattern, with their ``position`` and ``tier``.

    Tier 1 is the longest description of each sub-issue, to show the range of the problem. Tier 2
    fills the sample with the longest remaining descriptions, for detail.
    """
    projected = _with_description_length(tickets).select(
        "account", "issue_type", "resources", *_SAMPLING_COLUMNS
    )
    members = explode_memberships(repartition_small_scan(projected), *_SAMPLING_COLUMNS)
    sample = _sample_members(members, max(size, MIN_SIGNIFICANT_TICKETS))
    # Derive significance from the sample size to avoid counting all members.
    sample_count = count("*").over(group_window(PATTERN_KEY))
    return (
        sample.withColumn("sampled", sample_count)
        .filter((col("sampled") >= MIN_SIGNIFICANT_TICKETS) & (col("position") <= size))
        .drop("sampled")
    )


def get_members_with_lengths(tickets: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the members of ``patterns`` with their categories and description lengths, but no text columns."""
    return materialize(
        get_pattern_members(
            _with_description_length(tickets),
            patterns,
            *_SAMPLING_COLUMNS,
            "issue_type",
        ),
        "members",
    )


def sample_evidence_lines(
    tickets: DataFrame, members: DataFrame, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample ``members`` and return each sampled ticket's ``position`` and evidence ``line``.

    ``members`` comes from ``get_members_with_lengths``. Ticket text is joined only after sampling.
    """
    sample = _sample_members(members, size).select(
        *PATTERN_KEY, "position", "ticket_number"
    )
    texts = tickets.select(
        "ticket_number", "title", "issue_type", "sub_issue_type", "description"
    )
    if not is_broadcastable(texts):
        sample = materialize(sample, "sample")
        texts = prefilter_by_key_ranges(texts, sample, "ticket_number")
    lines = texts.select("ticket_number", format_evidence_line().alias("line"))
    return sample.join(lines, "ticket_number").drop("ticket_number")


def _with_description_length(tickets: DataFrame) -> DataFrame:
    """Add ``description_length`` unless ``project_evidence_columns`` has already added it."""
    if "description_length" in tickets.columns:
        return tickets
    return tickets.withColumn("description_length", length("description").cast("long"))


def _sample_members(members: DataFrame, size: int) -> DataFrame:
    longest_first = [desc("description_length"), *member_order()]
    candidates = top_per_group(
        members, [*PATTERN_KEY, "sub_issue_type"], longest_first, size, "tier"
    )
    tiered = candidates.withColumn("tier", least("tier", lit(2)))
    return top_per_group(
        tiered, PATTERN_KEY, ["tier", *longest_first], size, "position"
    )
