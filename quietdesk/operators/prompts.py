"""Build the model prompt for each pattern.

Metrics are precomputed in Spark, so the model only has to interpret the evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    format_string,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    when,
)

from quietdesk.functions.numbers import format_percent, format_rate
from quietdesk.operators.evidence import (
    SAMPLE_SIZE,
    get_members_with_lengths,
    sample_evidence_lines,
)
from quietdesk.operators.history import attach_history
from quietdesk.operators.members import count_by_label
from quietdesk.operators.skew import prefilter_by_keys
from quietdesk.periods import ReviewWindow
from quietdesk.schemas import PATTERN_KEY, REPEAT_CONTACT, SAME_DAY_BURST


@dataclass(frozen=True)
class PromptTemplate:
    """Static prompt text and the number of sample tickets to include per pattern."""

    system: str = (
        "You advise a help desk on how to receive fewer tickets. You are shown one group of related "
        "tickets at a time. Work out why they keep coming and name one concrete step that would stop "
        "them. Be brief, cite ticket numbers, and measure benefit in tickets only, since logged hours "
        "are unreliable."
    )
    opening: str = (
        "These help-desk tickets form a pattern. Recommend how to prevent more of them."
    )
    closing: str = (
        "Reply with one JSON object and nothing else. It must have these keys:\n"
        '- "pattern_summary": what keeps happening, in a sentence or two\n'
        '- "root_cause": why it happens\n'
        '- "recommendation_type": "automation", "training", "process_change" or "sales_opportunity"\n'
        '- "recommended_action": the step to take\n'
        '- "estimated_monthly_tickets_prevented": an integer\n'
        '- "priority": "high", "medium" or "low"'
    )
    sample_size: int = SAMPLE_SIZE


DEFAULT_TEMPLATE = PromptTemplate()


def build_prompts(
    patterns: DataFrame,
    tickets: DataFrame,
    window: ReviewWindow,
    template: PromptTemplate = DEFAULT_TEMPLATE,
    window_tickets: DataFrame | None = None,
) -> DataFrame:
    """Add ``prompt`` and its source columns to the scored ``patterns`` for ``window``.

    ``tickets`` is the full ticket table. An all-time window has no prior period, so its prompts omit
    history. Materialize ``patterns`` first, as it is read several times. Pass ``window_tickets``, the
    tickets already filtered to the window, to avoid selecting them from the full table again.
    """
    window_tickets = (
        window.select(tickets) if window_tickets is None else window_tickets
    )
    enriched, metric_lines = patterns, _score_lines()
    if not window.is_all_time:
        enriched = attach_history(
            enriched, prefilter_by_keys(tickets, patterns, ["account"]), window
        )
        metric_lines += _history_lines()
    enriched = enriched.join(
        _summarize_members(window_tickets, patterns, template.sample_size),
        list(PATTERN_KEY),
    )
    sample = format_string(
        "Sample (%d of %d tickets):\n%s", "sample_size", "ticket_count", "evidence"
    )
    paragraphs = [
        lit(template.opening),
        concat_ws("\n", *metric_lines),
        sample,
        lit(template.closing),
    ]
    return enriched.withColumn("prompt", concat_ws("\n\n", *paragraphs))


def _summarize_members(
    tickets: DataFrame, patterns: DataFrame, sample_size: int
) -> DataFrame:
    """Return each pattern's category ``breakdown``, ``sample_size`` and concatenated sample lines (``evidence``)."""
    members = get_members_with_lengths(tickets, patterns)
    combined = count_by_label(members).unionByName(
        sample_evidence_lines(tickets, members, sample_size), allowMissingColumns=True
    )
    is_evidence = col("position").isNotNull()
    labels = sort_array(
        collect_list(
            when(~is_evidence, struct(-col("label_count"), "label", "label_count"))
        )
    )
    lines = sort_array(collect_list(when(is_evidence, struct("position", "line"))))
    return combined.groupBy(*PATTERN_KEY).agg(
        to_json(map_from_arrays(labels["label"], labels["label_count"])).alias(
            "breakdown"
        ),
        count_if(is_evidence).alias("sample_size"),
        array_join(lines["line"], "\n").alias("evidence"),
    )


def _format_line(label: str, value: Column) -> Column:
    """Format a ``label: value`` line. A null value yields null, which omits the line from the prompt."""
    return concat(lit(f"{label}: "), value.cast("string"))


def _score_lines() -> list[Column]:
    pattern_type = col("pattern_type")
    group_key = col("group_key")
    age_days = col("cluster_age_days")
    return [
        _format_line("Pattern type", pattern_type),
        _format_line("Account", col("account")),
        _format_line("Issue type", col("issue_type")),
        _format_line("Contact", when(pattern_type == REPEAT_CONTACT, group_key)),
        _format_line("Burst day", when(pattern_type == SAME_DAY_BURST, group_key)),
        _format_line("Tickets under review", col("ticket_count")),
        _format_line(
            "Share of the account's tickets", format_percent(col("account_noise_ratio"))
        ),
        _format_line("Unique contacts", col("unique_contacts")),
        _format_line("Tickets per week", format_rate(col("recurrence_rate"))),
        _format_line("Span in days", when(age_days > 0, age_days)),
        _format_line("Tickets by category", col("breakdown")),
    ]


def _history_lines() -> list[Column]:
    return [
        _format_line("Tickets of all time", col("all_time_count")),
        _format_line("First seen", col("first_seen")),
        _format_line("Trend", col("trend_label")),
    ]
