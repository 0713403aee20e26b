"""The analysis stage of a review: ticket summaries and top patterns, with no model calls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quietdesk.operators.patterns import DEFAULT_TOP_N, get_top_patterns
from quietdesk.operators.reports import get_top_values, overview, pattern_table
from quietdesk.periods import ReviewWindow


@dataclass(frozen=True)
class Analysis:
    """The ``tickets`` in a review window and their ranked ``patterns``. All tables are evaluated lazily."""

    tickets: DataFrame
    patterns: DataFrame

    def overview(self) -> DataFrame:
        """Return the ticket and account counts."""
        return overview(self.tickets)

    def top_accounts(self) -> DataFrame:
        """Return the ten accounts with the most tickets."""
        return get_top_values(self.tickets, "account")

    def top_issue_types(self) -> DataFrame:
        """Return the ten most frequent issue types."""
        return get_top_values(self.tickets, "issue_type")

    def pattern_table(self) -> DataFrame:
        """Return the patterns formatted for display."""
        return pattern_table(self.patterns)


def analyze(
    tickets: DataFrame, window: ReviewWindow, top: int | None = DEFAULT_TOP_N
) -> Analysis:
    """Find the ``top`` patterns (None for all) among the window's tickets. Empty input produces empty tables."""
    window_tickets = window.select(tickets)
    return Analysis(window_tickets, get_top_patterns(window_tickets, top))
