"""Logging helpers for job summaries and failures."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

MAX_LOGGED_PROBLEMS = 10


def log_problems(log: logging.Logger, problems: DataFrame, message: str) -> None:
    """Log a warning for each of the first few ``problems``, formatting ``message`` with the row's values.

    Output is capped at ``MAX_LOGGED_PROBLEMS`` rows; the job's result contains the full list.
    """
    rows = problems.orderBy(*problems.columns).take(MAX_LOGGED_PROBLEMS + 1)
    for row in rows[:MAX_LOGGED_PROBLEMS]:
        log.warning(message, *row)
    if len(rows) > MAX_LOGGED_PROBLEMS:
        log.warning("there are more like these; the job's result lists them all")


def log_summary(
    log: logging.Logger, job_name: str, summary_fn: Callable[[], DataFrame]
) -> None:
    """Log a job's single-row summary, computing it only if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        metrics = summary_fn().first().asDict()
        log.info(
            "%s: %s",
            job_name,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
