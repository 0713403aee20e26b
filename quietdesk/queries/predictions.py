"""Queries that train on historical data and make predictions on recent data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quietdesk.learning import categories, forecasts, topics
from quietdesk.queries.snapshot import AS_OF, LAST_30_DAYS, Snapshot


def predict_issue_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the issue type of each recent, undated or uncategorized ticket from its text alone."""
    return categories.predict_issue_types(
        Snapshot(spark, folder).tickets(), LAST_30_DAYS.since
    )


def predict_noise_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each recent or undated staged ticket is to be email or phishing noise."""
    return categories.score_noise(
        Snapshot(spark, folder).export_rows(), LAST_30_DAYS.since
    )


def forecast_recurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the issue recurrence forecast as of 30 days ago, returning predictions and actual outcomes."""
    return forecasts.forecast_recurrence(
        Snapshot(spark, folder).tickets(), LAST_30_DAYS.since
    )


def predict_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the priority of each answer in the latest review from earlier reviews."""
    return forecasts.predict_priorities(Snapshot(spark, folder).cache(), AS_OF)


def ticket_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tickets from the last 30 days into at most 20 topics."""
    return topics.assign_topics(Snapshot(spark, folder).recent_tickets())
