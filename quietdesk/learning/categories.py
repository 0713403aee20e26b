"""Predict a ticket's category from its title and description using naive Bayes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from quietdesk.functions.text import words
from quietdesk.functions.times import midnight
from quietdesk.learning.naive_bayes import classify
from quietdesk.operators.cleaning import (
    MAIL_AND_PHISHING,
    NoiseRule,
    clean,
    keep_first_versions,
)
from quietdesk.operators.costly import repartition_small_scan
from quietdesk.runtime.scratch import materialize


def predict_issue_types(tickets: DataFrame, train_before: date) -> DataFrame:
    """Train on categorized tickets created before ``train_before`` and predict issue types for the rest.

    The recurring-issue detector ignores tickets that have no issue type.
    """
    tickets = repartition_small_scan(
        tickets.select("ticket_number", "title", "description", "created", "issue_type")
    )
    is_train = _created_before(train_before) & (col("issue_type") != "")
    classified = _classify_text(tickets, is_train, "issue_type").withColumnRenamed(
        "predicted", "predicted_issue_type"
    )
    return classified.select(
        "ticket_number", "issue_type", "predicted_issue_type", "confidence"
    )


def score_noise(
    staged_rows: DataFrame, train_before: date, noise: NoiseRule = MAIL_AND_PHISHING
) -> DataFrame:
    """Score staged tickets for noise from their text alone, if undated or created on or after ``train_before``.

    Trains on staged rows because noise is filtered out before the store. Only each ticket's first row is used.
    """
    tickets = keep_first_versions(
        clean(staged_rows).filter(col("ticket_number").isNotNull()),
        ["export_id", "row_no"],
    )
    labelled = tickets.select(
        "ticket_number",
        "title",
        "description",
        "created",
        noise.matches().alias("is_noise"),
    )
    scored = _classify_text(
        materialize(labelled, "labelled-tickets"),
        _created_before(train_before),
        "is_noise",
    )
    score = when(col("predicted"), col("confidence")).otherwise(
        coalesce("doubt", lit(0.0))
    )
    return scored.select("ticket_number", "is_noise", score.alias("noise_score"))


def _created_before(cutoff: date) -> Column:
    return col("created").isNotNull() & (col("created") < midnight(cutoff))


def _classify_text(tickets: DataFrame, is_train: Column, label: str) -> DataFrame:
    tokenized = tickets.withColumn(
        "words", words(concat_ws(" ", "title", "description"))
    )
    inference_df = tokenized.filter(~is_train)
    predictions = classify(
        tokenized.filter(is_train).withColumnRenamed(label, "label"),
        inference_df,
        "ticket_number",
    )
    return inference_df.select("ticket_number", label).join(
        predictions, "ticket_number", "left"
    )
