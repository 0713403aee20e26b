"""Tests that models are accurate on held-out rows, avoid label leakage and handle small datasets."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from quietdesk.learning import categories, forecasts, naive_bayes, topics
from quietdesk.operators.skew import attach
from quietdesk.queries import predictions
from quietdesk.queries.snapshot import Snapshot
from quietdesk.schemas import EXPORT_ROW_SCHEMA
from tests.support import create_dataframe, make_ticket, collect_sorted_tuples

APRIL_1 = date(2026, 4, 1)


def test_issue_type_predictions_meet_accuracy_threshold(spark, sample):
    pdf = predictions.predict_issue_type(spark, sample).toPandas()
    labelled_pdf = pdf[pdf.issue_type != ""]
    assert (labelled_pdf.issue_type == labelled_pdf.predicted_issue_type).mean() >= 0.7
    assert pdf.confidence.between(0, 1).all()
    assert "" not in set(pdf.predicted_issue_type)


def test_issue_type_predictions_have_no_label_leakage(spark):
    rows = [
        make_ticket("1", "2026-01-01", title="printer jams", issue_type="Printing"),
        make_ticket("2", "2026-01-01", title="wrong password", issue_type="Access"),
        make_ticket("3", "2026-04-01", title="printer on fire", issue_type="Access"),
        make_ticket("4", None, description="Password?", issue_type="Unheard Of"),
        make_ticket("5", "2026-01-01", title="jams"),
    ]
    predictions_df = categories.predict_issue_types(
        create_dataframe(spark, rows), APRIL_1
    )
    assert collect_sorted_tuples(
        predictions_df, "ticket_number", "predicted_issue_type"
    ) == [
        ("3", "Printing"),
        ("4", "Access"),
        ("5", "Printing"),
    ]


def test_issue_type_predictions_with_zero_or_one_training_label(spark):
    rows = [make_ticket("old", "2026-01-01", issue_type="Printing"), make_ticket("new")]
    assert collect_sorted_tuples(
        categories.predict_issue_types(create_dataframe(spark, rows), APRIL_1)
    ) == [("new", "", "Printing", 1.0)]
    assert collect_sorted_tuples(
        categories.predict_issue_types(create_dataframe(spark, rows[1:]), APRIL_1)
    ) == [("new", "", None, None)]


def test_noise_scores_meet_auc_threshold(spark, large_sample):
    pdf = predictions.predict_noise_tickets(spark, large_sample).toPandas()
    n_positive = pdf.is_noise.sum()
    n_negative = (~pdf.is_noise).sum()
    roc_auc = (
        pdf.noise_score.rank()[pdf.is_noise].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert roc_auc >= 0.85
    assert pdf.noise_score.between(0, 1).all()


def test_scores_noise_without_positive_training_examples(spark):
    rows = [
        {"export_id": 1, "row_no": 1, "ticket_number": "old", "created": "2026-01-01"},
        {"export_id": 1, "row_no": 2, "ticket_number": "new", "issue_type": "Email"},
        {"export_id": 2, "row_no": 1, "ticket_number": "new", "issue_type": "Access"},
    ]
    assert collect_sorted_tuples(
        categories.score_noise(
            create_dataframe(spark, rows, EXPORT_ROW_SCHEMA), APRIL_1
        )
    ) == [("new", True, 0.0)]


def test_forecast_beats_base_rate_without_lookahead_bias(spark, sample):
    forecast_df = predictions.forecast_recurrence(spark, sample)
    pdf = forecast_df.toPandas()
    base_rate = pdf.recurred.mean()
    assert ((pdf.probability - pdf.recurred) ** 2).mean() <= 0.9 * base_rate * (
        1 - base_rate
    )

    history_df = (
        Snapshot(spark, sample).tickets().where(col("created").cast("date") < APRIL_1)
    )
    history_only_forecast_df = forecasts.forecast_recurrence(history_df, APRIL_1)
    assert collect_sorted_tuples(
        history_only_forecast_df.drop("recurred")
    ) == collect_sorted_tuples(forecast_df.drop("recurred"))


def test_priority_predictions_beat_majority_class_baseline(spark, large_sample):
    pdf = predictions.predict_priority(spark, large_sample).toPandas()
    baseline_accuracy = pdf.priority.value_counts(normalize=True).max()
    assert (pdf.priority == pdf.predicted_priority).mean() >= baseline_accuracy + 0.15


@pytest.mark.parametrize("snapshot", ["sample", "large_sample"])
def test_topics_are_balanced_and_align_with_issue_types(spark, request, snapshot):
    pdf = (
        predictions.ticket_topics(spark, request.getfixturevalue(snapshot))
        .toPandas()
        .dropna()
    )
    assert pdf.topic.between(1, 20).all()
    assert pdf.topic.value_counts(normalize=True).max() <= 0.5
    assert (pdf.groupby("topic").topic_words.nunique() == 1).all()
    labelled_pdf = pdf[pdf.issue_type != ""]
    majority_count = (
        labelled_pdf.groupby("topic")
        .issue_type.agg(lambda issues: max(Counter(issues).values()))
        .sum()
    )
    assert majority_count >= 0.4 * len(labelled_pdf)


@pytest.mark.parametrize("titles", [["?!", ""], ["Toner", "toner!", ""]])
def test_only_tickets_with_words_get_a_topic(spark, titles):
    rows = [make_ticket(str(index), title=title) for index, title in enumerate(titles)]
    expected = [(1, "toner") if "oner" in title else (None, None) for title in titles]
    assert (
        collect_sorted_tuples(
            topics.assign_topics(create_dataframe(spark, rows)), "topic", "topic_words"
        )
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.forecast_recurrence,
        predictions.predict_priority,
        predictions.ticket_topics,
    ],
)
def test_empty_input_returns_empty_result(spark, empty, query):
    assert query(spark, empty).isEmpty()


def test_learns_all_labels_at_high_cardinality(spark):
    rows = [
        make_ticket(
            f"{label}-{copy_index}",
            "2026-01-01" if copy_index else None,
            title=f"help fault{label}",
            issue_type=f"K{label}",
        )
        for label in range(500)
        for copy_index in range(13)
    ]
    predicted_rows = categories.predict_issue_types(
        create_dataframe(spark, rows), APRIL_1
    ).collect()
    assert len(predicted_rows) == 500 and all(
        row.predicted_issue_type == row.issue_type for row in predicted_rows
    )


def test_words_shared_by_all_labels_do_not_cause_join_fanout(spark, monkeypatch):
    def attach_and_count(*args):
        joined_df = attach(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    join_row_counts, n_labels, n_unseen = [], 40, 200
    monkeypatch.setattr(naive_bayes, "attach", attach_and_count)
    rows = [
        make_ticket(
            f"old{n}", "2026-01-01", title=f"please help fault{n}", issue_type=f"K{n}"
        )
        for n in range(n_labels)
    ]
    rows += [
        make_ticket(str(n), title=f"please help fault{n % n_labels}")
        for n in range(n_unseen)
    ]
    predicted_rows = categories.predict_issue_types(
        create_dataframe(spark, rows), APRIL_1
    ).collect()

    # A label-specific word is n_labels times as frequent in its label (weight 0.8) as in the corpus (weight 0.2).
    odds = 1 + 4 * n_labels
    assert len(predicted_rows) == n_unseen
    assert all(
        row.predicted_issue_type == f"K{int(row.ticket_number) % n_labels}"
        for row in predicted_rows
    )
    assert all(
        math.isclose(row.confidence, odds / (odds + n_labels - 1))
        for row in predicted_rows
    )
    assert max(join_row_counts) <= 5 * n_unseen


def test_rare_words_contribute_to_topic_assignment(spark):
    titles = [
        " ".join(f"word{pair_id}x{position}" for position in range(20))
        for pair_id in range(600)
    ]
    rows = [
        make_ticket(str(number), title=title, description=title)
        for number, title in enumerate(titles * 2)
    ]
    topic_by_ticket = {
        int(row.ticket_number): row.topic
        for row in topics.assign_topics(create_dataframe(spark, rows)).collect()
    }
    assert max(Counter(topic_by_ticket.values()).values()) <= len(rows) / 2
    assert all(
        topic_by_ticket[number] == topic_by_ticket[number + 600]
        for number in range(600)
    )
