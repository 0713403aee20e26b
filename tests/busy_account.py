"""Synthetic tickets for a skewed account whose weekly volume exceeds the per-task row limit."""

import random
from datetime import datetime, timedelta

from quietdesk.operators import duplicates
from quietdesk.operators.skew import MAX_GROUP_ROWS_SETTING
from quietdesk.runtime.scratch import materialize
from tests.support import temporary_settings, make_ticket, write_snapshot


def write_skewed_snapshot(folder):
    """Write boilerplate tickets, some duplicated exactly or with one extra word. Return the path and ticket count."""
    rng = random.Random(3)
    phrases = [
        " ".join(f"phrase{phrase_id}word{position}" for position in range(9))
        for phrase_id in range(14)
    ]
    texts = [" ".join(rng.sample(phrases, 5)) for _ in range(500)]
    texts += (
        [f"{rng.choice(texts[:40])} again{n}" for n in range(80)]
        + texts[:10]
        + texts[:1] * 20
    )
    start = datetime(2026, 4, 1)
    rows = [
        make_ticket(
            f"T{n}", start + timedelta(hours=12 * rng.randrange(42)), description=text
        )
        for n, text in enumerate(texts)
    ]
    return write_snapshot(folder, tickets=rows), len(rows)


def measure_peak_table_rows(spark, monkeypatch, search_fn):
    """Run ``search_fn`` with a 300-row group limit. Return its result and the largest materialized row count."""

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    row_counts = []
    monkeypatch.setattr(duplicates, "materialize", materialize_and_count)
    with temporary_settings(spark, {MAX_GROUP_ROWS_SETTING: "300"}):
        return search_fn(), max(row_counts)
