"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, in mixed case, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = "key Fields found copies size removed known lexicon tokens url_key best_rule _hash a.b".split()

EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (None, None),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "said twice, word for word"),
    (9004, "said twice, word for word"),
    (9004, "the same id with another text"),
    (9005, "ÉTÉ été\u00a0漢字 🙂 \0 İ"),
    (9006, "x" * 300_000),
    (-7, " ".join(f"w{i % 5003}" for i in range(60_000))),
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples. Trailing fields may be omitted."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in INTERNAL_COLUMN_NAMES})


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def words(count, seed, vocabulary=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(original, num_edits, seed):
    """Return a copy of ``original`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, edited = random.Random(seed), list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"new{rng.randrange(10**9)}"
    return edited
