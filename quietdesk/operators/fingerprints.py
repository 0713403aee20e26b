"""Compute a pattern's cache key, which changes whenever its ticket membership or the model changes.

The key is the SHA-256 of ``pattern_type|account|issue_type|T1,T2,...|model`` with ticket numbers sorted.
Ticket text, history and prompt text are excluded so that an unchanged pattern reuses its cached answer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat, concat_ws, lit, sha2

from quietdesk.operators.patterns import pattern_issue_type
from quietdesk.operators.skew import SkewAwareGroups
from quietdesk.schemas import PATTERN_KEY, PATTERN_KEY_SCHEMA, STRING, schema

_FINGERPRINT_KEY = (*PATTERN_KEY, "model")


def compute_fingerprints(
    number_pages: SkewAwareGroups, model: str | Column
) -> DataFrame:
    """Hash pages of sorted ticket numbers and return the pattern key, ``model`` and ``cache_key``.

    ``model`` is a model name or a column of names. Hot patterns are sorted and paginated in parallel;
    only the hashing, which is inherently sequential, runs in a single task, one page at a time.
    """
    model = lit(model) if isinstance(model, str) else model
    ordinary_inputs = _build_hash_inputs(number_pages.ordinary, model)
    ordinary_fingerprints = ordinary_inputs.select(
        *_FINGERPRINT_KEY,
        sha2(concat("head", "numbers", "tail"), 256).alias("cache_key"),
    )
    if number_pages.hot is None:
        return ordinary_fingerprints
    hot_inputs = _build_hash_inputs(number_pages.hot, model)
    sorted_pages = hot_inputs.repartition(*_FINGERPRINT_KEY).sortWithinPartitions(
        *_FINGERPRINT_KEY, "page"
    )
    hot_fingerprints = sorted_pages.mapInArrow(
        _hash_pages, schema(PATTERN_KEY_SCHEMA, model=STRING, cache_key=STRING)
    )
    return ordinary_fingerprints.unionByName(hot_fingerprints)


def _build_hash_inputs(pages: DataFrame, model: Column) -> DataFrame:
    return pages.withColumn("model", model).select(
        *_FINGERPRINT_KEY,
        "page",
        concat_ws("|", "pattern_type", "account", pattern_issue_type(), lit("")).alias(
            "head"
        ),
        array_join("ticket_numbers", ",").alias("numbers"),
        concat(lit("|"), "model").alias("tail"),
    )


def _hash_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (prefix, suffix, *key_values), pages in groupby(
        rows, itemgetter("head", "tail", *_FINGERPRINT_KEY)
    ):
        digest = hashlib.sha256(prefix.encode())
        for page in pages:
            digest.update(b"," if page["page"] else b"")
            digest.update(page["numbers"].encode())
        digest.update(suffix.encode())
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_FINGERPRINT_KEY, key_values), cache_key=digest.hexdigest())]
        )
