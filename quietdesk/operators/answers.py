"""Parse model answers into typed fields, and determine which cached answers are reusable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from quietdesk.functions.replies import (
    get_integer_member,
    is_object,
    parse_object,
    get_string_member,
    strip_code_fence,
)
from quietdesk.operators.costly import compute_once
from quietdesk.operators.skew import left_join_lookup
from quietdesk.schemas import ANSWER_FIELDS, IMPACT_COLUMN

# Defaults for an answer's text fields when the model omits them or returns a non-string value.
TEXT_DEFAULTS = {
    "pattern_summary": "",
    "root_cause": "",
    "recommendation_type": "process_change",
    "recommended_action": "",
    "priority": "medium",
}

# The values of ``answer_state``.
OK = "ok"
EMPTY = "empty"
BAD_IMPACT = "bad_impact"
NOT_OBJECT = "not_object"

# The values of ``cache_state``. Any state other than HIT is a cache miss.
HIT = "hit"
UNUSABLE = "unusable"
ABSENT = "absent"


def parse_replies(df: DataFrame, reply: Column) -> DataFrame:
    """Add ``json_text`` (``reply`` without its code fence) and ``is_valid`` (whether it is a single JSON object)."""
    stripped = compute_once(df, "json_text", strip_code_fence(reply))
    parsed = compute_once(stripped, "_parsed", parse_object(col("json_text")))
    return parsed.withColumn("is_valid", is_object(col("_parsed"))).drop("_parsed")


def parse_answers(df: DataFrame, json_text: Column) -> DataFrame:
    """Add ``answer_state`` and the six answer fields, which are null unless ``is_convertible`` is true.

    Labels are not validated, so a priority may be a value such as ``High`` or ``urgent``.
    """
    parsed = col("_parsed")
    state = (
        when(~is_object(parsed), NOT_OBJECT)
        .when(~json_text.contains('"'), EMPTY)
        .when(col(IMPACT_COLUMN).isNull(), BAD_IMPACT)
        .otherwise(OK)
    )
    fields = {
        key: coalesce(get_string_member(parsed, key), lit(default))
        for key, default in TEXT_DEFAULTS.items()
    }
    fields[IMPACT_COLUMN] = col(IMPACT_COLUMN)
    return (
        compute_once(df, "_parsed", parse_object(json_text, ANSWER_FIELDS))
        .withColumn(IMPACT_COLUMN, get_integer_member(parsed, IMPACT_COLUMN, default=0))
        .withColumn("answer_state", state)
        .withColumns(
            {key: when(is_convertible(), fields[key]) for key in ANSWER_FIELDS}
        )
        .select(*df.columns, "answer_state", *ANSWER_FIELDS)
    )


def is_convertible() -> Column:
    """Return whether an answer can be converted to a recommendation. An empty object converts using the defaults."""
    return col("answer_state").isin(OK, EMPTY)


def is_reusable() -> Column:
    """Return whether a cached answer can replace a model call. An empty object should be requested again."""
    return col("answer_state") == OK


def get_reusable_answers(cache: DataFrame) -> DataFrame:
    """Return the reusable cache entries with their answer fields."""
    return (
        parse_answers(cache, col("result_json"))
        .filter(is_reusable())
        .drop("answer_state")
    )


def look_up_cache(fingerprinted: DataFrame, cache: DataFrame | None) -> DataFrame:
    """Add ``cache_state`` to rows with a ``cache_key``; hits also get ``result_json`` and its fields.

    Entries never expire. If ``cache`` is None, as in a forced refresh, every row is marked absent.
    """
    if cache is None:
        lookup_results = fingerprinted.withColumn(
            "result_json", lit(None).cast("string")
        )
    else:
        lookup_results = left_join_lookup(
            fingerprinted, cache.select("cache_key", "result_json"), "cache_key"
        )
    cached_json = col("result_json")
    state = (
        when(cached_json.isNull(), ABSENT).when(is_reusable(), HIT).otherwise(UNUSABLE)
    )
    hit_cols = {
        column: when(is_reusable(), col(column))
        for column in ("result_json", *ANSWER_FIELDS)
    }
    return (
        parse_answers(lookup_results, cached_json)
        .withColumns({"cache_state": state, **hit_cols})
        .drop("answer_state")
    )


def priority_level() -> Column:
    """Normalize the priority to high, medium or low. Any other label, including ``High``, maps to medium."""
    return when(col("priority").isin("high", "low"), col("priority")).otherwise(
        "medium"
    )
