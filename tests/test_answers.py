"""Tests for parsing model responses. All responses, including malformed ones, are synthetic."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quietdesk.functions.replies import strip_code_fence
from quietdesk.operators.answers import look_up_cache, parse_answers
from quietdesk.schemas import ANSWER_FIELDS, IMPACT_COLUMN, STRING, schema
from tests.support import (
    evaluate_column_function,
    create_dataframe,
    collect_sorted_tuples,
)


def read(spark, texts, *columns):
    df = create_dataframe(
        spark, ({"text": text} for text in texts), schema(text=STRING)
    )
    return [
        tuple(row) for row in parse_answers(df, col("text")).select(*columns).collect()
    ]


def test_strip_code_fence(spark):
    cases = {
        " {}\r\n": "{}",
        "```json\n{\r\n}\r```\n": "{\n}",
        "```\n {} \n \t```": " {} ",
        "```\n{}": "{}",
        "```\n{}```": "{}```",
        "```\n{}\n```\nEnjoy": "{}\n```\nEnjoy",
        "Here:\r\n```\n{}\n```": "Here:\r\n```\n{}\n```",
        "```\n\n```": "",
        "```{}```": "",
        "```": "",
        None: None,
    }
    assert (
        dict(zip(cases, evaluate_column_function(spark, strip_code_fence, cases)))
        == cases
    )


def test_missing_and_wrong_type_fields_use_defaults(spark):
    defaults = ("", "", "process_change", "", 0, "medium")
    texts = [
        "{}",
        '{"priority": 1, "root_cause": ["a"], "Pattern_Summary": "x", "a": {"priority": "low"}}',
    ]
    assert read(spark, texts, "answer_state", *ANSWER_FIELDS) == [
        ("empty", *defaults),
        ("ok", *defaults),
    ]


def test_impact_is_cast_to_long_or_rejected(spark):
    valid = {
        "6.9": 6,
        "-1.5": -1,
        '"7"': 7,
        '" +7 "': 7,
        "null": 0,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        '"about 5"',
        '"2.5"',
        '""',
        '"\\t7"',
        "true",
        "[]",
        "{}",
        str(2**63),
        "9.223372036854775808e18",
        "1e999",
    ]
    texts = [
        f'{{"{IMPACT_COLUMN}": {impact}, "priority": "High"}}'
        for impact in [*valid, *invalid]
    ]
    expected = [("ok", value, "High") for value in valid.values()] + [
        ("bad_impact", None, None)
    ] * len(invalid)
    assert read(spark, texts, "answer_state", IMPACT_COLUMN, "priority") == expected


def test_rejects_json_wrapper_injection(spark):
    texts = [
        '{}, {"marker": true}',
        '{}, {"marker": true}]} trailing',
        '{}], "items": [{}',
        '{}, {"\\u006darker": true}]}',
    ]
    assert read(spark, texts, "answer_state") == [("not_object",)] * len(texts)


def test_long_answers_are_not_truncated(spark):
    action = 'step "one"\\\n' * 50_000
    assert read(
        spark, [json.dumps({"recommended_action": action})], "recommended_action"
    ) == [(action,)]


def parse_answer_in_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        answer = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None, None
    if not isinstance(answer, dict):
        return None, None
    impact = answer.get(IMPACT_COLUMN)
    priority = answer.get("priority")
    if (
        impact is None
        or isinstance(impact, str)
        and re.fullmatch(r" *[+-]?[0-9]+ *", impact)
    ):
        impact = int(impact or 0)
    if type(impact) not in (int, float) or not -(2**63) <= impact < 2**63:
        return None, None
    return int(impact), priority if isinstance(priority, str) else "medium"


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text('s7 "\\,]}\né', max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["priority", ""]), children),
    max_leaves=3,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.fixed_dictionaries({"priority": JSON_VALUES, IMPACT_COLUMN: JSON_VALUES}),
        min_size=4,
        max_size=4,
    )
)
def test_answer_parsing_matches_python_for_single_character_edits(spark, answers):
    texts = [
        original[:position] + char + original[position + n_replaced :]
        for original in (json.dumps(answer, ensure_ascii=False) for answer in answers)
        for position in range(len(original) + 1)
        for char in ["", *"{}[],:\"'\\ \n0.-/"]
        for n_replaced in (0, 1)
    ]
    results = zip(texts, read(spark, texts, IMPACT_COLUMN, "priority"))
    assert [
        (text, actual)
        for text, actual in results
        if actual != parse_answer_in_python(text)
    ] == []


def test_cache_hit_requires_valid_non_empty_answer(spark):
    cached_answers = {
        "good": '{"a": 1}',
        "empty": " {} ",
        "list": "[1]",
        "bad": f'{{"{IMPACT_COLUMN}": "about 5"}}',
    }
    entries = [
        {"cache_key": key, "result_json": text} for key, text in cached_answers.items()
    ]
    cache_df = create_dataframe(
        spark, entries, schema(cache_key=STRING, result_json=STRING)
    )
    keys_df = create_dataframe(
        spark,
        ({"cache_key": key} for key in [*cached_answers, "new"]),
        schema(cache_key=STRING),
    )
    assert collect_sorted_tuples(
        look_up_cache(keys_df, cache_df),
        "cache_key",
        "cache_state",
        "result_json",
        "priority",
    ) == [
        ("bad", "unusable", None, None),
        ("empty", "unusable", None, None),
        ("good", "hit", '{"a": 1}', "medium"),
        ("list", "unusable", None, None),
        ("new", "absent", None, None),
    ]
    assert (
        collect_sorted_tuples(look_up_cache(keys_df, None), "cache_state")
        == [("absent",)] * 5
    )
