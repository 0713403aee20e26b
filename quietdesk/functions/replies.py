"""Column expressions for extracting and parsing the JSON object in a model reply."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    when,
)

from quietdesk.functions.text import strip

_CODE_FENCE = "```"

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def strip_code_fence(reply: Column) -> Column:
    """Trim the reply and remove any enclosing Markdown code fence. The closing fence is optional."""
    text = strip(reply)
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    first_line = substring_index(normalized, "\n", 1)
    last_line = substring_index(normalized, "\n", -1)
    prefix_length = length(first_line) + 1
    suffix_length = when(
        strip(last_line) == _CODE_FENCE, length(last_line) + 1
    ).otherwise(0)
    body = substr(
        normalized,
        prefix_length + 1,
        length(normalized) - prefix_length - suffix_length,
    )
    return when(text.startswith(_CODE_FENCE), body).otherwise(text)


def parse_object(text: Column, keys: Iterable[str] = ()) -> Column:
    """Parse ``text`` for ``is_object``, extracting its top-level ``keys`` for the ``get_*_member`` functions.

    ``from_json`` alone ignores trailing content and cannot distinguish ``"7"`` from ``7``. To work around
    this, every string, including keys, is prefixed with a tag, and the text is parsed as the first element
    of an array that ends in an untagged sentinel. The input cannot forge the sentinel, which is the second
    element only if the text is exactly one JSON value.
    """
    tagged = regexp_replace(text, _JSON_STRING, f'"{_STRING_TAG}$1')
    document = concat(lit('{"items": ['), tagged, lit(', {"marker": true}]}'))
    member_fields = "".join(f", `{_STRING_TAG}{key}`: string" for key in keys)
    json_schema = f"items array<struct<marker: boolean{member_fields}>>, corrupt string"
    return from_json(document, json_schema, _STRICT_JSON_OPTIONS)


def is_object(parsed: Column) -> Column:
    """Return whether the entire parsed text was a single, strictly valid JSON object. Never null."""
    items = parsed["items"]
    has_sentinel = get(items, 1)["marker"].isNotNull()
    return parsed["corrupt"].isNull() & get(items, 0).isNotNull() & has_sentinel


def get_string_member(parsed: Column, key: str) -> Column:
    """Return the value of ``key`` if it is a JSON string, otherwise null."""
    member = _get_member(parsed, key)
    return when(
        member.startswith(_STRING_TAG), substr(member, lit(len(_STRING_TAG) + 1))
    )


def get_integer_member(parsed: Column, key: str, default: int) -> Column:
    """Return the value of ``key`` as a 64-bit integer, ``default`` if missing or null, or null if invalid.

    Numbers are truncated toward zero. Strings must be digits, with an optional sign and surrounding spaces.
    """
    member = _get_member(parsed, key)
    digits = regexp_extract(member, rf"\A(?:{_STRING_TAG} *)?([+-]?\d+) *\z", 1)
    double_value = member.try_cast("double")
    return (
        when(member.isNull(), lit(default).cast("long"))
        .when(digits != "", digits.try_cast("long"))
        .when(double_value < 2.0**63, double_value.try_cast("long"))
    )


def _get_member(parsed: Column, key: str) -> Column:
    return get(parsed["items"], 0)[_STRING_TAG + key]
