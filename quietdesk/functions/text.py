"""Column expressions for cleaning and tokenizing ticket text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring_index,
    when,
)

# Unicode whitespace plus U+001C to U+001F. Spark's ``trim`` only removes ASCII spaces.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# Placeholders that spreadsheets and export tools write for missing values.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

PRIMARY_MARKER = "(primary)"
_PRIMARY_ENTRY_PATTERN = rf"(?i)(?<![^;])[^;]*\Q{PRIMARY_MARKER}\E[^;]*"
_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE))


def is_missing(text: Column) -> Column:
    """Return whether an exported field is null, empty or an exact match for a null token."""
    # Use a single literal, since one literal per token would cost several JVM calls each.
    missing_values = split(lit(",".join(["", *NULL_TOKENS])), ",")
    return text.isNull() | array_contains(missing_values, text)


def fill_missing(text: Column, default: str | None) -> Column:
    return when(is_missing(text), lit(default)).otherwise(text)


def extract_primary_contact(resources: Column) -> Column:
    """Extract a ticket's lead technician: the first entry marked as primary, falling back to the first entry.

    The marker is matched case-insensitively but removed only when lowercase, so ``B (Primary)``
    and ``B`` are different contacts.
    """
    entry = coalesce(
        regexp_substr(resources, lit(_PRIMARY_ENTRY_PATTERN)),
        substring_index(resources, ";", 1),
    )
    return strip(replace(entry, lit(PRIMARY_MARKER)))


def words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(f"[{_WORD_CHARACTERS}]+"), 0)


def normalize_name(name: Column) -> Column:
    """Lowercase ``name`` and remove non-alphanumeric characters so that spelling variants match."""
    return regexp_replace(lower(name), f"[^{_WORD_CHARACTERS}]+", "")
