"""Column expressions for parsing raw CSV records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from quietdesk.functions.text import strip
from quietdesk.schemas import EXPORT_HEADERS

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_CELL_AFTER_COMMA = f',("{_QUOTED_TEXT}"?[^,]*|[^,]*)'
_FIRST_LINE = r"\A\x{FEFF}?[\r\n]*([^\r\n]*)"


def split_cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted cells."""
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(_CELL_AFTER_COMMA)), _unquote
    )


def parse_header_names(content: Column) -> Column:
    """Parse trimmed header names from a file's first non-empty line, ignoring any byte-order mark."""
    return transform(split_cells(regexp_extract(content, _FIRST_LINE, 1)), strip)


def missing_headers(headers: Column) -> Column:
    """Return the required headers missing from ``headers``, comma-separated in ``EXPORT_HEADERS`` order."""
    return array_join(array_except(lit(list(EXPORT_HEADERS)), headers), ", ")


def _unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_replace(cell, rf'\A"({_QUOTED_TEXT})"?', "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)
