"""DuckDB SQL equivalents of the queries in ``ingest``."""

from __future__ import annotations

from quietdesk.functions.text import NULL_TOKENS
from quietdesk.queries.snapshot_sql import (
    KEY_COLUMNS,
    TICKET_COLUMNS,
    members,
    strip_whitespace,
)
from quietdesk.schemas import EXPORT_HEADERS

_DAY_FORMATS = ("%Y-%m-%d", "%m/%d/%Y")
_TIME_FORMATS = (
    "",
    " %H:%M",
    " %H:%M:%S",
    "T%H:%M",
    "T%H:%M:%S",
    " %I:%M %p",
    " %I:%M:%S %p",
)
_IS_NOISE = "(issue_type = 'Email' OR sub_issue_type = 'PHISH')"


def _normalize_nulls(field: str) -> str:
    return f"if({field} IN {('', *NULL_TOKENS)}, NULL, {field})"


def _clean_text(field: str, default: str = "") -> str:
    return (
        strip_whitespace(f"coalesce({_normalize_nulls(field)}, '{default}')")
        + f" AS {field}"
    )


def _parse_timestamp(field: str) -> str:
    regex = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?|\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?( [AP]M)?)?"
    parsed = f"try_strptime({field}, {[day + time for day in _DAY_FORMATS for time in _TIME_FORMATS]})"
    return f"if(regexp_full_match({field}, ' *({regex}) *') AND year({parsed}) > 0, {parsed}, NULL)"


def _parse_number(field: str) -> str:
    regex = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    parsed = f"try_cast({field} AS DOUBLE)"
    return f"if(regexp_full_match({field}, '{regex}') AND isfinite({parsed}), {parsed}, NULL)"


def _clean_records(records: str) -> str:
    return f"""(
        SELECT * REPLACE (
            {_normalize_nulls("ticket_number")} AS ticket_number, {_normalize_nulls("status")} AS status,
            {_clean_text("title")}, {_clean_text("description")}, {_clean_text("account", "Unknown")}, {_clean_text("resources")},
            {_clean_text("sub_issue_type")}, {_clean_text("issue_type")}, {_parse_timestamp("created")} AS created,
            coalesce({_parse_number("total_hours")}, 0) AS total_hours,
            coalesce({_parse_number("billed_hours")}, 0) AS billed_hours
        ) FROM {records}
    )"""


def _deduplicate_tickets(records: str, order_by: str) -> str:
    return f"""(
        FROM {_clean_records(records)} WHERE ticket_number IS NOT NULL AND NOT {_IS_NOISE}
        QUALIFY row_number() OVER (PARTITION BY ticket_number ORDER BY {order_by}) = 1
    )"""


_CSV_LINES = r"""(
    WITH files AS (
        SELECT file_id,
            regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS lines
        FROM export_files
    ),
    lines AS (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no FROM files)
    SELECT file_id, row_no, list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
    FROM lines
)"""

_HEADERS = f"""(
    SELECT file_id, file_name,
        coalesce(list_transform(cells, lambda cell: {strip_whitespace("cell")}), []) AS names,
        list_filter({list(EXPORT_HEADERS)}, lambda header: NOT list_contains(names, header)) AS missing,
        missing = [] AS accepted, coalesce(array_to_string(missing, ', '), '') AS missing_headers
    FROM export_files LEFT JOIN (FROM {_CSV_LINES} WHERE row_no = 0) USING (file_id)
)"""

_NAMED_CELLS = ", ".join(
    _normalize_nulls(f"cells[list_position(names, '{header}')]") + f" AS {field}"
    for header, field in EXPORT_HEADERS.items()
)

HEADER_CHECKS = f"SELECT file_id, accepted, missing_headers FROM {_HEADERS}"

CSV_RECORDS = f"""
SELECT file_id, row_no, {_NAMED_CELLS}
FROM {_CSV_LINES} JOIN {_HEADERS} USING (file_id)
WHERE accepted AND row_no > 0
"""

TYPED_VALUES = f"SELECT export_id, row_no, created, total_hours, billed_hours FROM {_clean_records('export_rows')}"

CLEANED_TEXT = f"""
SELECT export_id, row_no, ticket_number, title, description, account, resources, status,
    sub_issue_type, issue_type
FROM {_clean_records("export_rows")}
"""

ROWS_WITHOUT_NOISE = f"""
SELECT export_id, row_no, issue_type, sub_issue_type FROM {_clean_records("export_rows")} WHERE NOT {_IS_NOISE}
"""

NEW_STAGED_TICKETS = f"""
SELECT {TICKET_COLUMNS}, export_id, row_no
FROM {_deduplicate_tickets("export_rows", "export_id, row_no")} ANTI JOIN tickets USING (ticket_number)
"""

LATEST_STAGED_TICKETS = f"""
SELECT {TICKET_COLUMNS}, export_id, row_no FROM {_deduplicate_tickets("export_rows", "export_id DESC, row_no DESC")}
"""

NEW_FILE_TICKETS = f"""
SELECT {TICKET_COLUMNS}, file_id
FROM {_deduplicate_tickets(f"({CSV_RECORDS})", "file_id, row_no")} ANTI JOIN tickets USING (ticket_number)
"""

MERGED_EXPORTS = f"""
SELECT {TICKET_COLUMNS}, file_id FROM {_deduplicate_tickets(f"({CSV_RECORDS})", "file_id DESC, row_no DESC")}
"""

STORE_AFTER_IMPORT = f"""
SELECT {TICKET_COLUMNS}, false AS is_new FROM tickets
UNION ALL SELECT {TICKET_COLUMNS}, true FROM ({NEW_FILE_TICKETS})
"""


def _classify_records(records: str, source_column: str) -> str:
    return f"""(
        SELECT {source_column}, CASE
            WHEN {_IS_NOISE} THEN 'excluded'
            WHEN ticket_number IS NULL THEN 'rejected'
            WHEN ticket_number IN (SELECT ticket_number FROM tickets) THEN 'skipped'
            WHEN row_number() OVER (PARTITION BY ticket_number, {_IS_NOISE} ORDER BY {source_column}, row_no) > 1
                THEN 'skipped'
            ELSE 'new' END AS fate
        FROM {_clean_records(records)}
    )"""


_OUTCOME_COUNTS = ", ".join(
    f"count(*) FILTER (fate = '{outcome}') AS {outcome}_count"
    for outcome in ("new", "skipped", "excluded", "rejected")
)

STAGED_IMPORT_REPORT = f"SELECT export_id, {_OUTCOME_COUNTS} FROM {_classify_records('export_rows', 'export_id')} GROUP BY ALL"

FILE_IMPORT_REPORT = f"""
SELECT file_id, file_name, accepted AS imported, missing_headers, {_OUTCOME_COUNTS}
FROM {_HEADERS} LEFT JOIN {_classify_records(f"({CSV_RECORDS})", "file_id")} USING (file_id)
GROUP BY ALL
"""

PATTERN_CHANGES = f"""
WITH grown AS (
    FROM (
        SELECT {TICKET_COLUMNS}, false AS is_added FROM tickets
        UNION ALL SELECT {TICKET_COLUMNS}, true FROM ({NEW_STAGED_TICKETS})
    ) WHERE created >= '2026-04-01'
)
SELECT {KEY_COLUMNS}, ticket_count, count(*) FILTER (is_added) AS added_count,
    if(ticket_count - added_count < if(pattern_type = 'same_day_burst', 3, 2), 'new', 'grown') AS change,
    ticket_count - added_count < 3 AND ticket_count >= 3 AS became_significant
FROM {members("grown")} GROUP BY {KEY_COLUMNS}, ticket_count HAVING added_count > 0
"""

EXPORT_QUALITY = f"""
WITH checked AS (
    SELECT *, {_normalize_nulls("ticket_number")} AS number,
        row_no > min(row_no) OVER (PARTITION BY ticket_number, export_id) AS is_repeat,
        export_id > min(export_id) OVER (PARTITION BY ticket_number) AS was_seen
    FROM export_rows
)
SELECT export_id, count(*) AS row_count,
    count(*) FILTER (number IS NULL) AS missing_number,
    count(*) FILTER ({_normalize_nulls("account")} IS NULL) AS missing_account,
    count(*) FILTER ({_normalize_nulls("created")} IS NULL) AS missing_created,
    count({_normalize_nulls("created")}) FILTER ({_parse_timestamp("created")} IS NULL) AS bad_created,
    count(*) FILTER (
        {_normalize_nulls("total_hours")} IS NOT NULL AND {_parse_number("total_hours")} IS NULL
        OR {_normalize_nulls("billed_hours")} IS NOT NULL AND {_parse_number("billed_hours")} IS NULL
    ) AS bad_hours,
    count(number) FILTER (is_repeat) AS repeated_in_export,
    count(number) FILTER (was_seen) AS seen_in_earlier_export
FROM checked GROUP BY export_id
"""

IGNORED_CORRECTIONS = f"""
WITH latest AS (
    FROM {_clean_records("export_rows")}
    QUALIFY row_number() OVER (PARTITION BY ticket_number ORDER BY export_id DESC, row_no DESC) = 1
),
compared AS (
    SELECT ticket_number, unnest(['account', 'issue_type', 'sub_issue_type', 'resources', 'status']) AS field,
        unnest([t.account, t.issue_type, t.sub_issue_type, t.resources, t.status]) AS stored_value,
        unnest([e.account, e.issue_type, e.sub_issue_type, e.resources, e.status]) AS exported_value,
        export_id
    FROM tickets t JOIN latest e USING (ticket_number)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM exported_value
"""
