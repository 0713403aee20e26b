"""DuckDB SQL for the expected final output of the queries in ``streams``."""

from __future__ import annotations

from quietdesk.queries.prompting_sql import LOGGED_ANSWERS
from quietdesk.queries.snapshot_sql import (
    ANSWER_COLUMNS,
    KEY_COLUMNS,
    RECENT_PATTERNS,
    REVIEWED_TICKETS,
    SCORE_COLUMNS,
    SIGNIFICANT_MEMBERS,
)

LATEST_GOOD_ANSWERS = f"""
SELECT model, {KEY_COLUMNS}, reply_id, {ANSWER_COLUMNS} FROM {LOGGED_ANSWERS} WHERE answer_state IN ('ok', 'empty')
QUALIFY reply_id = max(reply_id) OVER (PARTITION BY model, {KEY_COLUMNS})
"""

BURSTS = """
SELECT account, created::DATE AS burst_date, count(*) AS ticket_count, min(created) AS first_created,
    max(created) AS last_created
FROM tickets WHERE created IS NOT NULL GROUP BY ALL HAVING ticket_count >= 3
"""

REVIEW_COUNTS = f"""
SELECT review_date, account, count(*) AS ticket_count, max(created) AS last_created
FROM {REVIEWED_TICKETS} GROUP BY ALL
"""

PATTERN_SCORES = f"SELECT {KEY_COLUMNS}, {SCORE_COLUMNS} FROM {RECENT_PATTERNS}"

STALE_ANSWERS = """
SELECT cache_key, account, issue_type, count(*) AS new_ticket_count, min(imported_at) AS stale_since
FROM recommendation_cache JOIN tickets USING (account, issue_type)
WHERE pattern_type = 'recurring_issue' AND imported_at > created_at
    AND NOT list_contains(ticket_numbers, ticket_number)
GROUP BY ALL
"""

SIGNIFICANCE_ALERTS = f"""
SELECT {KEY_COLUMNS}, first(ticket_number) OVER arrival AS first_ticket, ticket_number AS trigger_ticket,
    imported_at AS alerted_at
FROM {SIGNIFICANT_MEMBERS}
WINDOW arrival AS (PARTITION BY {KEY_COLUMNS} ORDER BY imported_at, ticket_number)
QUALIFY row_number() OVER arrival = 3
"""
