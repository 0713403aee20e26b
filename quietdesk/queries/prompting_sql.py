"""DuckDB SQL equivalents of the queries in ``prompting``."""

from __future__ import annotations

from quietdesk.queries.detection_sql import TRENDS
from quietdesk.queries.snapshot_sql import (
    ANSWER_COLUMNS,
    KEY_COLUMNS,
    RECENT,
    answers,
    is_json_object,
    members,
    strip_whitespace,
)
from quietdesk.queries.tickets_sql import EXCERPTS

_REQUESTS = "(SELECT DISTINCT * FROM model_replies)"


def _sample_tickets(tickets: str) -> str:
    longest_first = "length(description) DESC, created, ticket_number"
    return f"""(
        WITH tiered AS (
            SELECT *,
                least(row_number() OVER (PARTITION BY {KEY_COLUMNS}, sub_issue_type ORDER BY {longest_first}), 2) AS tier
            FROM {members(tickets)} WHERE ticket_count >= 3
        )
        SELECT *, row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY tier, {longest_first}) AS position
        FROM tiered QUALIFY position <= 15
    )"""


def _strip_code_fence(reply: str) -> str:
    lines = rf"regexp_split_to_array({strip_whitespace(reply)}, '\r\n|\r|\n')"
    body = f"if({strip_whitespace(f'{lines}[-1]')} = '```', {lines}[2:-2], {lines}[2:])"
    body_text = f"coalesce(array_to_string({body}, chr(10)), '')"
    return f"if(starts_with({strip_whitespace(reply)}, '```'), {body_text}, {strip_whitespace(reply)})"


REPRESENTATIVE_SAMPLES = f"""
SELECT {KEY_COLUMNS}, position, ticket_number, sub_issue_type, length(description) AS description_length, tier
FROM {_sample_tickets("tickets")}
"""

# The prompt inputs, without the template text.
PROMPT_FACTS = f"""
WITH sampled AS (
    SELECT {KEY_COLUMNS}, ticket_count, count(*) AS sample_size,
        string_agg(evidence_line, chr(10) ORDER BY position) AS evidence
    FROM {_sample_tickets(RECENT)} JOIN ({EXCERPTS}) USING (ticket_number) GROUP BY ALL
)
SELECT s.*, trend_label FROM sampled s JOIN ({TRENDS}) t
    ON t.account = s.account AND t.issue_type = if(pattern_type = 'recurring_issue', group_key, '(multiple)')
"""

CALL_OUTCOMES = f"""
WITH tried AS (
    SELECT *,
        list_filter([1, 2, 3], lambda try: coalesce(statuses[try], 0) NOT IN (0, 429, 500, 502, 503, 504))[1]
            AS last_try
    FROM {_REQUESTS}
)
SELECT reply_id, coalesce(last_try, 3)::BIGINT AS attempts,
    CASE WHEN last_try IS NULL THEN 'exhausted' WHEN statuses[last_try] NOT BETWEEN 200 AND 399 THEN 'refused'
        WHEN reply IS NULL THEN 'bad_shape' ELSE 'ok' END AS outcome,
    if(outcome = 'ok', reply, NULL) AS response
FROM tried
"""

PARSED_REPLIES = f"""
SELECT *, {is_json_object("json_text")} AS is_valid
FROM (SELECT reply_id, {_strip_code_fence("reply")} AS json_text FROM {_REQUESTS})
"""

REPAIRED_REPLIES = f"""
WITH judged AS (
    SELECT reply_id, json_text AS first_text, second_text,
        CASE WHEN outcome <> 'ok' THEN 'call_failed' WHEN is_valid THEN 'parsed'
            WHEN {is_json_object("second_text")} THEN 'repaired' ELSE 'unrepaired' END AS outcome
    FROM (SELECT reply_id, {_strip_code_fence("repair_reply")} AS second_text FROM {_REQUESTS})
    JOIN ({CALL_OUTCOMES}) USING (reply_id) JOIN ({PARSED_REPLIES}) USING (reply_id)
)
SELECT reply_id, outcome,
    CASE outcome WHEN 'parsed' THEN first_text WHEN 'repaired' THEN second_text END AS json_text,
    CASE WHEN outcome IN ('repaired', 'unrepaired')
        THEN 'Return ONLY valid JSON with no explanation or markdown:' || chr(10) || first_text
    END AS repair_prompt
FROM judged
"""

# Every logged request with its model, pattern key and parsed answer fields.
LOGGED_ANSWERS = answers(
    f"""(SELECT reply_id, model, {KEY_COLUMNS}, json_text FROM {_REQUESTS} JOIN ({REPAIRED_REPLIES}) USING (reply_id))""",
    "json_text",
)

TYPED_ANSWERS = f"""
SELECT reply_id, {ANSWER_COLUMNS}, answer_state = 'bad_impact' AS is_error
FROM {LOGGED_ANSWERS} WHERE json_text IS NOT NULL
"""

# The latest request per pattern for the current model, kept only if its answer parses successfully.
FRESH_ANSWERS = f"""(
    FROM {LOGGED_ANSWERS} WHERE model = 'stub-1'
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY {KEY_COLUMNS}) AND answer_state IN ('ok', 'empty')
)"""
