"""DuckDB SQL equivalents of the queries in ``recommending``."""

from __future__ import annotations

from quietdesk.queries.ingest_sql import STORE_AFTER_IMPORT
from quietdesk.queries.prompting_sql import (
    CALL_OUTCOMES,
    FRESH_ANSWERS,
    REPAIRED_REPLIES,
)
from quietdesk.queries.snapshot_sql import (
    ANSWER_COLUMNS,
    CACHED_ANSWERS,
    KEY_COLUMNS,
    RECENT,
    fingerprint,
    members,
    patterns,
)

_IMPACT = "estimated_monthly_tickets_prevented"


def _outcomes(
    tickets: str, pattern_filter: str = "true", cache_applies: str = "true"
) -> str:
    """Select the patterns matching ``pattern_filter``, with their ``source``, ``answer_state`` and answer fields."""
    return f"""(
        WITH taken AS (
            SELECT * RENAME (rank AS pattern_rank), {fingerprint("'stub-1'")} AS cache_key
            FROM {patterns(tickets)} WHERE {pattern_filter}
        ),
        offers AS (
            SELECT cache_key, 'cache' AS offered_by, answer_state, {ANSWER_COLUMNS}
            FROM {CACHED_ANSWERS} WHERE answer_state = 'ok' AND {cache_applies}
            UNION ALL SELECT cache_key, 'model', answer_state, {ANSWER_COLUMNS}
            FROM taken JOIN {FRESH_ANSWERS} USING ({KEY_COLUMNS})
        )
        SELECT taken.*, if(ticket_count < 3, 'skipped', coalesce(offered_by, 'failed')) AS source,
            answer_state, {ANSWER_COLUMNS}
        FROM taken LEFT JOIN offers ON offers.cache_key = taken.cache_key AND ticket_count >= 3
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY offered_by) = 1
    )"""


def _rank_outcomes(outcomes: str) -> str:
    return f"""(
        SELECT *, source = 'cache' AS from_cache, row_number() OVER (
            ORDER BY priority <> 'high', priority = 'low', {_IMPACT} DESC, source, pattern_rank) AS rank
        FROM {outcomes} WHERE source IN ('cache', 'model')
    )"""


def _build_report(tickets: str) -> str:
    return f"""
    SELECT rank, if(priority = 'high', '*** HIGH ***', upper(priority)) AS priority_label,
        CASE recommendation_type WHEN 'automation' THEN 'Automation' WHEN 'training' THEN 'User Training'
            WHEN 'process_change' THEN 'Process Change' WHEN 'sales_opportunity' THEN 'Sales Opportunity'
            ELSE recommendation_type END AS type_label,
        account, array_to_string(numbers[:8], ', ') || if(len(numbers) > 8, ' ...', '') AS ticket_list,
        {_IMPACT} AS impact, pattern_summary, root_cause, recommended_action,
        try_cast(sum({_IMPACT}) OVER () AS BIGINT) AS total_impact
    FROM {_rank_outcomes(_outcomes(tickets, "rank <= 20"))}
    """


_SUMMARY = f"""count(*) FILTER (source = 'skipped') AS skipped_count,
    count(*) FILTER (source <> 'skipped') AS candidate_count, count(*) FILTER (source = 'cache') AS cache_hits,
    count(*) FILTER (source = 'model') AS model_answers, count(*) FILTER (source = 'failed') AS failed_count,
    try_cast(coalesce(sum({_IMPACT}), 0) AS BIGINT) AS total_impact"""

TOP_RECOMMENDATIONS = f"""
SELECT rank, {KEY_COLUMNS}, {ANSWER_COLUMNS}, array_to_string(numbers, ',') AS source_ticket_numbers, from_cache
FROM {_rank_outcomes(_outcomes(RECENT, "rank <= 20"))}
"""

SOURCE_TICKETS = f"""
WITH recommended AS {_rank_outcomes(_outcomes(RECENT, "rank <= 20"))}
SELECT {KEY_COLUMNS}, ticket_number, created FROM {members(RECENT)} SEMI JOIN recommended USING ({KEY_COLUMNS})
"""

RECOMMENDATION_REPORT = _build_report(RECENT)

RUN_SUMMARY = f"SELECT {_SUMMARY} FROM {_outcomes(RECENT, 'rank <= 20')}"

ALL_OUTCOMES = f"""
SELECT {KEY_COLUMNS}, ticket_count, source, {ANSWER_COLUMNS} FROM {_outcomes(RECENT, "ticket_count >= 3")}
"""

UNANSWERED_PATTERNS = f"""
WITH latest AS (
    FROM model_replies WHERE model = 'stub-1' QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY reply_id DESC) = 1
)
SELECT {KEY_COLUMNS}, ticket_count,
    CASE WHEN reply_id IS NULL THEN 'no_reply' WHEN called.outcome <> 'ok' THEN called.outcome
        WHEN repaired.outcome = 'unrepaired' THEN 'unrepaired' ELSE 'bad_impact' END AS cause,
    attempts, if(attempts > 0, coalesce(statuses[attempts], 0), NULL)::BIGINT AS last_status,
    if(cause = 'refused', reply, NULL) AS service_reason
FROM {_outcomes(RECENT, "ticket_count >= 3")} LEFT JOIN latest USING ({KEY_COLUMNS})
LEFT JOIN ({CALL_OUTCOMES}) called USING (reply_id) LEFT JOIN ({REPAIRED_REPLIES}) repaired USING (reply_id)
WHERE source = 'failed'
"""

ALL_RANKED = f"SELECT rank, {KEY_COLUMNS}, priority, {_IMPACT}, from_cache FROM {_rank_outcomes(_outcomes(RECENT))}"

RERUN_SUMMARIES = f"""
WITH first_run AS {_outcomes(RECENT)},
second_run AS (SELECT * REPLACE (if(answer_state = 'ok', 'cache', source) AS source) FROM first_run)
SELECT 1::BIGINT AS run_no, {_SUMMARY} FROM first_run UNION ALL SELECT 2, {_SUMMARY} FROM second_run
"""

REFRESHED_RECOMMENDATIONS = f"""
SELECT rank, {KEY_COLUMNS}, {ANSWER_COLUMNS}, cache_key,
    cache_key IN (SELECT cache_key FROM recommendation_cache) AS replaced
FROM {_rank_outcomes(_outcomes("tickets", "rank <= 20", cache_applies="false"))}
"""

REPORT_AFTER_IMPORT = f"WITH grown AS (FROM ({STORE_AFTER_IMPORT}) WHERE created >= '2026-04-01') {_build_report('grown')}"
