"""DuckDB SQL equivalents of the queries in ``caching``."""

from __future__ import annotations

from quietdesk.queries.prompting_sql import FRESH_ANSWERS
from quietdesk.queries.snapshot_sql import (
    CACHED_ANSWERS,
    KEY_COLUMNS,
    RECENT_MEMBERS,
    RECENT_PATTERNS,
    fingerprint,
    patterns,
)

_CANDIDATES = f"""(
    SELECT *, {fingerprint("'stub-1'")} AS cache_key FROM {RECENT_PATTERNS} WHERE ticket_count >= 3
)"""
_REUSABLE_ANSWERS = f"(FROM {CACHED_ANSWERS} WHERE answer_state = 'ok')"

STORE_STATUS = """
SELECT (SELECT count(*) FROM tickets) AS ticket_count,
    (SELECT count(*) FROM recommendation_cache) AS cached_recommendations
"""

CLEARED_CACHE_COUNTS = """
SELECT count(*) AS removed_count, 0::BIGINT AS cache_count_after,
    (SELECT count(*) FROM tickets) AS ticket_count_after
FROM recommendation_cache
"""

FINGERPRINTS = f"""SELECT {KEY_COLUMNS}, {fingerprint("'stub-3'")} AS cache_key FROM {RECENT_PATTERNS}"""

CACHE_STATES = f"""
SELECT p.pattern_type, p.account, group_key, cache_key,
    CASE WHEN answer_state IS NULL THEN 'absent' WHEN answer_state = 'ok' THEN 'hit' ELSE 'unusable' END
        AS cache_state,
    if(answer_state = 'ok', result_json, NULL) AS result_json
FROM {_CANDIDATES} p LEFT JOIN {CACHED_ANSWERS} USING (cache_key)
"""

UPSERTED_CACHE = f"""
WITH written AS (
    SELECT cache_key, pattern_type, account, issue_type, sorted_numbers AS ticket_numbers, model,
        if(cache_key IN (SELECT cache_key FROM recommendation_cache), 'replaced', 'inserted') AS change,
        priority, json_text AS result_json
    FROM {_CANDIDATES} JOIN {FRESH_ANSWERS} USING ({KEY_COLUMNS})
)
SELECT * FROM written
UNION ALL
SELECT cache_key, pattern_type, account, issue_type, coalesce(array_to_string(ticket_numbers, ','), ''), model,
    'kept', priority, result_json
FROM {CACHED_ANSWERS} ANTI JOIN written USING (cache_key)
"""

CACHE_AUDIT = f"""
WITH models AS (SELECT DISTINCT model FROM recommendation_cache)
SELECT cache_key, model, CASE
        WHEN cache_key || model IN (SELECT {fingerprint("model")} || model FROM {RECENT_PATTERNS}, models)
            THEN 'window'
        WHEN cache_key || model IN (SELECT {fingerprint("model")} || model FROM {patterns("tickets")}, models)
            THEN 'all_time'
        ELSE 'stale' END AS reach,
    answer_state
FROM {CACHED_ANSWERS}
"""

NEAREST_ANSWERS = f"""
WITH reusable AS {_REUSABLE_ANSWERS}
SELECT {KEY_COLUMNS}, e.cache_key, len(list_intersect(numbers, ticket_numbers)) AS shared_count,
    shared_count / len(list_distinct(numbers || ticket_numbers)) AS jaccard
FROM (FROM {_CANDIDATES} ANTI JOIN reusable USING (cache_key)) JOIN reusable e USING (pattern_type, account)
WHERE shared_count > 0
QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY jaccard DESC, created_at DESC, e.cache_key) = 1
"""

NET_IMPACTS = f"""
WITH hits AS (
    SELECT p.pattern_type, p.account, group_key, greatest(estimated_monthly_tickets_prevented, 0) AS impact
    FROM {_CANDIDATES} p JOIN {_REUSABLE_ANSWERS} USING (cache_key)
),
shares AS (
    SELECT account, ticket_number, max(impact / ticket_count) AS share
    FROM hits JOIN {RECENT_MEMBERS} USING ({KEY_COLUMNS}) GROUP BY ALL
),
gross AS (
    SELECT account, count(*) AS recommendation_count, try_cast(sum(impact) AS BIGINT) AS gross_impact
    FROM hits GROUP BY ALL
),
net AS (SELECT account, count(*) AS covered_tickets, sum(share) AS net_impact FROM shares GROUP BY ALL)
SELECT * FROM gross JOIN net USING (account)
"""

MODEL_AGREEMENT = f"""
WITH entries AS (SELECT *, list_sort(list_distinct(ticket_numbers)) AS numbers FROM {_REUSABLE_ANSWERS})
SELECT a.model AS model_a, b.model AS model_b, pattern_type, count(*) AS pair_count,
    count(*) FILTER (a.priority = b.priority) AS same_priority_count,
    count(*) FILTER (a.recommendation_type = b.recommendation_type) AS same_type_count,
    avg(abs(a.estimated_monthly_tickets_prevented::HUGEINT - b.estimated_monthly_tickets_prevented))
        AS mean_impact_gap
FROM entries a JOIN entries b USING (pattern_type, account, issue_type, numbers)
WHERE a.model < b.model GROUP BY ALL
"""

RECOMMENDATION_OUTCOMES = """
SELECT cache_key, account, issue_type, created_at::DATE AS recommended_on,
    count(*) FILTER (created::DATE - created_at::DATE BETWEEN -30 AND -1) AS before_count,
    count(*) FILTER (created::DATE - created_at::DATE BETWEEN 0 AND 29) AS after_count,
    CASE WHEN recommended_on > '2026-04-01' THEN 'too_early' WHEN after_count < 2 THEN 'likely_resolved'
        ELSE 'still_recurring' END AS verdict
FROM recommendation_cache LEFT JOIN tickets USING (account, issue_type)
WHERE pattern_type = 'recurring_issue' GROUP BY cache_key, account, issue_type, created_at
"""
