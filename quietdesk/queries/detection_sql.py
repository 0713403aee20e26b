"""DuckDB SQL equivalents of the queries in ``detection``."""

from __future__ import annotations

from quietdesk.queries.ingest_sql import STORE_AFTER_IMPORT
from quietdesk.queries.snapshot_sql import (
    KEY_COLUMNS,
    PATTERN_ORDER,
    RECENT_MEMBERS,
    RECENT_PATTERNS,
    REVIEWED_TICKETS,
    SCORE_COLUMNS,
    members,
    patterns,
    round_to_digits,
)

_ALL_TIME_PATTERNS = patterns("tickets")
_TABLE_COLUMNS = """rank, pattern_type, account[:35] AS account, issue_type[:25] AS issue_type, ticket_count,
    unique_contacts, recurrence_rate || '/wk' AS rate,
    printf('%.1f%%', account_noise_ratio * 100) AS account_share"""

RECENT_PATTERN_TABLE = (
    f"SELECT {_TABLE_COLUMNS} FROM {RECENT_PATTERNS} WHERE rank <= 20"
)

ALL_TIME_PATTERN_TABLE = f"SELECT {_TABLE_COLUMNS} FROM {_ALL_TIME_PATTERNS}"

TOP_RECENT_PATTERNS = f"SELECT rank, {KEY_COLUMNS}, issue_type, {SCORE_COLUMNS} FROM {RECENT_PATTERNS} WHERE rank <= 20"

TOP_SIGNIFICANT_PATTERNS = f"""
SELECT rank, {KEY_COLUMNS}, ticket_count FROM {RECENT_PATTERNS} WHERE rank <= 20 AND ticket_count >= 3
"""

TOP_ALL_TIME_PATTERNS = f"SELECT rank, {KEY_COLUMNS}, issue_type, {SCORE_COLUMNS} FROM {_ALL_TIME_PATTERNS} WHERE rank <= 20"

TOP_PATTERNS_AFTER_IMPORT = f"""
WITH this_year AS (FROM ({STORE_AFTER_IMPORT}) WHERE created >= '2026-01-01')
SELECT rank, {KEY_COLUMNS}, issue_type, {SCORE_COLUMNS} FROM {patterns("this_year")} WHERE rank <= 15
"""

RECURRING_ISSUES = f"""
SELECT account, issue_type, {SCORE_COLUMNS} FROM {_ALL_TIME_PATTERNS} WHERE pattern_type = 'recurring_issue'
"""

REPEAT_CONTACTS = f"""
SELECT account, group_key AS contact, {SCORE_COLUMNS} FROM {_ALL_TIME_PATTERNS} WHERE pattern_type = 'repeat_contact'
"""

SAME_DAY_BURSTS = f"""
SELECT account, group_key::DATE AS burst_date, {SCORE_COLUMNS} FROM {_ALL_TIME_PATTERNS} WHERE pattern_type = 'same_day_burst'
"""

ALL_RECENT_PATTERNS = (
    f"SELECT {KEY_COLUMNS}, issue_type, {SCORE_COLUMNS}, rank FROM {RECENT_PATTERNS}"
)

CLUSTER_STATS = f"""
SELECT {KEY_COLUMNS}, issue_type, ticket_count, unique_contacts, cluster_age_days, recurrence_rate FROM {_ALL_TIME_PATTERNS}
"""

NOISE_RATIOS = (
    f"SELECT {KEY_COLUMNS}, ticket_count, account_noise_ratio FROM {_ALL_TIME_PATTERNS}"
)

MEMBERS = f"""
SELECT {KEY_COLUMNS}, ticket_number, row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY created, ticket_number) AS position,
    title, description, resources, created, issue_type AS ticket_issue_type, sub_issue_type
FROM {RECENT_MEMBERS}
"""

BREAKDOWN = f"""
SELECT {KEY_COLUMNS}, if(pattern_type = 'recurring_issue', sub_issue_type, issue_type) AS label,
    count(*) AS label_count, row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY label_count DESC, label) AS position
FROM {RECENT_MEMBERS} GROUP BY {KEY_COLUMNS}, label
"""

HISTORY_COUNTS = """
SELECT account, issue_type, count(*) AS all_time_count, min(created)::DATE AS first_seen,
    count(*) FILTER (created >= '2026-04-01') AS recent_count,
    count(*) FILTER (created >= '2026-03-02' AND created < '2026-04-01') AS prior_count
FROM (
    SELECT account, issue_type, created FROM tickets WHERE issue_type NOT IN ('', '(multiple)')
    UNION ALL SELECT account, '(multiple)', created FROM tickets
) GROUP BY ALL
"""

TRENDS = f"""
SELECT account, issue_type, recent_count, prior_count,
    {round_to_digits("(recent_count - prior_count) / nullif(prior_count, 0) * 100", 1)} AS trend_pct,
    CASE WHEN prior_count = 0 THEN 'NEW' WHEN trend_pct > 10 THEN 'INCREASING'
        WHEN trend_pct < -10 THEN 'DECREASING' ELSE 'STABLE' END AS trend,
    CASE trend WHEN 'NEW' THEN 'No data in prior period (new or recently emerged pattern)'
        WHEN 'INCREASING' THEN printf('+%.1f%% vs prior 30-day period (INCREASING)', trend_pct)
        ELSE printf('%.1f%% vs prior period (%s)', trend_pct, trend) END AS trend_label
FROM ({HISTORY_COUNTS})
"""

PATTERNS_WITH_HISTORY = f"""
SELECT {KEY_COLUMNS}, ticket_count, all_time_count, first_seen, recent_count, prior_count, trend
FROM {RECENT_PATTERNS}
JOIN ({HISTORY_COUNTS}) USING (account, issue_type)
JOIN ({TRENDS}) USING (account, issue_type, recent_count, prior_count)
WHERE ticket_count >= 3
"""

TOP_PATTERNS_PER_ACCOUNT = f"""
SELECT account, row_number() OVER of_account AS rank, pattern_type, group_key, {SCORE_COLUMNS}, trend
FROM {RECENT_PATTERNS} JOIN ({TRENDS}) USING (account, issue_type)
WINDOW of_account AS (PARTITION BY account ORDER BY {PATTERN_ORDER})
QUALIFY row_number() OVER of_account <= 20
"""

PATTERN_HISTORY = f"""
WITH reviewed AS (
    SELECT *, count(*) OVER (PARTITION BY review_date, account) AS account_ticket_count
    FROM {REVIEWED_TICKETS} WHERE review_date <= '2026-05-01'
)
SELECT review_date, {KEY_COLUMNS}, ticket_count, count(DISTINCT resources) AS unique_contacts, account_ticket_count
FROM {members("reviewed", per="review_date,")} GROUP BY ALL
"""

LIFECYCLES = f"""
WITH sightings AS (
    SELECT *, review_date - lag(review_date) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY review_date) > 14 AS after_break
    FROM ({PATTERN_HISTORY}) WHERE pattern_type <> 'same_day_burst'
),
streaks AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY review_date) AS streak
    FROM sightings
)
SELECT {KEY_COLUMNS}, min(review_date) AS first_review, max(review_date) AS last_review, count(*) AS times_detected,
    max(ticket_count) AS peak_count, max(streak_length) AS longest_streak,
    CASE WHEN last_review < '2026-05-01' THEN 'likely_resolved' WHEN times_detected = 1 THEN 'new'
        WHEN bool_or(review_date = '2026-04-17') THEN 'ongoing' ELSE 'returned' END AS state
FROM (SELECT *, count(*) OVER (PARTITION BY {KEY_COLUMNS}, streak) AS streak_length FROM streaks)
GROUP BY {KEY_COLUMNS}
"""
