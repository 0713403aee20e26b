"""DuckDB SQL equivalents of the queries in ``tickets``."""

from __future__ import annotations

from quietdesk.queries.snapshot_sql import (
    CONTACT,
    RECENT,
    TICKET_COLUMNS,
    strip_whitespace,
)


def _top_ten(column: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, {column}) AS rank, {column}, count(*) AS ticket_count
    FROM {RECENT} GROUP BY {column} QUALIFY rank <= 10
    """


RECENT_TICKETS = f"SELECT {TICKET_COLUMNS} FROM {RECENT}"

OVERVIEW = f"SELECT count(*) AS ticket_count, count(DISTINCT account) AS account_count FROM {RECENT}"

TOP_ACCOUNTS = _top_ten("account")

TOP_ISSUE_TYPES = _top_ten("issue_type")

CONTACTS = f"SELECT ticket_number, {CONTACT} AS contact FROM tickets"

EXCERPTS = f"""
SELECT ticket_number,
    '  [' || ticket_number || '] ' || title || ' | ' || issue_type || ' / ' || sub_issue_type || ' | '
        || replace(description[:250], chr(10), ' ') AS evidence_line,
    {strip_whitespace("description[:300]")} AS short_description
FROM tickets
"""

WEEKLY_TOP_ACCOUNTS = """
WITH by_issue AS (
    SELECT date_trunc('week', created)::DATE AS week_start, account, issue_type, count(*) AS n
    FROM tickets WHERE created IS NOT NULL GROUP BY ALL
),
weeks AS (
    SELECT week_start, account, sum(n)::BIGINT AS ticket_count,
        first(issue_type ORDER BY n DESC, issue_type) AS top_issue_type
    FROM by_issue GROUP BY ALL
)
SELECT w.week_start,
    row_number() OVER (PARTITION BY w.week_start ORDER BY w.ticket_count DESC, w.account) AS rank,
    w.account, w.ticket_count, coalesce(p.ticket_count, 0) AS previous_count, w.top_issue_type
FROM weeks w LEFT JOIN weeks p ON p.account = w.account AND p.week_start = w.week_start - 7
QUALIFY rank <= 3
"""

MONTHLY_ROLLUP = """
SELECT year_month, ['account_issue', 'account', 'issue', 'total'][grouping(t.account, t.issue_type) + 1] AS level,
    coalesce(t.account, '(all)') AS account, coalesce(t.issue_type, '(all)') AS issue_type,
    count(*) AS ticket_count, count(DISTINCT t.account) AS account_count
FROM (SELECT *, coalesce(strftime(created, '%Y-%m'), 'undated') AS year_month FROM tickets) t
GROUP BY year_month, CUBE (t.account, t.issue_type)
"""

SPIKES = """
WITH daily AS (
    SELECT issue_type, created::DATE AS spike_date, count(DISTINCT account) AS account_count,
        count(*) AS ticket_count
    FROM tickets WHERE created IS NOT NULL AND issue_type <> '' GROUP BY ALL
)
SELECT d.*, coalesce(sum(b.account_count), 0) / 28 AS baseline_accounts
FROM daily d LEFT JOIN daily b ON b.issue_type = d.issue_type AND d.spike_date - b.spike_date BETWEEN 1 AND 28
GROUP BY ALL HAVING d.account_count >= 3 AND d.account_count > 3 * baseline_accounts
"""

EPISODES = """
WITH gaps AS (
    SELECT *, created > lag(created) OVER (PARTITION BY account ORDER BY created) + INTERVAL 2 HOUR AS opens
    FROM tickets WHERE created IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account ORDER BY created) AS episode FROM gaps),
counted AS (SELECT *, count(*) OVER (PARTITION BY account, episode, issue_type) AS n FROM numbered)
SELECT account, min(created) AS started, max(created) AS ended, count(*) AS ticket_count,
    count(DISTINCT issue_type) AS issue_type_count, first(issue_type ORDER BY n DESC, issue_type) AS top_issue_type
FROM counted GROUP BY account, episode HAVING ticket_count >= 3
"""

NAME_VARIANTS = r"""
WITH spellings AS (
    SELECT account, regexp_replace(lower(account), '[^\p{L}\p{Nd}]', '', 'g') AS name_key,
        count(*) AS ticket_count
    FROM tickets GROUP BY account
)
SELECT account, name_key,
    first(account) OVER (PARTITION BY name_key ORDER BY ticket_count DESC, account) AS main_account,
    ticket_count, (sum(ticket_count) OVER (PARTITION BY name_key))::BIGINT AS group_ticket_count
FROM spellings WHERE name_key <> '' QUALIFY count(*) OVER (PARTITION BY name_key) >= 2
"""

# Detect NaN by casting to text, because DuckDB evaluates ``isnan`` from Parquet statistics, which exclude NaN.
HOURS_LOGGING = f"""
WITH hours AS (
    SELECT {CONTACT} AS contact, if(total_hours::TEXT LIKE '%nan', 0, total_hours) AS worked,
        if(billed_hours::TEXT LIKE '%nan', 0, billed_hours) AS billed
    FROM tickets
)
SELECT contact, count(*) AS ticket_count, count(*) FILTER (worked > 0) AS logged_count,
    logged_count / ticket_count AS logged_share, count(*) FILTER (billed > worked) AS overbilled_count,
    median(worked) FILTER (worked > 0) AS median_hours
FROM hours GROUP BY contact
"""

# Exact reference values for the sketch-based estimates.

EXACT_ISSUE_REACH = """
SELECT issue_type, coalesce(month, 'all') AS year_month, count(*) AS ticket_count,
    count(DISTINCT account) AS accounts, count(DISTINCT resources) AS contacts
FROM (SELECT *, strftime(created, '%Y-%m') AS month FROM tickets WHERE created IS NOT NULL)
GROUP BY issue_type, ROLLUP (month)
"""

EXACT_PAIR_COUNTS = """
SELECT account, issue_type, count(*) AS ticket_count FROM tickets WHERE issue_type <> '' GROUP BY ALL
"""

EXACT_RECURRENCE_GAPS = """
WITH gaps AS (
    SELECT issue_type, (epoch_us(created)
        - epoch_us(lag(created) OVER (PARTITION BY account, issue_type ORDER BY created))) // 1000000 AS gap
    FROM tickets WHERE created IS NOT NULL AND issue_type <> ''
)
SELECT issue_type, list(gap ORDER BY gap) AS gaps FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
"""
