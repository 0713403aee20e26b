"""DuckDB SQL equivalents of the queries in ``overlaps``."""

from __future__ import annotations

from quietdesk.queries.snapshot_sql import KEY_COLUMNS, RECENT, SIGNIFICANT_MEMBERS

PATTERN_OVERLAP = f"""
WITH significant AS {SIGNIFICANT_MEMBERS}
SELECT a.account, a.pattern_type AS type_a, a.group_key AS key_a, b.pattern_type AS type_b,
    b.group_key AS key_b, a.ticket_count AS count_a, b.ticket_count AS count_b, count(*) AS shared_count,
    shared_count / (count_a + count_b - shared_count) AS jaccard
FROM significant a JOIN significant b ON a.ticket_number = b.ticket_number AND a.pattern_type < b.pattern_type
GROUP BY a.account, type_a, key_a, type_b, key_b, count_a, count_b
"""

NOISE_PROFILES = f"""
SELECT account, count(DISTINCT ticket_number) AS ticket_count,
    count(DISTINCT pattern_type || group_key) AS pattern_count,
    count(*) FILTER (pattern_type = 'recurring_issue') AS recurring_tickets,
    count(*) FILTER (pattern_type = 'repeat_contact') AS contact_tickets,
    count(*) FILTER (pattern_type = 'same_day_burst') AS burst_tickets,
    count(DISTINCT ticket_number) FILTER (pattern_type IS NOT NULL) AS covered_tickets,
    covered_tickets / count(DISTINCT ticket_number) AS covered_share
FROM {RECENT} LEFT JOIN {SIGNIFICANT_MEMBERS} USING (account, ticket_number)
GROUP BY account
"""

PATTERN_FAMILIES = f"""
WITH RECURSIVE significant AS (
    SELECT *, dense_rank() OVER (ORDER BY ticket_count DESC, {KEY_COLUMNS}) AS pattern FROM {SIGNIFICANT_MEMBERS}
),
links AS (
    SELECT a.pattern, b.pattern AS linked FROM significant a JOIN significant b USING (ticket_number)
    GROUP BY ALL HAVING 2 * count(*) >= min(least(a.ticket_count, b.ticket_count))
),
chains AS (FROM links UNION SELECT c.pattern, l.linked FROM chains c JOIN links l ON l.pattern = c.linked),
labelled AS (
    FROM significant JOIN (SELECT pattern, min(linked) AS family FROM chains GROUP BY ALL) USING (pattern)
),
families AS (
    SELECT family, arg_min(pattern_type, pattern) AS lead_type, arg_min(group_key, pattern) AS lead_key,
        count(DISTINCT pattern) AS family_patterns, count(DISTINCT ticket_number) AS family_tickets
    FROM labelled GROUP BY family
)
SELECT DISTINCT {KEY_COLUMNS}, lead_type, lead_key, family_patterns, family_tickets
FROM labelled JOIN families USING (family)
"""

# Pair each ticket with all of its earlier near-duplicates.
TICKET_MATCHES = r"""
WITH worded AS (
    SELECT *, regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+') AS words FROM tickets
    WHERE created IS NOT NULL AND len(words) >= 10
),
shingled AS (
    SELECT ticket_number, account, created, list_distinct(list_transform(
        range(1, len(words) - 1), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingles
    FROM worded
),
held AS (SELECT * EXCLUDE (shingles), len(shingles) AS size, unnest(shingles) AS shingle FROM shingled)
SELECT a.ticket_number, account, b.ticket_number AS duplicate_of,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM held a JOIN held b USING (account, shingle)
WHERE (b.created, b.ticket_number) < (a.created, a.ticket_number) AND a.created <= b.created + INTERVAL 168 HOUR
GROUP BY a.ticket_number, account, duplicate_of, a.size, b.size HAVING similarity >= 0.8
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE matches AS ({TICKET_MATCHES}),
links AS (
    SELECT ticket_number, duplicate_of AS linked FROM matches
    UNION ALL SELECT duplicate_of, ticket_number FROM matches
),
chains AS (
    FROM links UNION SELECT c.ticket_number, l.linked FROM chains c JOIN links l ON l.ticket_number = c.linked
)
SELECT c.ticket_number, account, first(linked ORDER BY created, linked) AS original_ticket,
    count(*) AS group_size
FROM chains c JOIN tickets t ON t.ticket_number = c.linked GROUP BY ALL
"""
