"""Shared DuckDB SQL fragments, written for clarity rather than performance."""

from __future__ import annotations

WHITESPACE_REGEX = r"[\p{Z}\x09-\x0d\x1c-\x1f\x85]"
KEY_COLUMNS = "pattern_type, account, group_key"
PATTERN_ORDER = f"ticket_count DESC, unique_contacts DESC, {KEY_COLUMNS}"
SCORE_COLUMNS = "ticket_count, unique_contacts, cluster_age_days, recurrence_rate, account_noise_ratio"
TICKET_COLUMNS = """ticket_number, title, description, account, resources, status, created,
    total_hours, billed_hours, sub_issue_type, issue_type"""
ANSWER_COLUMNS = """pattern_summary, root_cause, recommendation_type, recommended_action,
    estimated_monthly_tickets_prevented, priority"""

RECENT = "(FROM tickets WHERE created >= '2026-04-01')"

# Generate a wide range of past and future fortnightly review dates and join each to the tickets in its window.
REVIEWED_TICKETS = """(
    SELECT review_date, tickets.*
    FROM (SELECT DATE '2026-05-01' + 14 * n::INT AS review_date FROM range(-4000, 4000) AS steps(n))
    JOIN tickets ON created >= review_date - 30 AND created < review_date
)"""


def strip_whitespace(expr: str) -> str:
    return (
        f"regexp_replace({expr}, '^{WHITESPACE_REGEX}+|{WHITESPACE_REGEX}+$', '', 'g')"
    )


def round_to_digits(expr: str, digits: int) -> str:
    return f"printf('%.{digits}f', {expr})::DOUBLE"


CONTACT = strip_whitespace("""replace(coalesce(
    list_filter(string_split(resources, ';'), lambda entry: contains(lower(entry), '(primary)'))[1],
    string_split(resources, ';')[1]), '(primary)', '')""")


def members(tickets: str, per: str = "") -> str:
    """Select each pattern's tickets, with the pattern key and ``ticket_count``. ``per`` adds grouping columns."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY {per} {KEY_COLUMNS}) AS ticket_count
        FROM (
            SELECT 'recurring_issue' AS pattern_type, issue_type AS group_key, * FROM {tickets}
            UNION ALL SELECT 'repeat_contact', {CONTACT}, * FROM {tickets}
            UNION ALL SELECT 'same_day_burst', strftime(created, '%Y-%m-%d'), * FROM {tickets}
        )
        WHERE group_key <> ''
        QUALIFY ticket_count >= if(pattern_type = 'same_day_burst', 3, 2)
    )"""


def patterns(tickets: str) -> str:
    """Select every pattern with its scores, ``rank``, chronological ticket ``numbers`` and ``sorted_numbers``."""
    return f"""(
        WITH clusters AS (
            SELECT {KEY_COLUMNS}, count(*) AS ticket_count, count(DISTINCT resources) AS unique_contacts,
                (epoch_us(max(created)) - epoch_us(min(created))) // 86400000000 AS cluster_age_days,
                list(ticket_number ORDER BY created, ticket_number) AS numbers,
                string_agg(ticket_number, ',' ORDER BY ticket_number) AS sorted_numbers
            FROM {members(tickets)} GROUP BY ALL
        )
        SELECT clusters.*,
            if(pattern_type = 'recurring_issue', group_key, '(multiple)') AS issue_type,
            {round_to_digits("ticket_count / (if(cluster_age_days < 1, 1, cluster_age_days) / 7)", 2)}
                AS recurrence_rate,
            {round_to_digits("ticket_count / total", 3)} AS account_noise_ratio,
            row_number() OVER (ORDER BY {PATTERN_ORDER}) AS rank
        FROM clusters JOIN (SELECT account, count(*) AS total FROM {tickets} GROUP BY ALL) USING (account)
    )"""


def fingerprint(model: str) -> str:
    return f"sha256(concat_ws('|', pattern_type, account, issue_type, sorted_numbers, {model}))"


def is_json_object(expr: str) -> str:
    """Build a strict JSON object check. Rejects trailing commas, NaN and Infinity, which DuckDB's parser accepts."""
    masked_json = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    return rf"""coalesce(json_valid({expr}) AND regexp_matches({expr}, '^\s*\{{')
        AND NOT regexp_matches({masked_json}, '(?i),\s*[\]}}]|nan|inf'), false)"""


def answers(relation: str, json_column: str) -> str:
    """Add ``answer_state`` and the six answer fields parsed from ``json_column`` to ``relation``."""

    def extract_field(key: str) -> str:
        return f"json_extract(document, '$.*')[-list_position(list_reverse(json_keys(document)), '{key}')]"

    def extract_string_field(key: str, default: str) -> str:
        value = f"if(json_type({extract_field(key)}) = 'VARCHAR', {extract_field(key)} ->> '$', '{default}')"
        return f"if(answer_state IN ('ok', 'empty'), {value}, NULL) AS {key}"

    return rf"""(
        WITH documents AS (SELECT *, if({is_json_object(json_column)}, {json_column}, NULL) AS document FROM {relation}),
        estimates AS (SELECT *, {extract_field("estimated_monthly_tickets_prevented")} AS estimate FROM documents),
        impacts AS (
            SELECT *, CASE
                WHEN coalesce(json_type(estimate), 'NULL') = 'NULL' THEN 0
                WHEN regexp_full_match(estimate ->> '$', ' *[+-]?\d+ *')
                    THEN try_cast(estimate ->> '$' AS BIGINT)
                WHEN json_type(estimate) = 'DOUBLE' THEN try_cast(trunc(estimate::DOUBLE) AS BIGINT)
            END AS impact
            FROM estimates
        )
        SELECT * EXCLUDE (document, estimate, impact),
            CASE WHEN document IS NULL THEN 'not_object' WHEN len(json_keys(document)) = 0 THEN 'empty'
                WHEN impact IS NULL THEN 'bad_impact' ELSE 'ok' END AS answer_state,
            {extract_string_field("pattern_summary", "")}, {extract_string_field("root_cause", "")},
            {extract_string_field("recommendation_type", "process_change")}, {extract_string_field("recommended_action", "")},
            if(document IS NULL, NULL, impact) AS estimated_monthly_tickets_prevented,
            {extract_string_field("priority", "medium")}
        FROM impacts
    )"""


RECENT_MEMBERS = members(RECENT)
RECENT_PATTERNS = patterns(RECENT)
SIGNIFICANT_MEMBERS = f"(FROM {RECENT_MEMBERS} WHERE ticket_count >= 3)"
CACHED_ANSWERS = answers("recommendation_cache", "result_json")
