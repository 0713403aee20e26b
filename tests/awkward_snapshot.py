"""Generate a snapshot of edge cases. All names, texts and model replies are synthetic test data."""

import csv
import hashlib
import json
import random
from collections import defaultdict
from datetime import datetime, timedelta

from quietdesk.schemas import EXPORT_HEADERS, IMPACT_COLUMN
from tests.support import format_csv, make_ticket

ACCOUNTS = [
    *["Hot Desk"] * 7,
    *[
        "",
        "Unknown",
        "(all)",
        "A|B",
        "a-b",
        "A B",
        "---",
        'Café, "Le" Coin',
        "\uff5e",
        "\U0001f600",
    ],
    "Regional Water and Drainage Authority \U0001f30a of the Northern Plain",
]
ISSUES = [
    *["Access"] * 4,
    "access",
    "",
    "(multiple)",
    "(all)",
    "Général",
    "Staff Onboarding and Offboarding",
]
SUB_ISSUES = [
    "",
    "",
    "MFA",
    "MFA",
    "\uff5e",
    "\U0001f600",
    'say "hi"',
    *(f"Sub {n}" for n in range(18)),
]
RESOURCES = [
    *[
        "",
        "Ann",
        "Ann",
        "Ann; Bob",
        "Bob; Ann (primary)",
        "Ann; Bob (Primary)",
        "; Bob",
        "Ann; (primary)",
    ],
    *[
        "\u00a0Cy\t(primary)(primary);Dee (PRIMARY)",
        "Dee (PRIMARY); Cy (primary)",
        "x\ny (primary)",
        "Access",
    ],
]
TIMESTAMPS = [
    *[
        "2026-04-01",
        "2026-03-31 23:59:59.999999",
        "2026-03-02",
        "2026-03-01 23:59:59",
        "2026-05-01",
    ],
    *[
        "2026-03-08 02:30",
        "2026-03-07 02:45",
        "2026-03-08 04:30",
        "2025-11-02 01:30",
        "2026-04-17",
    ],
    *[
        "2026-04-20 22:00",
        "2026-04-21",
        "2026-04-21 02:00:00.000001",
        "2026-05-15 09:00",
        "1969-12-31 23:00",
    ],
]
RAW_CREATED_VALUES = [
    *[
        "2026-04-24 09:15:30",
        "2026-04-24T09:15",
        " 2026-04-24 ",
        "4/24/2026 9:15 PM",
        "04/05/2026 12:00:01 AM",
    ],
    *[
        "4/5/2026 12:30 PM",
        "3/8/2026 2:30",
        "4/24/2026",
        "2/30/2026",
        "13/1/2026",
        "2026-04-24 24:00",
        "2026-4-24",
    ],
    *[
        "4/24/2026 13:00 PM",
        "2026-04-24T09:15:00Z",
        "2026-04-24 09:15:00.5",
        "0000-01-01",
        "46136.4",
        "N/A",
        None,
    ],
]
RAW_HOUR_VALUES = [
    "1.5",
    " -2 ",
    ".5",
    "5.",
    "+1e2",
    "1e999",
    "NaN",
    "Infinity",
    "1,200",
    "1:30",
    "0x1p2",
    "2d",
    "",
    None,
]
PADDINGS = ["", "", "", " ", "\t", "\u00a0", "\u3000\n", "\x1f", "\u200b"]
IMPACTS = [
    *[
        "1",
        "3",
        "3",
        "12",
        "0",
        "-4",
        "6.9",
        "-1.5",
        "2e1",
        "null",
        '"7"',
        '" +8 "',
        "1234567890123456",
    ],
    *['"about 5"', '"2.5"', '""', "true", "[3]", "9223372036854775808", "1e19"],
]
STATUSES = [
    *[[200]] * 12,
    *[
        [],
        [None, 200],
        [429, 503, 399],
        [0, 0, 0, 200],
        [500],
        [400, 200],
        [199],
        [502, 501],
        [302],
    ],
]


def tables(seed, size=700):
    """Generate the five snapshot tables as lists of rows."""
    rng = random.Random(seed)
    tickets = _generate_tickets(rng, size)
    groups = _groups(tickets) + _groups(
        t for t in tickets if t["created"] and t["created"] >= datetime(2026, 4, 1)
    )
    return {
        "tickets": tickets,
        "export_files": _generate_export_files(rng, size),
        "export_rows": [
            {
                "export_id": export_id,
                "row_no": row_no,
                "exported_at": _generate_timestamp(rng),
                **_generate_export_record(rng, size),
            }
            for export_id in (-1, 9, 10, 2**40)
            for row_no in range(1, size // 10)
        ],
        "recommendation_cache": _cache(rng, groups),
        "model_replies": _generate_replies(rng, groups),
    }


def _generate_timestamp(rng):
    if rng.random() < 0.25:
        return datetime.fromisoformat(rng.choice(TIMESTAMPS))
    return datetime(2026, 5, 1) - timedelta(
        hours=rng.randrange(24 * rng.choice([8, 30, 150]))
    )


def _make_ticket_number(index):
    return ["T", "00", "\uff5e", "\U0001f600"][index % 4] + str(index)


def _generate_description(rng):
    """Generate a description, usually a slice of one word sequence so that overlapping slices are near duplicates."""
    start = rng.randrange(12)
    length = rng.choice([9, 10, 11, 20, 20, 22, 70])
    text = rng.choice([" ", ", ", "\r\n", "_"]).join(
        f"wörd{index}" for index in range(start, start + length)
    )
    return rng.choice([text] * 5 + [text.upper(), "", "?!", " " + "\U0001f600\n" * 200])


def _generate_tickets(rng, size):
    return [
        make_ticket(
            _make_ticket_number(index),
            _generate_timestamp(rng) if index % 23 else None,
            account=rng.choice(ACCOUNTS) if index % 92 else "Never Dated",
            title=rng.choice(["", "100%s | {percent}", "Printer jams"]),
            description=_generate_description(rng),
            resources=rng.choice(RESOURCES),
            status=rng.choice(["Complete", " Open", None]),
            total_hours=rng.choice([0.0, 0.25, 1.0, -1.0, float("nan"), rng.random()]),
            billed_hours=rng.choice([0.0, 0.5, float("nan")]),
            issue_type=rng.choice(ISSUES),
            sub_issue_type=rng.choice(SUB_ISSUES),
            imported_at=_generate_timestamp(rng),
        )
        for index in range(size)
    ]


def _generate_export_record(rng, size):
    def generate_raw_value(values):
        padded = (
            rng.choice(PADDINGS)
            + rng.choice([*values, "N/A", "null"])
            + rng.choice(PADDINGS)
        )
        return None if rng.random() < 0.05 else padded

    ticket_numbers = [
        _make_ticket_number(rng.randrange(size * 9 // 10, size * 12 // 10))
    ] * 8
    return {
        "ticket_number": rng.choice(
            [*ticket_numbers, "hot", "hot", "hot ", " ", "#N/A", "", None]
        ),
        "title": generate_raw_value(
            ["#1 fault", 'a "quoted", title', "ends in \\", '"']
        ),
        "description": generate_raw_value(
            ["two\n\nlines", "\\\\share\\", '\\"', ",,,"]
        ),
        "account": generate_raw_value(ACCOUNTS),
        "resources": generate_raw_value(RESOURCES),
        "status": generate_raw_value(["Complete"]),
        "created": rng.choice(RAW_CREATED_VALUES),
        "total_hours": rng.choice(RAW_HOUR_VALUES),
        "billed_hours": rng.choice(RAW_HOUR_VALUES),
        "sub_issue_type": generate_raw_value(["PHISH", "phish", *SUB_ISSUES[:6]]),
        "issue_type": generate_raw_value(["Email", "email", *ISSUES]),
    }


def _generate_export_files(rng, size):
    def generate_csv(headers, **dialect):
        return format_csv(
            [_generate_export_record(rng, size) for _ in range(size // 30)],
            headers,
            **dialect,
        )

    required_headers = list(EXPORT_HEADERS)
    standard_csv = generate_csv(required_headers, lineterminator="\n")
    contents = [
        standard_csv,
        "",
        "\ufeff"
        + generate_csv(rng.sample(required_headers, 11), quoting=csv.QUOTE_ALL),
        "\n\r\n"
        + generate_csv(
            [f"\u00a0{name} " for name in reversed(required_headers)]
        ).removesuffix("\r\n"),
        generate_csv(
            required_headers[:3] + required_headers[4:6] + required_headers[7:]
        ),
        generate_csv([*(f"Extra {n}" for n in range(70)), *required_headers]),
        generate_csv(required_headers, delimiter=";"),
        generate_csv(required_headers)
        + '\r\n\nshort,record\n""\r\n \n'
        + "surplus," * 40
        + "\r\n"
        + standard_csv.partition("\n")[2],
        generate_csv(
            [name.lower() if name == "Title" else name for name in required_headers]
        ),
        ",".join(required_headers),
        "\ufeff",
        generate_csv(["Queue, main", "", *required_headers]),
        standard_csv,
    ]
    return [
        {
            "file_id": 3 * index - 4,
            "file_name": "export.csv",
            "exported_at": _generate_timestamp(rng),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _groups(tickets):
    """Return each account's groups of at least three tickets: by issue type, by day, and for the contact Ann."""
    groups = defaultdict(list)
    for row in tickets:
        keys = {
            "recurring_issue": row["issue_type"],
            "repeat_contact": row["resources"]
            in ("Ann", "Ann; Bob", "Bob; Ann (primary)")
            and "Ann",
            "same_day_burst": row["created"] and row["created"].date().isoformat(),
        }
        for pattern_type, key in keys.items():
            if key:
                groups[pattern_type, row["account"], key].append(row["ticket_number"])
    return [
        (*key, sorted(ticket_numbers))
        for key, ticket_numbers in groups.items()
        if len(ticket_numbers) >= 3
    ]


def _generate_answer(rng):
    fields = [
        (
            "pattern_summary",
            json.dumps(rng.choice(['Jams \u2013 "again"\n', "s", "", "},]"])),
        ),
        ("root_cause", rng.choice(['"C:\\\\"', "5", "null", '{"a": 1, "a": 2}'])),
        (
            "recommendation_type",
            json.dumps(
                rng.choice(["automation", "training", "sales_opportunity", "other"])
            ),
        ),
        ("recommended_action", rng.choice(['"Fix it"', '["one", "two"]'])),
        (IMPACT_COLUMN, rng.choice(IMPACTS)),
        *[
            ("priority", json.dumps(rng.choice(["high", "medium", "low", "High", 1])))
            for _ in range(2)
        ],
        ("nested", '{"priority": "low"}'),
    ]
    text = (
        "{"
        + ",\n".join(
            f'"{key}": {value}' for key, value in fields if rng.random() < 0.85
        )
        + "}"
    )
    malformed = [
        f"[{text}]",
        f"{text} done",
        f"{text},{text}",
        f"{text}]",
        text[:-1],
        text[:-1] + ",}",
        "null",
    ]
    return rng.choice(
        [text] * 25
        + ["{}", " { } ", "", "{'priority': 'low'}", '{"a": NaN}', *malformed]
    )


def _cache(rng, groups):
    entries = {}
    for pattern_type, account, key, ticket_numbers in rng.choices(
        groups, k=2 * len(groups)
    ):
        issue_type = key if pattern_type == "recurring_issue" else "(multiple)"
        model = rng.choice(["stub-1", "stub-2", "stub-0"])
        cached_numbers = rng.choice(
            [ticket_numbers] * 4
            + [
                ticket_numbers[1:],
                [*reversed(ticket_numbers), ticket_numbers[0], None],
                ["gone"],
                [],
            ]
        )
        key_text = "|".join(
            [
                pattern_type,
                account,
                issue_type,
                ",".join(map(str, cached_numbers)),
                model,
            ]
        )
        entries[key_text] = {
            "cache_key": hashlib.sha256(key_text.encode()).hexdigest(),
            "pattern_type": pattern_type,
            "account": account,
            "issue_type": issue_type,
            "ticket_numbers": cached_numbers,
            "result_json": _generate_answer(rng),
            "model": model,
            "created_at": _generate_timestamp(rng),
        }
    return list(entries.values())


def _generate_replies(rng, groups):
    def generate_reply():
        templates = ["%s"] * 4 + [
            "\u00a0%s\n",
            "```json\n%s\n```",
            "```\r\n%s\r \t```\n",
            "```\n%s",
            "```%s```",
        ]
        return (
            None
            if rng.random() < 0.05
            else rng.choice(templates) % _generate_answer(rng)
        )

    requests = [
        {
            "reply_id": reply_id,
            "replied_at": _generate_timestamp(rng),
            "model": rng.choice(["stub-1"] * 4 + ["stub-2"]),
            "pattern_type": pattern_type,
            "account": account,
            "group_key": key,
            "statuses": rng.choice(STATUSES),
            "reply": generate_reply(),
            "repair_reply": generate_reply(),
        }
        for reply_id, (pattern_type, account, key, _) in enumerate(
            rng.choices(groups, k=2 * len(groups))
        )
    ]
    return requests + requests[::9]
