"""Column names and table schemas shared across jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Required ticket export headers, mapped to their column names.
EXPORT_HEADERS = {
    "Ticket Number": "ticket_number",
    "Title": "title",
    "Description": "description",
    "Account": "account",
    "Resources": "resources",
    "Status": "status",
    "Created": "created",
    "Total Hours Worked": "total_hours",
    "Billed Hours": "billed_hours",
    "Sub-Issue Type": "sub_issue_type",
    "Issue Type": "issue_type",
}
TICKET_FIELDS = tuple(EXPORT_HEADERS.values())

# Pattern types in tie-break order (which is also alphabetical).
RECURRING_ISSUE = "recurring_issue"
REPEAT_CONTACT = "repeat_contact"
SAME_DAY_BURST = "same_day_burst"
PATTERN_TYPES = (RECURRING_ISSUE, REPEAT_CONTACT, SAME_DAY_BURST)

# Placeholder issue type for a pattern or history scope that spans multiple issue types.
MULTIPLE_ISSUES = "(multiple)"

# Composite key of a pattern. ``group_key`` is the issue type, contact or ISO date shared by its tickets.
PATTERN_KEY = ("pattern_type", "account", "group_key")
PATTERN_KEY_SCHEMA = schema(**dict.fromkeys(PATTERN_KEY, STRING))

RAW_TICKET_SCHEMA = schema(**dict.fromkeys(TICKET_FIELDS, STRING))

TICKET_SCHEMA = schema(
    ticket_number=STRING,
    title=STRING,
    description=STRING,
    account=STRING,
    resources=STRING,
    status=STRING,
    created=TIMESTAMP_NTZ,
    total_hours=DOUBLE,
    billed_hours=DOUBLE,
    sub_issue_type=STRING,
    issue_type=STRING,
)

STORED_TICKET_SCHEMA = schema(TICKET_SCHEMA, imported_at=TIMESTAMP_NTZ)

# The ticket store's partition column: the month of ``created`` as YYYYMM, or 0 if ``created`` is null.
CREATED_MONTH = "created_month"

EXPORT_FILE_SCHEMA = schema(
    file_id=LONG, file_name=STRING, exported_at=TIMESTAMP_NTZ, content=STRING
)

EXPORT_ROW_SCHEMA = schema(
    schema(export_id=LONG, row_no=LONG, exported_at=TIMESTAMP_NTZ), RAW_TICKET_SCHEMA
)

ANSWER_SCHEMA = schema(
    pattern_summary=STRING,
    root_cause=STRING,
    recommendation_type=STRING,
    recommended_action=STRING,
    estimated_monthly_tickets_prevented=LONG,
    priority=STRING,
)
ANSWER_FIELDS = tuple(ANSWER_SCHEMA.names)
IMPACT_COLUMN = "estimated_monthly_tickets_prevented"

CACHE_SCHEMA = schema(
    cache_key=STRING,
    pattern_type=STRING,
    account=STRING,
    issue_type=STRING,
    ticket_numbers=ArrayType(STRING),
    result_json=STRING,
    model=STRING,
    created_at=TIMESTAMP_NTZ,
)

REPLY_LOG_SCHEMA = schema(
    schema(reply_id=LONG, replied_at=TIMESTAMP_NTZ, model=STRING),
    PATTERN_KEY_SCHEMA,
    statuses=ArrayType(IntegerType()),
    reply=STRING,
    repair_reply=STRING,
)
