"""Column lists and schemas of the inputs and published outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, BooleanType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

# --- Applications -----------------------------------------------------------------------

#: The 14 intake fields with their declared types, in file order.
APPLICATION_FIELDS: list[tuple[str, str]] = [
    ("application_id", "string"),
    ("event_time", "string"),
    ("customer_id", "string"),
    ("region_code", "string"),
    ("product_type", "string"),
    ("requested_amount", "int"),
    ("term_months", "int"),
    ("credit_score", "int"),
    ("risk_level", "string"),
    ("decision_status", "string"),
    ("approved_amount", "int"),
    ("channel", "string"),
    ("employee_review_flag", "boolean"),
    ("processing_time_sec", "int"),
]
APPLICATION_COLUMNS = [name for name, _ in APPLICATION_FIELDS]

#: Columns added by enrichment, after the 14 fields.
ENRICHED_EXTRA_COLUMNS = [
    "event_ts", "event_date", "event_month", "is_approved", "is_rejected", "is_manual_review",
    "approval_rate_amount",
]
ENRICHED_COLUMNS = APPLICATION_COLUMNS + ENRICHED_EXTRA_COLUMNS

#: Where each raw intake line came from.
LINEAGE_COLUMNS = ["source_file", "line_no"]

#: The intake file as text: every field a string, so that typing is the job's work.
RAW_APPLICATION_SCHEMA = StructType([StructField(n, StringType()) for n in APPLICATION_COLUMNS])

DAILY_KEYS = ["event_date", "region_code", "product_type", "risk_level", "decision_status"]
MONTHLY_KEYS = ["event_month", "region_code", "product_type"]

# --- Calls ------------------------------------------------------------------------------

CALL_FIELDS: list[tuple[str, str]] = [
    ("call_id", "string"),
    ("call_time", "string"),
    ("client_id", "string"),
    ("region_code", "string"),
    ("campaign_type", "string"),
    ("call_status", "string"),
    ("client_response", "string"),
    ("duration_sec", "bigint"),
    ("follow_up_required", "boolean"),
]
CALL_COLUMNS = [name for name, _ in CALL_FIELDS]
CALL_LINEAGE_COLUMNS = ["export_file", "line_no"]
RAW_CALL_SCHEMA = StructType([StructField(n, StringType()) for n in CALL_COLUMNS])
CALL_TABLE_SCHEMA = StructType([
    StructField(name, {"string": StringType(), "bigint": LongType(), "boolean": BooleanType()}[t])
    for name, t in CALL_FIELDS
])

#: Largest duration an unsigned 32-bit column holds.
UINT32_MAX = 4294967295

# --- Loan events ------------------------------------------------------------------------

#: Event fields after parsing, under their flat names.
EVENT_FIELD_COLUMNS = [
    "application_id", "customer_id", "region_code", "loan_amount", "term_months", "score",
    "risk_level", "decision_status", "submitted_ts",
]

#: The published flat event row (one per attached document).
FLAT_EVENT_COLUMNS = [
    "application_id", "customer_id", "region_code", "loan_amount", "term_months", "score",
    "risk_level", "document_type", "document_status", "decision_status", "submitted_ts",
]
EVENT_SUMMARY_KEYS = ["region_code", "risk_level", "decision_status"]

#: A topic snapshot as a consumer sees it.
TOPIC_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("msg_key", BinaryType()),
    StructField("msg_value", BinaryType()),
    StructField("broker_ts", TimestampType()),
    StructField("ts_type", IntegerType()),
])

DEFAULT_TOPIC = "loan-applications"
