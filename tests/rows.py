"""Builders of small raw input rows for tests. All values are made up for the tests."""

from __future__ import annotations

from loanlake.schemas import APPLICATION_COLUMNS, CALL_COLUMNS

BASE_APPLICATION = {
    "application_id": "app_202605_000000001", "event_time": "2026-05-01 10:00:00",
    "customer_id": "cust_10001", "region_code": "DE-BY", "product_type": "cash_loan",
    "requested_amount": "10000", "term_months": "12", "credit_score": "720", "risk_level": "low",
    "decision_status": "approved", "approved_amount": "10000", "channel": "web",
    "employee_review_flag": "False", "processing_time_sec": "100",
}

BASE_CALL = {
    "call_id": "call_202605_000000001", "call_time": "2026-05-01 09:00:00", "client_id": "client_1001",
    "region_code": "DE-BY", "campaign_type": "cash_loan", "call_status": "answered",
    "client_response": "interested", "duration_sec": "60", "follow_up_required": "True",
}


def application(line_no: int = 1, source_file: str = "landing/dt=2026-05-01/a.csv", **changes):
    row = {**BASE_APPLICATION, **changes}
    return tuple(row[c] for c in APPLICATION_COLUMNS) + (source_file, line_no)


def applications_frame(spark, rows):
    schema = ", ".join(f"{c} string" for c in APPLICATION_COLUMNS) + ", source_file string, line_no bigint"
    return spark.createDataFrame(rows, schema)


def call(line_no: int = 1, export_file: str = "exports/dt=2026-05-02/c.csv", **changes):
    row = {**BASE_CALL, **changes}
    return tuple(row[c] for c in CALL_COLUMNS) + (export_file, line_no)


def calls_frame(spark, rows):
    schema = ", ".join(f"{c} string" for c in CALL_COLUMNS) + ", export_file string, line_no bigint"
    return spark.createDataFrame(rows, schema)
