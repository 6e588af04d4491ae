"""Synthetic lending tables generated by Spark, sized by row count.

Every random draw of row ``id`` is taken from the first 8 hex digits of
``md5('<seed>:<field>:<id>')``, so a table depends only on its seed and row count,
never on how many partitions generate it, and each executor generates its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.decisions import risk_band
from loanlake.functions.events import encode_event

# Value domains of the generated tables.
REGIONS = ["DE-HE", "DE-BE", "DE-BY", "DE-HH", "DE-NW", "DE-SN", "DE-ST", "DE-TH"]
PRODUCTS = ["cash_loan", "credit_card", "mortgage", "car_loan", "bnpl"]
DECISIONS = ["approved", "rejected", "manual_review"]
DECISION_WEIGHTS = [55, 25, 20]
TERMS = [6, 12, 18, 24, 36, 48, 60]
CHANNELS = ["mobile", "web", "office", "partner_api"]
CAMPAIGNS = ["credit_card_offer", "cash_loan", "mortgage", "car_loan", "deposit", "insurance"]
CALL_STATUSES = ["answered", "missed", "busy", "failed"]
CALL_STATUS_WEIGHTS = [72, 15, 8, 5]
ANSWERED_RESPONSES = ["interested", "not_interested", "callback", "no_answer", "wrong_number"]
DOCUMENT_TYPES = ["passport", "income_statement", "employment_contract", "bank_statement"]
DOCUMENT_STATUSES = ["verified", "rejected", "pending"]

#: Start of the generated period and its length in seconds (45 days).
PERIOD_START = "2026-05-01 00:00:00"
CALLS_START = "2026-05-01 08:00:00"
PERIOD_SECONDS = 3_888_000


def draw(seed: int, field: str, row_id: Column, *more: Column) -> Column:
    """A uniform integer in [0, 2^32) for ``field`` of row ``row_id`` (and sub-keys)."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string"),
                      *[m.cast("string") for m in more])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def _pick(values: list, d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (d % F.lit(len(values)) + 1).cast("int"))


def uniform_int(seed: int, field: str, row_id: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high]."""
    return (F.lit(low) + draw(seed, field, row_id) % F.lit(high - low + 1)).cast("int")


def uniform_unit(seed: int, field: str, row_id: Column) -> Column:
    """A uniform double in [0, 1)."""
    return draw(seed, field, row_id).cast("double") / F.lit(float(2 ** 32))


def choice(seed: int, field: str, row_id: Column, values: list, weights: list[int] | None = None) -> Column:
    """One of ``values``, uniformly or by integer ``weights``."""
    if weights is None:
        return _pick(values, draw(seed, field, row_id))
    total = sum(weights)
    pick = draw(seed, field, row_id) % F.lit(total)
    out, bound = None, 0
    for value, weight in zip(values, weights):
        bound += weight
        out = (F.when(pick < bound, F.lit(value)) if out is None else out.when(pick < bound, F.lit(value)))
    return out


def format_id(prefix: str, n: Column, width: int | None = None) -> Column:
    """Prefix plus a number, zero-padded to ``width`` digits (longer numbers are kept whole)."""
    return F.format_string(f"{prefix}%0{width}d" if width else f"{prefix}%d", n.cast("bigint"))


def offset_time_text(start: str, seconds: Column, iso: bool = False) -> Column:
    """``start`` plus ``seconds`` as 'yyyy-MM-dd HH:mm:ss' text, or ISO-8601 with 'Z'."""
    ts = F.to_timestamp(F.lit(start)) + F.make_dt_interval(secs=seconds.cast("int"))
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'" if iso else "yyyy-MM-dd HH:mm:ss")


def decision_outcome(decision: Column, requested: Column, fraction: Column) -> dict[str, Column]:
    """Approved amount (the request, 0, or a truncated fraction of it for manual review)
    and the review flag, from a decision."""
    approved = (F.when(decision == "approved", requested).when(decision == "rejected", F.lit(0))
                .otherwise(F.floor(requested * fraction).cast("int")))
    return {"approved_amount": approved.cast("int"),
            "employee_review_flag": decision == F.lit("manual_review")}


def call_outcome(status: Column, answered_response: Column) -> dict[str, Column]:
    """Unanswered calls get 'no_answer'; a follow-up is due for interested and callback."""
    response = F.when(status == "answered", answered_response).otherwise(F.lit("no_answer"))
    return {"client_response": response,
            "follow_up_required": response.isin("interested", "callback")}


def _ids(spark: SparkSession, rows: int, partitions: int | None) -> DataFrame:
    return spark.range(0, rows, 1, partitions or spark.sparkContext.defaultParallelism)


def synth_applications(spark: SparkSession, rows: int, seed: int = 43,
                       partitions: int | None = None) -> DataFrame:
    """Loan applications with the 14 intake fields, typed."""
    i = F.col("id")
    requested = (F.lit(1000) + F.lit(500) * uniform_int(seed, "amount", i, 0, 157)).cast("int")
    score = uniform_int(seed, "score", i, 300, 850)
    decision = choice(seed, "decision", i, DECISIONS, DECISION_WEIGHTS)
    outcome = decision_outcome(decision, requested, F.lit(0.3) + F.lit(0.5) * uniform_unit(seed, "fraction", i))
    return _ids(spark, rows, partitions).select(
        format_id("app_202605_", i + 1, 9).alias("application_id"),
        offset_time_text(PERIOD_START, uniform_int(seed, "time", i, 0, PERIOD_SECONDS)).alias("event_time"),
        format_id("cust_", uniform_int(seed, "customer", i, 10000, 999999)).alias("customer_id"),
        choice(seed, "region", i, REGIONS).alias("region_code"),
        choice(seed, "product", i, PRODUCTS).alias("product_type"),
        requested.alias("requested_amount"),
        choice(seed, "term", i, TERMS).cast("int").alias("term_months"),
        score.alias("credit_score"),
        risk_band(score).alias("risk_level"),
        decision.alias("decision_status"),
        outcome["approved_amount"].alias("approved_amount"),
        choice(seed, "channel", i, CHANNELS).alias("channel"),
        outcome["employee_review_flag"].alias("employee_review_flag"),
        uniform_int(seed, "processing", i, 3, 600).alias("processing_time_sec"),
    )


def synth_calls(spark: SparkSession, rows: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Outbound calls whose response and duration depend on a weighted status."""
    i = F.col("id")
    status = choice(seed, "status", i, CALL_STATUSES, CALL_STATUS_WEIGHTS)
    outcome = call_outcome(status, choice(seed, "response", i, ANSWERED_RESPONSES))
    duration = F.when(status == "answered", uniform_int(seed, "talk", i, 20, 900)).otherwise(
        uniform_int(seed, "ring", i, 0, 25))
    return _ids(spark, rows, partitions).select(
        format_id("call_202605_", i + 1, 9).alias("call_id"),
        offset_time_text(CALLS_START, uniform_int(seed, "time", i, 0, PERIOD_SECONDS)).alias("call_time"),
        format_id("client_", uniform_int(seed, "client", i, 1000, 999999)).alias("client_id"),
        choice(seed, "region", i, REGIONS).alias("region_code"),
        choice(seed, "campaign", i, CAMPAIGNS).alias("campaign_type"),
        status.alias("call_status"),
        outcome["client_response"].alias("client_response"),
        duration.cast("bigint").alias("duration_sec"),
        outcome["follow_up_required"].alias("follow_up_required"),
    )


def synth_loan_events(spark: SparkSession, rows: int, seed: int = 44,
                      partitions: int | None = None) -> DataFrame:
    """Nested loan events with one to three documents each, plus their JSON text."""
    i = F.col("id")
    score = uniform_int(seed, "score", i, 300, 850)
    n_docs = uniform_int(seed, "documents", i, 1, 3)
    docs = F.transform(F.sequence(F.lit(1), n_docs), lambda k: F.struct(
        _pick(DOCUMENT_TYPES, draw(seed, "doc_type", i, k)).alias("type"),
        _pick(DOCUMENT_STATUSES, draw(seed, "doc_status", i, k)).alias("status")))
    events = _ids(spark, rows, partitions).select(
        format_id("loan_", i + 1, 9).alias("application_id"),
        format_id("cust_", uniform_int(seed, "customer", i, 10000, 999999)).alias("customer_id"),
        choice(seed, "region", i, REGIONS).alias("region"),
        (F.lit(1000) + F.lit(500) * uniform_int(seed, "amount", i, 0, 157)).cast("int").alias("amount"),
        choice(seed, "term", i, TERMS).cast("int").alias("term_months"),
        score.alias("score"), risk_band(score).alias("risk_level"),
        docs.alias("documents"),
        choice(seed, "decision", i, DECISIONS).alias("decision_status"),
        F.to_timestamp(offset_time_text(PERIOD_START, uniform_int(seed, "time", i, 0, PERIOD_SECONDS))).alias("submitted_ts"),
    )
    return events.withColumn("value_text", encode_event(
        F.col("application_id"), F.col("customer_id"), F.col("region"), F.col("amount"),
        F.col("term_months"), F.col("score"), F.col("risk_level"), F.col("documents"),
        F.col("decision_status"), F.col("submitted_ts")))
