"""Outbound call records: typing, the keyed load with its violations, checks and reports.

The keyed table takes a row when its ``call_id`` is present and unique and its duration
fits an unsigned 32-bit column. Uniqueness is decided from per-key counts (a partial
aggregate) joined back to the rows, never by collecting a key's rows into one task; a
skewed key is split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions import (
    blank_to_null, exact_double_mean, hour_of_day, parse_bool, parse_int64, parse_timestamp,
)
from loanlake.operators.generic import greatest_rows
from loanlake.operators.ordered import in_blocks, with_neighbour
from loanlake.schemas import CALL_COLUMNS, CALL_FIELDS, CALL_LINEAGE_COLUMNS, UINT32_MAX

CALL_STATUSES = ("answered", "missed", "busy", "failed")
ANSWERED_RESPONSES = ("interested", "not_interested", "callback", "no_answer", "wrong_number")
FOLLOW_UP_RESPONSES = ("interested", "callback")


def type_calls(raw: DataFrame, keep_raw_duration: bool = False) -> DataFrame:
    """The 9 call fields typed permissively, plus export file and line number.

    Null or empty text is null and nothing is trimmed; the duration keeps integer text
    that fits 64 bits, the follow-up flag ``true``/``false`` in any case.
    """
    cols = []
    for name, kind in CALL_FIELDS:
        text = blank_to_null(F.col(name))
        if kind == "bigint":
            text = parse_int64(text)
        elif kind == "boolean":
            text = parse_bool(text)
        cols.append(text.alias(name))
    if keep_raw_duration:
        cols.append(F.col("duration_sec").alias("duration_text"))
    return raw.select(*cols, *CALL_LINEAGE_COLUMNS)


def _join_key() -> F.Column:
    """The call id, or for a row without one a per-row marker that can match no call id
    (a NUL character and the row's unique id): rows without a key then spread over the
    join's tasks instead of all hashing to the partition of null."""
    return F.coalesce(F.col("call_id"),
                      F.concat(F.lit("\u0000"), F.monotonically_increasing_id().cast("string")))


def with_load_reason(typed_with_text: DataFrame) -> DataFrame:
    """Attach the reason a row is refused by the keyed load (null when it loads).

    Reads the typed rows twice: for the repeated keys, and for the rows themselves.
    """
    keyed = typed_with_text.filter(F.col("call_id").isNotNull())
    repeated = (keyed.groupBy("call_id").agg(F.count(F.lit(1)).alias("_rows"))
                .filter(F.col("_rows") > 1).select(F.col("call_id").alias("_key"),
                                                   F.lit(True).alias("_repeated")))
    text = F.col("duration_text")
    duration_ok = (text.isNull() | (text == F.lit(""))
                   | F.col("duration_sec").between(F.lit(0), F.lit(UINT32_MAX)))
    reason = (F.when(F.col("call_id").isNull(), F.lit("null_key"))
              .when(F.col("_repeated"), F.lit("repeated_key"))
              .when(~F.coalesce(duration_ok, F.lit(False)), F.lit("bad_duration")))
    rows = typed_with_text.withColumn("_key", _join_key())
    return (rows.join(repeated, "_key", "left")
            .withColumn("reason", reason).drop("_repeated", "_key"))


def keyed_load_with_reasons(raw: DataFrame) -> DataFrame:
    """Typed call rows with ``duration_text`` and the refusal ``reason`` of each."""
    return with_load_reason(type_calls(raw, keep_raw_duration=True))


def keyed_calls(with_reasons: DataFrame) -> DataFrame:
    """The rows that load into the keyed table: 9 columns, ``call_id`` unique."""
    return with_reasons.filter(F.col("reason").isNull()).select(*CALL_COLUMNS)


def key_violations(with_reasons: DataFrame) -> DataFrame:
    """The refused rows with the raw duration text, lineage and reason."""
    return with_reasons.filter(F.col("reason").isNotNull()).select(
        *CALL_COLUMNS, "duration_text", *CALL_LINEAGE_COLUMNS, "reason")


def row_count(calls: DataFrame) -> DataFrame:
    """One row: ``row_count`` of the keyed table."""
    return calls.agg(F.count(F.lit(1)).alias("row_count"))


def calls_by_region_campaign(calls: DataFrame) -> DataFrame:
    """Calls and their unrounded mean duration per region and campaign."""
    return calls.groupBy("region_code", "campaign_type").agg(
        F.count(F.lit(1)).alias("calls_count"),
        exact_double_mean("duration_sec").alias("avg_duration_sec"),
    )


def top_call_groups(stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` groups with most calls; ties by region then campaign, nulls first."""
    return stats.orderBy(F.col("calls_count").desc(), F.col("region_code").asc_nulls_first(),
                         F.col("campaign_type").asc_nulls_first()).limit(k)


def calls_sample(calls: DataFrame, n: int = 10) -> DataFrame:
    """A repeatable peek: the ``n`` rows with the smallest call id."""
    return calls.orderBy(F.col("call_id").asc()).limit(n)


def latest_calls_by_key(typed: DataFrame) -> DataFrame:
    """One row per call id from the latest export (greatest file name, then line)."""
    rows = typed.filter(F.col("call_id").isNotNull()).select(*CALL_COLUMNS, *CALL_LINEAGE_COLUMNS)
    return greatest_rows(rows, ["call_id"], CALL_LINEAGE_COLUMNS)


def outcome_inconsistencies(calls: DataFrame) -> DataFrame:
    """Calls whose response, follow-up flag or duration break the call-status rules."""
    status, resp = F.col("call_status"), F.col("client_response")
    dur, follow = F.col("duration_sec"), F.col("follow_up_required")
    answered = status == F.lit("answered")
    status_ok = status.isin(*CALL_STATUSES)
    response_ok = F.when(answered, resp.isin(*ANSWERED_RESPONSES)).otherwise(
        F.when(status.isNotNull(), resp == F.lit("no_answer")))
    duration_ok = F.when(answered, dur.between(20, 900)).otherwise(
        F.when(status.isNotNull(), dur.between(0, 25)))
    follow_ok = follow == resp.isin(*FOLLOW_UP_RESPONSES)
    failed = F.array_compact(F.array(
        F.when(~F.coalesce(duration_ok, F.lit(False)), F.lit("duration")),
        F.when(~F.coalesce(follow_ok, F.lit(False)), F.lit("follow_up")),
        F.when(~F.coalesce(response_ok, F.lit(False)), F.lit("response")),
        F.when(~F.coalesce(status_ok, F.lit(False)), F.lit("status")),
    ))
    return (calls.select("call_id", "call_status", "client_response", failed.alias("failed_rules"))
            .filter(F.size("failed_rules") > 0))


def clients_due_follow_up(calls: DataFrame) -> DataFrame:
    """Clients whose latest call (by parsed time, then call id) asks for a follow-up."""
    ts = parse_timestamp("call_time")
    last = F.max(F.when(ts.isNotNull(), F.struct(
        ts.alias("ts"), F.col("call_id").alias("call_id"), F.col("campaign_type"),
        F.col("client_response"), F.col("follow_up_required"))))
    per_client = (calls.filter(F.col("client_id").isNotNull()).groupBy("client_id")
                  .agg(last.alias("last"), F.count(F.lit(1)).alias("calls_count")))
    return (per_client.filter(F.col("last.follow_up_required"))
            .select("client_id", F.col("last.call_id").alias("last_call_id"),
                    F.col("last.ts").alias("last_call_ts"),
                    F.col("last.campaign_type").alias("campaign_type"),
                    F.col("last.client_response").alias("client_response"), "calls_count"))


def follow_up_next_call(calls: DataFrame) -> DataFrame:
    """Every call that asks for a follow-up, with the client's next call and the wait for it.

    Calls without a client or a valid time are left out. Calls of a client at the same time
    follow each other by call id.
    """
    timed = calls.withColumn("call_ts", parse_timestamp("call_time")).where("client_id is not null and call_ts is not null")
    order = ["call_ts", "call_id"]
    blocks = in_blocks(timed.select("client_id", *order, "campaign_type", "call_status", "client_response", "follow_up_required"),
                       "client_id", order)
    seen = with_neighbour(blocks, "client_id", order, [*order, "call_status", "client_response"], "next")
    return seen.where("follow_up_required").select(
        "call_id", "client_id", "campaign_type", "call_ts",
        *[F.col(f"next.{c}").alias(f"next_{c}") for c in ("call_id", "call_ts", "call_status", "client_response")],
        (F.col("next.call_ts").cast("long") - F.col("call_ts").cast("long")).alias("wait_sec"))


def call_status_by_client(calls: DataFrame) -> DataFrame:
    """Per client: calls by status and total talk time."""
    status = F.col("call_status")
    return calls.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("calls_count"),
        *[F.count_if(status == F.lit(s)).alias(f"{s}_count") for s in CALL_STATUSES],
        F.sum("duration_sec").alias("duration_sum"),
    )


def answer_rate_by_hour(calls: DataFrame) -> DataFrame:
    """Answered share of calls per region and hour of day (strictly parsed times only)."""
    ts = parse_timestamp("call_time")
    return (calls.select("region_code", "call_status", hour_of_day(ts).alias("hour_of_day"))
            .filter(F.col("hour_of_day").isNotNull())
            .groupBy("region_code", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("calls_count"),
                 F.count_if(F.col("call_status") == F.lit("answered")).alias("answered_count"))
            .withColumn("answer_rate", F.col("answered_count") / F.col("calls_count")))


def approx_call_duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile duration per campaign over answered calls."""
    rows = calls.filter((F.col("call_status") == F.lit("answered")) & F.col("duration_sec").isNotNull())
    return (rows.groupBy("campaign_type")
            .agg(F.count(F.lit(1)).alias("calls_count"),
                 F.percentile_approx("duration_sec", [0.5, 0.95], accuracy).alias("q"))
            .select("campaign_type", "calls_count",
                    F.col("q")[0].cast("bigint").alias("p50_sec"),
                    F.col("q")[1].cast("bigint").alias("p95_sec")))


def campaign_conversion(calls: DataFrame) -> DataFrame:
    """Per campaign and region: calls, answered calls, answered calls asking for a
    follow-up, and that follow-up share of answered calls (null when none answered)."""
    answered = F.col("call_status") == F.lit("answered")
    counts = calls.groupBy("campaign_type", "region_code").agg(
        F.count(F.lit(1)).alias("calls_count"),
        F.count_if(answered).alias("answered_count"),
        F.count_if(answered & F.col("follow_up_required")).alias("follow_up_count"),
    )
    rate = F.when(F.col("answered_count") > 0, F.col("follow_up_count") / F.col("answered_count"))
    return counts.withColumn("follow_up_rate", rate)
