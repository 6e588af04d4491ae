"""Loan events from the topic: parse, flatten per document, summarise and inspect.

One message is one row until the flatten step, which emits one row per attached document
(at least one per message). All parsing is JSON-side built-ins on each row, so the work
is spread over the topic's partitions with no shuffle before the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.events import (
    computed_once, decode_value, encode_event, event_fields, parse_event_json,
)
from loanlake.operators.generic import greatest_rows
from loanlake.schemas import EVENT_FIELD_COLUMNS, EVENT_SUMMARY_KEYS, FLAT_EVENT_COLUMNS

PARSED_COLUMNS = EVENT_FIELD_COLUMNS + ["documents_count"]


def parse_texts(df: DataFrame, text: F.Column, keep: list[str], fields: list[str] | None = None) -> DataFrame:
    """Parse event text; keeps ``keep`` columns and the event fields (all of
    ``PARSED_COLUMNS`` plus ``documents``, or only ``fields``).

    The JSON is parsed once into a column, then read field by field.
    """
    names = PARSED_COLUMNS + ["documents"] if fields is None else list(fields)
    parsed = event_fields(F.col("_j"), names)
    return (df.select(*keep, computed_once(parse_event_json(text, names)).alias("_j"))
            .select(*keep, *[parsed[c].alias(c) for c in names]))


def parse_messages(snapshot: DataFrame, keep: tuple[str, ...] = ("msg_partition", "msg_offset"),
                   fields: list[str] | None = None) -> DataFrame:
    """One row per message with its typed event fields; unusable messages give null fields."""
    return parse_texts(snapshot, decode_value(F.col("msg_value")), list(keep), fields)


def parsed_view(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The parsed columns without the document array."""
    keep = keep if keep is not None else ["msg_partition", "msg_offset"]
    return parsed.select(*keep, *PARSED_COLUMNS)


def flatten_documents(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per document in order (``doc_index`` from 1), repeats kept; an event with a
    null, missing or empty document list still gives one row with null document fields."""
    exploded = parsed.select(*keys, *EVENT_FIELD_COLUMNS,
                             F.posexplode_outer("documents").alias("pos", "doc"))
    return exploded.select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("doc_index"),
        "application_id", "customer_id", "region_code", "loan_amount", "term_months", "score",
        "risk_level",
        F.col("doc.type").alias("document_type"),
        F.col("doc.status").alias("document_status"),
        F.col("decision_status"),
        F.col("submitted_ts"),
    )


#: Fields the count summaries read.
SUMMARY_FIELDS = ["region_code", "risk_level", "decision_status", "documents_count"]


def events_summary_from_parsed(parsed: DataFrame) -> DataFrame:
    """The flat-row count summary computed per message, without exploding documents: a
    message adds one row per document, and one row when it has none."""
    rows = F.greatest(F.coalesce(F.col("documents_count"), F.lit(0)), F.lit(1))
    return parsed.groupBy(*EVENT_SUMMARY_KEYS).agg(F.sum(rows).cast("bigint").alias("count"))


def published_flat(flat: DataFrame) -> DataFrame:
    """The 11 published flat columns."""
    return flat.select(*FLAT_EVENT_COLUMNS)


def events_summary(flat: DataFrame) -> DataFrame:
    """Flat rows per region, risk and decision. An event adds one per document (at least
    one) and republished copies count again: this is not a count of applications."""
    return flat.groupBy(*EVENT_SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("count"))


def flat_preview(flat: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` flat rows by partition, offset and document index (nulls first)."""
    return flat.orderBy(F.col("msg_partition").asc_nulls_first(), F.col("msg_offset").asc_nulls_first(),
                        F.col("doc_index").asc_nulls_first()).limit(n)


def with_reasons(snapshot: DataFrame) -> DataFrame:
    """Add the first ``reason`` why a message carries no usable event; null if it does."""
    value, event = F.col("msg_value"), F.col("_j")
    app_id = event_fields(event, ["application_id"])["application_id"]
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(F.length(value) == 0, F.lit("empty_value"))
              .when(event.isNull(), F.lit("not_an_object"))
              .when(app_id.isNull(), F.lit("no_application_id")))
    parsed = snapshot.select("*", computed_once(parse_event_json(decode_value(value), ["application_id"])).alias("_j"))
    return parsed.select(*snapshot.columns, reason.alias("reason"))


def bad_messages(snapshot: DataFrame) -> DataFrame:
    """Messages carrying no usable event, with the first reason that applies."""
    return with_reasons(snapshot).where(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "reason", "broker_ts", "msg_value")


def usable_values(snapshot_with_reasons: DataFrame) -> DataFrame:
    """One row per distinct value of the usable messages: its first copy, and how many there are.

    Values are equal byte for byte. They are told apart by their digest, so that only one
    copy per task is sent on.
    """
    usable = snapshot_with_reasons.where(F.col("reason").isNull())
    first = F.min(F.struct(*MESSAGE_ORDER, "msg_value")).alias("first")
    return usable.groupBy(F.sha2("msg_value", 256).alias("digest")).agg(first, F.count("*").alias("copies_count")).select(
        "first.msg_partition", "first.msg_offset", "first.msg_value", "copies_count", "digest")


#: What makes a message of the topic later than another.
MESSAGE_ORDER = ["broker_ts", "msg_partition", "msg_offset"]


def latest_event_per_application(parsed_with_ts: DataFrame) -> DataFrame:
    """Per application id, the message with the greatest broker time, then partition, then offset."""
    rows = parsed_with_ts.filter(F.col("application_id").isNotNull())
    return greatest_rows(rows.select("msg_partition", "msg_offset", *PARSED_COLUMNS, "broker_ts"), ["application_id"], MESSAGE_ORDER)


def republished_copies(snapshot: DataFrame) -> DataFrame:
    """Values published two or more times, byte for byte, with their count and time span.

    Values are grouped first (a partial aggregate on the bytes); only the repeated ones
    are parsed, to name their application.
    """
    value = F.col("msg_value")
    repeated = (snapshot.filter(value.isNotNull() & (F.length(value) > 0))
                .groupBy("msg_value")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("broker_ts").alias("first_broker_ts"),
                     F.max("broker_ts").alias("last_broker_ts"))
                .filter(F.col("copies") >= 2))
    return parse_texts(repeated, decode_value(value), repeated.columns, ["application_id"]).select(
        "msg_value", "application_id", "copies", "first_broker_ts", "last_broker_ts")


def documents_by_type_status(flat: DataFrame) -> DataFrame:
    """Documents, messages carrying them and applications, per document type and status."""
    docs = flat.filter(F.col("doc_index").isNotNull())
    return docs.groupBy("document_type", "document_status").agg(
        F.count(F.lit(1)).alias("documents_count"),
        F.count_distinct(F.struct("msg_partition", "msg_offset")).alias("messages_count"),
        F.count_distinct("application_id").alias("applications_count"),
    )


def approx_distinct_customers(parsed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers (mergeable HLL sketches) and exact messages per region."""
    return parsed.groupBy("region_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers_estimate"),
        F.count(F.lit(1)).alias("messages_count"),
    )


def events_by_submission_day(parsed: DataFrame) -> DataFrame:
    """Messages, distinct applications and documents per submission date and decision."""
    return (parsed.withColumn("submitted_date", F.to_date("submitted_ts"))
            .groupBy("submitted_date", "decision_status").agg(
                F.count(F.lit(1)).alias("messages_count"),
                F.count_distinct("application_id").alias("applications_count"),
                F.sum("documents_count").alias("documents_sum")))


def application_summary(parsed: DataFrame) -> DataFrame:
    """Distinct applications and messages per region, risk and decision (no document
    inflation)."""
    return parsed.groupBy(*EVENT_SUMMARY_KEYS).agg(
        F.count_distinct("application_id").alias("applications_count"),
        F.count(F.lit(1)).alias("messages_count"),
    )


def encode_events(parsed: DataFrame) -> DataFrame:
    """Each parsed event with an application id, rebuilt as a nested JSON message."""
    rows = parsed.filter(F.col("application_id").isNotNull())
    doc = F.transform("documents", lambda d: F.when(d.isNotNull(), F.struct(
        d["type"].alias("type"), d["status"].alias("status"))))
    return rows.select("msg_partition", "msg_offset", encode_event(
        F.col("application_id"), F.col("customer_id"), F.col("region_code"), F.col("loan_amount"),
        F.col("term_months"), F.col("score"), F.col("risk_level"), doc, F.col("decision_status"),
        F.col("submitted_ts")).alias("event_json"))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset bounds, message count, gaps and broker-time span."""
    return (messages.groupBy("topic", "msg_partition").agg(
        F.min("msg_offset").alias("earliest_offset"),
        F.max("msg_offset").alias("latest_offset"),
        F.count(F.lit(1)).alias("messages_count"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"))
        .select("topic", "msg_partition", "earliest_offset", "latest_offset", "messages_count",
                (F.col("latest_offset") - F.col("earliest_offset") + 1 - F.col("messages_count"))
                .alias("missing_offsets"),
                "first_broker_ts", "last_broker_ts"))


def broker_delay(parsed_with_ts: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per submission date: messages, those reaching the broker more than
    ``late_after_seconds`` after submission, and the longest delay in seconds.

    Late messages land in a later bounded snapshot than their submission date suggests;
    this sizes how much a day's figures move after the day is over.
    """
    delay = F.col("broker_ts").cast("long") - F.col("submitted_ts").cast("long")
    return (parsed_with_ts.withColumn("submitted_date", F.to_date("submitted_ts"))
            .groupBy("submitted_date").agg(
                F.count(F.lit(1)).alias("messages_count"),
                F.count_if(delay > late_after_seconds).alias("late_count"),
                F.max(delay).alias("max_delay_sec")))
