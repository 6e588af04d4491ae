"""The common first steps of every report, from the landed tables under ``root``.

Tables: ``loan_applications`` (raw intake lines), ``call_records`` (raw call export
rows), ``loan_event_messages`` (the consumed topic), ``event_files`` (JSON-lines files
waiting to be published) and ``dashboard_filters`` (saved selections).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators import applications as apps
from loanlake.operators import calls
from loanlake.operators import events
from loanlake.session import use_utc
from loanlake.sources import read_table, topic_snapshot


def raw_applications(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "loan_applications")


def enriched_applications(spark: SparkSession, root: str, lineage: bool = False) -> DataFrame:
    """Typed and enriched intake rows (21 columns, plus source file and line if asked)."""
    return apps.enriched_from_raw(raw_applications(spark, root), keep_lineage=lineage)


def clean_applications(spark: SparkSession, root: str, lineage: bool = False) -> DataFrame:
    """Clean rows; the required-field check on the raw text reaches the Parquet scan."""
    return apps.clean_from_raw(raw_applications(spark, root), keep_lineage=lineage)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return apps.daily_summary(clean_applications(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return apps.monthly_summary(clean_applications(spark, root))


def raw_calls(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "call_records")


def calls_with_reasons(spark: SparkSession, root: str) -> DataFrame:
    return calls.keyed_load_with_reasons(raw_calls(spark, root))


def keyed_calls(spark: SparkSession, root: str) -> DataFrame:
    return calls.keyed_calls(calls_with_reasons(spark, root))


def event_messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "loan_event_messages")


def event_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return topic_snapshot(event_messages(spark, root))


def parsed_events(spark: SparkSession, root: str, keep=("msg_partition", "msg_offset"),
                  fields: list[str] | None = None) -> DataFrame:
    """Parsed messages; with ``fields`` only those event fields are parsed."""
    return events.parse_messages(event_snapshot(spark, root), keep=tuple(keep), fields=fields)


def flat_events(spark: SparkSession, root: str) -> DataFrame:
    return events.flatten_documents(parsed_events(spark, root), ["msg_partition", "msg_offset"])


def events_summary(spark: SparkSession, root: str) -> DataFrame:
    """The published count summary, from the parsed messages (no document explode)."""
    return events.events_summary_from_parsed(
        parsed_events(spark, root, keep=(), fields=events.SUMMARY_FIELDS))


def event_files(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "event_files")


def dashboard_filters(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "dashboard_filters")
