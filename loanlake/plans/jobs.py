"""Whole jobs: read once, write every output as a full refresh, report, return a result.

The outputs of a job describe one state of its input: which files belong to it is settled
when the input is first named, and landed files never change. Summaries are built from the
written detail datasets (column-pruned Parquet scans).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.operators import applications as apps
from loanlake.operators import calls
from loanlake.operators import dashboard
from loanlake.operators import events
from loanlake.operators.files import publishable_lines
from loanlake.operators.generic import sql_over_views
from loanlake.plans import inputs
from loanlake.schemas import CALL_COLUMNS, CALL_TABLE_SCHEMA
from loanlake.session import run_dir, use_utc
from loanlake.sources import (
    publish_values, read_catalog_table, save_catalog_table, write_csv_export, write_json_snapshot,
    write_parquet_overwrite,
)
from loanlake.sources.releases import Dataset, Releases
from loanlake.sources.tables import read_if_exists

#: Dataset names written by the jobs below their output root.
CLEAN, REJECTED, DAILY, MONTHLY = ("applications_clean", "applications_rejected_rows",
                                   "applications_daily_summary", "applications_monthly_summary")
CALLS_TABLE, CALL_VIOLATIONS, CALLS_SNAPSHOT = "calls", "call_key_violations", "calls_json_snapshot"
EVENTS_FLAT, EVENTS_SUMMARY = "loan_events_flat", "loan_events_summary"


@dataclass
class JobResult:
    """What a job wrote and what it reports."""
    result: DataFrame
    outputs: dict[str, str] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)


def _show(df: DataFrame, enabled: bool, n: int = 20) -> None:
    if enabled:
        df.show(n, truncate=False)


# --- Applications -------------------------------------------------------------------------

def application_datasets(store: Releases, raw: DataFrame) -> dict[str, Dataset]:
    """Write clean rows, quarantine and both summaries of intake lines, for the next release."""
    clean, refused = store.write_split(apps.enriched_from_raw(raw), apps.is_valid(), CLEAN)
    sums = apps.group_sums(store.load(clean)).persist()
    try:
        return {CLEAN: clean, REJECTED: store.write(apps.rejected_applications(store.load(refused)), REJECTED),
                DAILY: store.write(apps.daily_from_sums(sums), DAILY),
                MONTHLY: store.write(apps.monthly_from_sums(sums), MONTHLY)}
    finally:
        sums.unpersist()


def call_datasets(store: Releases, raw: DataFrame) -> dict[str, Dataset]:
    """Write the keyed call table and the refused rows of call exports, for the next release."""
    typed = store.write(calls.type_calls(raw, keep_raw_duration=True), "typed_calls")
    loaded, refused = store.write_split(calls.with_load_reason(store.load(typed)), F.col("reason").isNull(), CALLS_TABLE)
    return {CALLS_TABLE: replace(loaded, schema=calls.keyed_calls(store.load(loaded)).schema),
            CALL_VIOLATIONS: replace(refused, schema=calls.key_violations(store.load(refused)).schema)}


def write_application_summaries(clean: DataFrame, out_root: str) -> dict[str, str]:
    """Write the daily and the monthly summary of clean rows, from one scan of them.

    Both come from exact sums at daily grain: one row per daily group, kept by the
    executors and recomputed from the clean rows if lost.
    """
    sums = apps.group_sums(clean).persist()
    try:
        return {DAILY: write_parquet_overwrite(apps.daily_from_sums(sums), out_root, DAILY),
                MONTHLY: write_parquet_overwrite(apps.monthly_from_sums(sums), out_root, MONTHLY)}
    finally:
        sums.unpersist()


def run_applications_job(spark: SparkSession, raw: DataFrame, out_root: str,
                         show: bool = True) -> JobResult:
    """Intake lines -> clean rows, quarantine, daily and monthly summaries (4 datasets).

    Reports the clean row count and the 20-row daily preview through SQL over views, as
    the job prints after its run; rerunning replaces all four datasets.
    """
    use_utc(spark)
    out = {CLEAN: write_parquet_overwrite(apps.clean_from_raw(raw), out_root, CLEAN),
           REJECTED: write_parquet_overwrite(apps.rejected_applications(apps.enriched_from_raw(raw)), out_root, REJECTED)}
    clean = spark.read.parquet(out[CLEAN])
    out |= write_application_summaries(clean, out_root)
    daily = spark.read.parquet(out[DAILY])
    views = {"applications_clean": clean, "applications_daily_summary": daily,
             "applications_monthly_summary": spark.read.parquet(out[MONTHLY])}
    reports = {"rows_count": sql_over_views(spark, views, "SELECT count(*) AS rows_count FROM applications_clean"),
               "preview": apps.daily_summary_preview(daily)}
    _show(reports["rows_count"], show)
    _show(reports["preview"], show)
    return JobResult(clean, out, reports)


def applications_job(spark: SparkSession, root: str) -> DataFrame:
    """The application job over the landed intake table; returns the written clean rows."""
    return run_applications_job(spark, inputs.raw_applications(spark, root),
                                run_dir(spark, "applications_job")).result


def daily_summary_csv_export(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the daily summary as headered CSV and return it as read back from the files."""
    daily = inputs.daily_summary(spark, root)
    schema: StructType = daily.schema
    path = write_csv_export(daily, out_path or f"{run_dir(spark, 'daily_summary_csv_export')}/csv")
    return spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True).csv(path)


# --- Calls --------------------------------------------------------------------------------

def run_calls_job(spark: SparkSession, raw: DataFrame, out_root: str, show: bool = True,
                  catalog_table: str | None = None) -> JobResult:
    """Call exports -> keyed table and violations, load checks, and a JSON snapshot.

    With ``catalog_table`` the keyed table is also registered under that name in the
    session catalog (stored at the same output folder), and the checks read it from
    the catalog. The rows are joined with the repeated keys once and kept until both
    outputs are written.
    """
    use_utc(spark)
    staged = Releases(spark, run_dir(spark, "calls_staged"))
    rows = call_datasets(staged, raw)
    keyed = staged.load(rows[CALLS_TABLE])
    if catalog_table:
        path = f"{out_root.rstrip('/')}/{CALLS_TABLE}"
        save_catalog_table(keyed, catalog_table, path)
        out = {CALLS_TABLE: path}
        table = read_catalog_table(spark, catalog_table)
    else:
        out = {CALLS_TABLE: write_parquet_overwrite(keyed, out_root, CALLS_TABLE)}
        table = spark.read.parquet(out[CALLS_TABLE])
    out[CALL_VIOLATIONS] = write_parquet_overwrite(staged.load(rows[CALL_VIOLATIONS]), out_root, CALL_VIOLATIONS)
    staged.remove_unused()
    reports = {"row_count": calls.row_count(table),
               "top_call_groups": calls.top_call_groups(calls.calls_by_region_campaign(table)),
               "sample": calls.calls_sample(table)}
    for df in reports.values():
        _show(df, show)
    out[CALLS_SNAPSHOT] = write_json_snapshot(table, f"{out_root}/{CALLS_SNAPSHOT}")
    return JobResult(table, out, reports)


def calls_job(spark: SparkSession, root: str) -> DataFrame:
    """The call job over the landed exports; returns the written keyed table."""
    return run_calls_job(spark, inputs.raw_calls(spark, root), run_dir(spark, "calls_job")).result


def calls_json_snapshot(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Copy the keyed call table to JSON lines; return it as read back with its schema."""
    table = inputs.keyed_calls(spark, root)
    path = write_json_snapshot(table, out_path or f"{run_dir(spark, 'calls_json_snapshot')}/json")
    return spark.read.schema(CALL_TABLE_SCHEMA).json(path).select(*CALL_COLUMNS)


# --- Loan events --------------------------------------------------------------------------

def run_loan_events_job(spark: SparkSession, snapshot: DataFrame, out_root: str,
                        show: bool = True) -> JobResult:
    """Topic snapshot -> flat rows per document and their count summary (2 datasets).

    The topic is read once, for the flat rows; the summary counts the rows written, so
    both outputs describe the same messages even when the topic keeps growing.
    """
    use_utc(spark)
    flat = events.flatten_documents(events.parse_messages(snapshot), ["msg_partition", "msg_offset"])
    out = {EVENTS_FLAT: write_parquet_overwrite(events.published_flat(flat), out_root, EVENTS_FLAT)}
    written = spark.read.parquet(out[EVENTS_FLAT])
    out[EVENTS_SUMMARY] = write_parquet_overwrite(events.events_summary(written), out_root, EVENTS_SUMMARY)
    reports = {"flat": written.limit(20), "summary": spark.read.parquet(out[EVENTS_SUMMARY]).limit(20)}
    for df in reports.values():
        _show(df, show)
    return JobResult(written, out, reports)


def loan_events_job(spark: SparkSession, root: str) -> DataFrame:
    """The loan-event job over the consumed topic table; returns the written flat rows."""
    return run_loan_events_job(spark, inputs.event_snapshot(spark, root),
                               run_dir(spark, "loan_events_job")).result


# --- Publishing event files ---------------------------------------------------------------

def run_event_file_publish(spark: SparkSession, files: DataFrame, topic_path: str | None = None,
                           kafka_options: dict[str, str] | None = None,
                           topic: str | None = None, show: bool = True) -> tuple[DataFrame, int]:
    """Publish the stripped, non-blank lines of JSON-lines files as keyless messages.

    Returns the lines sent (file, line, text) and the number of messages sent, which is
    also printed. Lines
    are not validated or de-duplicated. Broker credentials belong in ``kafka_options``
    (see ``scram_jaas_from_env``); they are never printed.
    """
    lines = publishable_lines(files)
    sent = publish_values(lines, "value_text", path=topic_path, kafka_options=kafka_options, topic=topic)
    if show:
        print(f"messages sent: {sent}")
    return lines, sent


def event_file_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the landed event files to a topic folder below the shared folder and
    return the lines sent."""
    lines, _ = run_event_file_publish(spark, inputs.event_files(spark, root),
                                      topic_path=f"{run_dir(spark, 'event_file_publish')}/topic")
    return lines


def run_clean_republish(spark: SparkSession, snapshot: DataFrame, quarantine_path: str, topic_path: str | None = None,
                        kafka_options: dict[str, str] | None = None, topic: str | None = None,
                        sent_before: DataFrame | None = None, show: bool = True) -> tuple[DataFrame, int]:
    """Send each distinct usable value of a topic once to a clean topic; quarantine the rest.

    The clean topic itself tells what was sent before: values it holds are not sent again, so
    a rerun completes a run that stopped. It is read from ``topic_path``, or given as
    ``sent_before`` (a frame with ``msg_value``, see ``read_topic_bounded``). The refused
    messages replace the quarantine, with their reasons. Returns the distinct values with
    the place of their first copy, and the number of messages sent, which is also printed.
    """
    staged = Releases(spark, run_dir(spark, "clean_republish"))
    usable, refused = staged.write_split(events.with_reasons(snapshot), F.col("reason").isNull(), "messages")
    staged.load(refused).select("msg_partition", "msg_offset", "reason", "broker_ts", "msg_value").write.mode(
        "overwrite").parquet(quarantine_path)
    values = staged.load(staged.write(events.usable_values(staged.load(usable)), "values"))
    if sent_before is None and topic_path is not None:
        sent_before = read_if_exists(spark, topic_path, StructType.fromDDL("value binary")).withColumnRenamed("value", "msg_value")
    new = values if sent_before is None else values.join(
        sent_before.select(F.sha2("msg_value", 256).alias("digest")), "digest", "left_anti")
    sent = publish_values(new.select(F.col("msg_value").cast("string").alias("value_text")), "value_text", path=topic_path,
                          kafka_options=kafka_options, topic=topic)
    if show:
        print(f"messages sent: {sent}")
    return values.drop("digest"), sent


def topic_clean_republish(spark: SparkSession, root: str) -> DataFrame:
    """Republish the landed topic's usable values, each once, to a topic folder below the
    shared folder; return them."""
    base = run_dir(spark, "topic_clean_republish")
    return run_clean_republish(spark, inputs.event_snapshot(spark, root), f"{base}/quarantine", f"{base}/topic")[0]


# --- Dashboard ----------------------------------------------------------------------------

def run_dashboard_refresh(spark: SparkSession, daily: DataFrame, monthly: DataFrame,
                          event_summary: DataFrame, filters: DataFrame, out_root: str) -> DataFrame:
    """Rebuild the six chart datasets, the selector values and the saved-selection views
    from the three published summaries; returns one row per dataset written, with the
    row count observed during its write."""
    datasets = {
        "chart_applications_by_day": dashboard.applications_by_day(daily),
        "chart_applications_by_region": dashboard.applications_by_region(daily),
        "chart_applications_by_decision": dashboard.applications_by_decision(daily),
        "chart_credit_score_by_risk": dashboard.credit_score_by_risk(daily),
        "chart_amounts_by_product": dashboard.amounts_by_product(monthly),
        "chart_event_summary_table": dashboard.event_summary_table(event_summary),
        "selector_values": dashboard.selector_values(daily),
        "selection_decisions": dashboard.selection_decisions(daily, filters),
        "selection_event_summary": dashboard.selection_event_summary(event_summary, filters),
    }
    written = []
    for name, df in datasets.items():
        rows = Observation(name)
        path = write_parquet_overwrite(df.observe(rows, F.count(F.lit(1)).alias("rows")), out_root, name)
        written.append((name, path, int(rows.get["rows"])))
    return spark.createDataFrame(written, "dataset string, path string, rows_count bigint")


def publish_summaries(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """Write the three summaries the dashboard reads, from the landed tables."""
    return write_application_summaries(inputs.clean_applications(spark, root), out_root) | {
        EVENTS_SUMMARY: write_parquet_overwrite(inputs.events_summary(spark, root), out_root, EVENTS_SUMMARY)}


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the three summaries from the landed tables, then refresh the dashboard
    from the published files."""
    out_root = run_dir(spark, "dashboard_refresh")
    published = publish_summaries(spark, root, f"{out_root}/summaries")
    return run_dashboard_refresh(
        spark, spark.read.parquet(published[DAILY]), spark.read.parquet(published[MONTHLY]),
        spark.read.parquet(published[EVENTS_SUMMARY]), inputs.dashboard_filters(spark, root),
        f"{out_root}/dashboard")
