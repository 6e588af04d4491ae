"""Jobs that merge arriving rows into stored tables with a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.operators import applications as apps
from loanlake.operators import calls, events, history
from loanlake.plans import inputs, jobs
from loanlake.session import run_dir, use_utc
from loanlake.sources.releases import KeyedTable, Releases

# --- Applications -------------------------------------------------------------------------

def application_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored table of the latest clean version of each application."""
    return KeyedTable(spark, path, ["application_id"], apps.VERSION_ORDER)


def file_outcomes(clean: DataFrame, table: KeyedTable) -> DataFrame:
    """What each intake file would change in ``table``, were they merged in the order of their names.

    A file offers one version per application, its latest. That is compared with the greatest
    version among the stored one and those that earlier files offer, so no file has to wait
    for the one before it. An application has at most one offer per file in the window.
    """
    version = F.struct("event_ts", "source_file")
    offers = clean.groupBy("application_id", "source_file").agg(F.max("event_ts").alias("event_ts")).select(
        "application_id", F.lit(1).alias("turn"), "source_file", version.alias("version"))
    if table.exists():
        offers = offers.unionByName(table.read().select("application_id", F.lit(0).alias("turn"), "source_file", version.alias("version")))
    earlier = Window.partitionBy("application_id").orderBy("turn", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    compared = offers.withColumn("best", F.max("version").over(earlier)).where("turn = 1")
    return compared.groupBy("source_file").agg(
        F.count("*").alias("ids_count"), F.count_if(F.col("best").isNull()).alias("inserted_count"),
        F.count_if(F.col("version") > F.col("best")).alias("replaced_count"),
        F.count_if(F.col("version") <= F.col("best")).alias("kept_count"))


def merge_application_files(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """Merge intake files into the stored application table; report what each file changed.

    Returns one row per file of ``raw``, also for files without clean rows. The report is
    settled before the table changes. A run that stops before the end leaves the table as it
    was, and merging the files again changes nothing in it.
    """
    use_utc(spark)
    table = application_table(spark, table_path)
    clean = apps.clean_from_raw(raw, keep_lineage=True)
    stored = table.read().count() if table.exists() else 0
    so_far = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = ["ids_count", "inserted_count", "replaced_count", "kept_count"]
    files = raw.select("source_file").distinct().join(file_outcomes(clean, table), "source_file", "left").select(
        "source_file", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    report = files.withColumn("table_rows", F.sum("inserted_count").over(so_far) + F.lit(stored))
    path = run_dir(spark, "application_merge_report")
    report.write.parquet(path)
    table.merge(clean)
    return spark.read.schema(report.schema).parquet(path)


def applications_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge all landed intake files into a new application table, and report on each file."""
    return merge_application_files(spark, inputs.raw_applications(spark, root), run_dir(spark, "application_table"))


def application_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The latest clean version of each application (time, then file, then line), from the
    stored table that the landed files were merged into."""
    table = application_table(spark, run_dir(spark, "application_table"))
    table.merge(inputs.clean_applications(spark, root, lineage=True))
    return table.read()


# --- Calls --------------------------------------------------------------------------------

def call_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored table of each call's row from its latest export."""
    return KeyedTable(spark, path, ["call_id"], ["export_file", "line_no"])


def merge_call_exports(raw: DataFrame, table: KeyedTable) -> None:
    """Merge call exports into the stored call table; calls without an id are left out."""
    table.merge(calls.type_calls(raw).where(F.col("call_id").isNotNull()))


def calls_latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The row of each call id from the latest export (then line), from the stored table that
    the landed exports were merged into."""
    table = call_table(spark, run_dir(spark, "call_table"))
    merge_call_exports(inputs.raw_calls(spark, root), table)
    return table.read()


def calls_keyed_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the keyed call table and, beside it, the rows it refuses; return the table."""
    store = Releases(spark, run_dir(spark, "calls_keyed_load"))
    store.publish(jobs.call_datasets(store, inputs.raw_calls(spark, root)), store.current())
    store.remove_unused()
    return store.read(jobs.CALLS_TABLE)


# --- Loan events --------------------------------------------------------------------------

def latest_event_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored table of the latest topic message of each loan application."""
    return KeyedTable(spark, path, ["application_id"], events.MESSAGE_ORDER)


def loan_application_latest_event(spark: SparkSession, root: str) -> DataFrame:
    """The latest message of each loan application, from the stored table that the topic's
    messages were merged into."""
    table = latest_event_table(spark, run_dir(spark, "latest_event_table"))
    parsed = inputs.parsed_events(spark, root, keep=("msg_partition", "msg_offset", "broker_ts"))
    table.merge(parsed.where(F.col("application_id").isNotNull()).select(
        "msg_partition", "msg_offset", *events.PARSED_COLUMNS, "broker_ts"))
    return table.read()


def merge_decisions(snapshot: DataFrame, path: str) -> DataFrame:
    """Merge topic messages into the stored history of decisions below ``path``; return all of it.

    The versions of every application with an arriving message are worked out again from all
    its messages, so late ones correct what stands around them. A version is based on as many
    messages as were known; the row based on most of them counts. Messages never take a
    version away, hence merging them in any order or again gives the same history.
    """
    spark = snapshot.sparkSession
    messages = KeyedTable(spark, f"{path}/messages", ["application_id", "msg_partition", "msg_offset"], ["broker_ts"])
    versions = KeyedTable(spark, f"{path}/versions", ["application_id", "version_no"], ["revision"])
    parsed = events.parse_messages(snapshot, keep=("msg_partition", "msg_offset", "broker_ts"),
                                   fields=["application_id", "decision_status", "customer_id", "region_code"])
    known = messages.exists()
    arrived = messages.write(parsed.where(F.col("application_id").isNotNull()).select(*history.MESSAGE_COLUMNS))
    messages.append(arrived)
    touched = messages.releases.load(arrived)
    if known:
        touched = messages.read().join(touched.select("application_id").distinct(), "application_id", "left_semi")
    versions.merge(history.decision_versions(touched))
    return versions.read().drop("revision")


def loan_application_history(spark: SparkSession, root: str) -> DataFrame:
    """The decisions of every loan application and when each held, from the stored history
    that the topic's messages were merged into."""
    return merge_decisions(inputs.event_snapshot(spark, root), run_dir(spark, "decision_history"))


def manual_review_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Loan applications that entered and left manual review, and those waiting, per day and region."""
    return history.review_backlog(loan_application_history(spark, root))


def application_velocity(spark: SparkSession, root: str) -> DataFrame:
    """The number and amount of the customer's recent applications, for each application."""
    return apps.recent_applications(application_latest_version(spark, root))
