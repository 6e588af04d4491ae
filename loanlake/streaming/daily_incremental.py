"""The daily application summary kept current as intake files arrive.

Late lines may land in files dated days after their event, so an arriving file can touch
any earlier date. Each micro-batch rewrites only the dates its lines touch:

1. the batch's clean rows are reduced to exact partial sums per summary group (integer
   and decimal sums, so merging never loses precision), tagged with the batch id;
2. for each touched date, the stored partials of earlier batches are compacted into one
   base row per group and the rows of this batch id are replaced by the new ones; the
   stream replays a failed batch with exactly the same files and only the last batch is
   ever replayed, so a replay replaces itself and never double counts;
3. the touched date partitions of both the partials table and the summary are replaced
   with dynamic partition overwrite; other dates are not rewritten.

A date's partials stay bounded by about twice its number of groups, however many files
arrive for it. Progress (processed files) is kept in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, LongType, StringType, StructField, StructType,
)

from loanlake.operators import applications as apps
from loanlake.schemas import DAILY_KEYS
from loanlake.streaming.intake import intake_stream
from loanlake.streaming.runs import run_available
from loanlake.sources.tables import read_if_exists
from loanlake.streaming.tables import overwrite_partitions

PARTIALS_SCHEMA = StructType([
    StructField("region_code", StringType()), StructField("product_type", StringType()),
    StructField("risk_level", StringType()), StructField("decision_status", StringType()),
    StructField("event_month", StringType()), StructField("batch_id", LongType()),
    StructField("n", LongType()), StructField("requested_sum", LongType()),
    StructField("approved_sum", LongType()), StructField("score_sum", LongType()),
    StructField("score_n", LongType()), StructField("time_sum", LongType()),
    StructField("time_n", LongType()), StructField("ratio_sum", DecimalType(38, 12)),
    StructField("ratio_n", LongType()), StructField("approved_count", LongType()),
    StructField("rejected_count", LongType()), StructField("manual_review_count", LongType()),
    StructField("event_date", DateType()),
])

SUMMARY_SCHEMA = StructType([
    StructField("region_code", StringType()), StructField("product_type", StringType()),
    StructField("risk_level", StringType()), StructField("decision_status", StringType()),
    StructField("applications_count", LongType()), StructField("requested_amount_sum", LongType()),
    StructField("approved_amount_sum", LongType()),
    StructField("avg_credit_score", DoubleType()),
    StructField("avg_processing_time_sec", DoubleType()),
    StructField("avg_approval_rate_amount", DoubleType()),
    StructField("event_date", DateType()),
])

SUMMARY_COLUMNS = DAILY_KEYS + ["applications_count", "requested_amount_sum", "approved_amount_sum",
                                "avg_credit_score", "avg_processing_time_sec", "avg_approval_rate_amount"]
GROUP_KEYS = DAILY_KEYS + ["event_month"]


def batch_partials(clean: DataFrame, batch_id: int) -> DataFrame:
    """Exact partial sums per summary group of one batch's clean rows."""
    return (apps.group_sums(clean).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .select(*PARTIALS_SCHEMA.fieldNames()))


def _merged(partials: DataFrame) -> DataFrame:
    sums = partials.groupBy(*GROUP_KEYS).agg(*[F.sum(c).alias(c) for c in apps.SUM_COLUMNS])
    return sums.withColumn("ratio_sum", F.col("ratio_sum").cast("decimal(38,12)"))


def compact(partials: DataFrame) -> DataFrame:
    """One base row per group (batch id -1) holding the sums of the given partials."""
    return (_merged(partials).withColumn("batch_id", F.lit(-1).cast("bigint"))
            .select(*PARTIALS_SCHEMA.fieldNames()))


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """The daily summary rows of the dates present in ``partials``."""
    return apps.daily_from_sums(_merged(partials))


def merge_batch(batch: DataFrame, batch_id: int, partials_path: str, summary_path: str) -> None:
    """Fold one batch of landed lines into the partials and the summary (idempotent)."""
    spark = batch.sparkSession
    clean = apps.clean_applications(apps.enriched_from_raw(batch))
    new = batch_partials(clean, batch_id).persist()
    try:
        # The touched dates are calendar days, a set bounded by the calendar; they
        # select the partitions to read and to replace.
        dates = [r[0] for r in new.select("event_date").distinct().collect()]
        if not dates:
            return
        stored = read_if_exists(spark, partials_path, PARTIALS_SCHEMA).filter(F.col("event_date").isin(dates))
        earlier = compact(stored.filter(F.col("batch_id") != F.lit(batch_id)))
        # Cut the lineage from the stored partials before they are replaced.
        merged = earlier.unionByName(new).repartition("event_date").checkpoint(eager=True)
        overwrite_partitions(merged, partials_path, "event_date")
        overwrite_partitions(summary_from_partials(merged).repartition("event_date"), summary_path, "event_date")
    finally:
        new.unpersist()


def update_daily_summary(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                         fmt: str = "parquet", max_files_per_trigger: int | None = 10) -> str:
    """Fold every intake file landed so far into the summary; returns the summary path."""
    partials_path = f"{out_root}/daily_partials"
    summary_path = f"{out_root}/applications_daily_summary"
    stream = intake_stream(spark, landing, fmt, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: merge_batch(batch, batch_id, partials_path, summary_path))
    run_available(writer, checkpoint)
    return summary_path


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The maintained daily summary in its published column order."""
    return read_if_exists(spark, summary_path, SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)
