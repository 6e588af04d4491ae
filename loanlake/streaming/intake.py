"""Application intake as files land.

Clean rows are appended per arriving file; rejected rows go to the quarantine once
across all files (streaming de-duplication over the 21 columns). Both sinks are Spark's
file sink: a file whose batch is committed is never processed again, and a restart
resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loanlake.operators import applications as apps
from loanlake.schemas import ENRICHED_COLUMNS, RAW_APPLICATION_SCHEMA
from loanlake.streaming.runs import run_available
from loanlake.streaming.sources import read_landing_stream

#: Landed intake lines kept as a table: the text fields plus file and line.
LANDED_APPLICATION_SCHEMA = StructType(
    RAW_APPLICATION_SCHEMA.fields + [StructField("source_file", StringType()), StructField("line_no", LongType())])


def intake_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = 10) -> DataFrame:
    """Landed intake files (raw text rows) as a stream, with their source file."""
    schema = LANDED_APPLICATION_SCHEMA if fmt != "csv" else RAW_APPLICATION_SCHEMA
    return read_landing_stream(spark, landing, schema, fmt, file_column="source_file",
                               max_files_per_trigger=max_files_per_trigger)


def ingest_intake_files(spark: SparkSession, landing: str, out_root: str, checkpoint_root: str,
                        fmt: str = "parquet", max_files_per_trigger: int | None = 10,
                        state_partitions: int | None = None) -> dict[str, str]:
    """Process every intake file landed so far; returns the clean and quarantine paths.

    The quarantine's de-duplication state grows with the distinct rejected rows; it uses
    the session's shuffle partitions unless ``state_partitions`` is given on the first run.
    """
    enriched = apps.enriched_from_raw(intake_stream(spark, landing, fmt, max_files_per_trigger))
    clean = enriched.filter(apps.is_valid()).select(*ENRICHED_COLUMNS)
    rejected = enriched.filter(~apps.is_valid()).select(*ENRICHED_COLUMNS).dropDuplicates()
    paths = {"clean": f"{out_root}/applications_clean", "rejected": f"{out_root}/applications_rejected_rows"}
    run_available(clean.writeStream.format("parquet").outputMode("append"),
                  f"{checkpoint_root}/clean", paths["clean"])
    run_available(rejected.writeStream.format("parquet").outputMode("append"),
                  f"{checkpoint_root}/rejected", paths["rejected"], spark=spark,
                  state_partitions=state_partitions)
    return paths


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Rows committed by the stream (the sink's log hides files of uncommitted batches)."""
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


__all__ = ["LANDED_APPLICATION_SCHEMA", "intake_stream", "ingest_intake_files", "read_ingested"]
