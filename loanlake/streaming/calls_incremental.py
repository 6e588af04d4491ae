"""The keyed call table kept current as nightly exports arrive.

Each micro-batch of arriving exports is merged into the stored table: for every call id the
row from the greatest export name, then line, wins. Replaying a batch or merging exports in
another order gives the same table. A batch appends its own rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loanlake.plans.merges import call_table, merge_call_exports
from loanlake.schemas import RAW_CALL_SCHEMA
from loanlake.streaming.runs import run_available
from loanlake.streaming.sources import read_landing_stream

#: Landed export rows kept as a table: the text fields plus export file and line.
LANDED_CALL_SCHEMA = StructType(
    RAW_CALL_SCHEMA.fields + [StructField("export_file", StringType()), StructField("line_no", LongType())])


def merge_exports(batch: DataFrame, table_path: str) -> None:
    """Merge one batch of export rows into the keyed table (idempotent)."""
    merge_call_exports(batch, call_table(batch.sparkSession, table_path))


def load_call_exports(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                      fmt: str = "parquet", max_files_per_trigger: int | None = 10) -> str:
    """Merge every export landed so far into the keyed table; returns the table path."""
    schema = LANDED_CALL_SCHEMA if fmt != "csv" else RAW_CALL_SCHEMA
    stream = read_landing_stream(spark, landing, schema, fmt, file_column="export_file",
                                 max_files_per_trigger=max_files_per_trigger)
    if "line_no" not in stream.columns:
        stream = stream.withColumn("line_no", F.lit(None).cast("bigint"))
    writer = stream.writeStream.foreachBatch(lambda batch, _batch_id: merge_exports(batch, table_path))
    run_available(writer, checkpoint)
    return table_path


def read_call_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed call table with its export file and line."""
    return call_table(spark, table_path).read()
