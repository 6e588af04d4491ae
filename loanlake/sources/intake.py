"""Intake CSV files read as text.

The files are read with every field as a string, so that typing (and its permissive
failure rules) is done once, by the same expressions, whether rows come from landed
files or from a table of raw lines. The header line is skipped, fields are taken by
position, quotes inside a quoted field are doubled (RFC 4180), nothing is trimmed and an
empty field reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.schemas import RAW_APPLICATION_SCHEMA, RAW_CALL_SCHEMA


def _read_csv_text(spark: SparkSession, path: str | list[str], schema: StructType,
                   file_column: str) -> DataFrame:
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("escape", '"')
          .option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    # The CSV reader gives no line numbers; the file of each row comes from its metadata.
    return df.select(*df.columns, F.col("_metadata.file_path").alias(file_column),
                     F.lit(None).cast("bigint").alias("line_no"))


def read_intake_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Application intake files as raw text rows plus ``source_file`` and ``line_no``."""
    return _read_csv_text(spark, path, RAW_APPLICATION_SCHEMA, "source_file")


def read_call_exports_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Nightly call exports as raw text rows plus ``export_file`` and ``line_no``."""
    return _read_csv_text(spark, path, RAW_CALL_SCHEMA, "export_file")


def read_jsonl_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """JSON-lines files as ``file_name, line_no, line`` rows, one per line, unparsed.

    The text reader keeps lines whole (no trimming); it gives no line numbers, so
    ``line_no`` is null and lines keep their file order only within one read split.
    """
    df = spark.read.text(path)
    return df.select(F.col("_metadata.file_path").alias("file_name"),
                     F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
