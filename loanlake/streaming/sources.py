"""Streaming inputs: landed files and the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.schemas import DEFAULT_TOPIC
from loanlake.sources.topic import SNAPSHOT_COLUMNS, kafka_read_options


def read_landing_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                        file_column: str | None = None, max_files_per_trigger: int | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Files landing under ``path`` as a stream; each file is read whole, exactly once.

    ``schema`` is fixed (no inference). For CSV the header is skipped and nothing is
    trimmed. With ``file_column`` the landed file's path is added under that name.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(path)
    if file_column and file_column not in schema.fieldNames():
        df = df.withColumn(file_column, F.col("_metadata.file_path"))
    return df


def read_topic_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                      security_protocol: str | None = None, sasl_mechanism: str | None = None,
                      jaas_config: str | None = None,
                      max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """The topic as an unbounded stream from the earliest offsets, in snapshot columns."""
    options = kafka_read_options(servers, topic, security_protocol, sasl_mechanism, jaas_config,
                                 min_partitions)
    options.pop("endingOffsets")
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(F.col("topic"), F.col("partition").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"), F.col("value").alias("msg_value"),
                      F.col("timestamp").alias("broker_ts"))


def snapshot_columns(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Stream rows of one topic in snapshot columns."""
    return messages.filter(F.col("topic") == F.lit(topic)).select(*SNAPSHOT_COLUMNS)
