"""Loan events flattened and counted continuously as messages arrive.

The flat stream appends one row per document through Spark's file sink (offsets and
output commit together, so a restart neither loses nor repeats a message). The summary
stream keeps running counts per region, risk and decision in the state store (each
message adds its number of documents, at least one, without exploding them) and
rewrites the small summary table after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators import events
from loanlake.schemas import TOPIC_SCHEMA
from loanlake.streaming.runs import run_available
from loanlake.streaming.sources import read_landing_stream, snapshot_columns

FLAT_KEYS = ["msg_partition", "msg_offset"]


def landed_message_stream(spark: SparkSession, landing: str,
                          max_files_per_trigger: int | None = 10) -> DataFrame:
    """Consumed topic messages landed as Parquet files, as a stream in snapshot columns."""
    return snapshot_columns(read_landing_stream(spark, landing, TOPIC_SCHEMA, "parquet",
                                                max_files_per_trigger=max_files_per_trigger))


def flat_stream(messages: DataFrame) -> DataFrame:
    """Flat rows (14 columns) of a message stream."""
    return events.flatten_documents(events.parse_messages(messages), FLAT_KEYS)


def flatten_continuously(messages: DataFrame, out_path: str, checkpoint: str) -> str:
    """Append the flat rows of all available messages to ``out_path``."""
    writer = flat_stream(messages).writeStream.format("parquet").outputMode("append")
    run_available(writer, checkpoint, out_path)
    return out_path


#: State partitions of the running summary. Its state is one row per (region, risk,
#: decision) and each batch is combined per task before it reaches the state, so a few
#: partitions serve any input volume.
SUMMARY_STATE_PARTITIONS = 4


def summarise_continuously(messages: DataFrame, out_path: str, checkpoint: str,
                           state_partitions: int = SUMMARY_STATE_PARTITIONS) -> str:
    """Fold all available messages into the running summary and rewrite it at ``out_path``."""
    parsed = events.parse_messages(messages, keep=(), fields=events.SUMMARY_FIELDS)
    counts = events.events_summary_from_parsed(parsed)
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda batch, _batch_id: batch.write.mode("overwrite").parquet(out_path))
    run_available(writer, checkpoint, spark=messages.sparkSession, state_partitions=state_partitions)
    return out_path
