"""Running streams to completion of the available input."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None,
                  spark: SparkSession | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` on everything available now, wait for it, and return the query.

    ``availableNow`` processes the backlog in rate-limited batches and stops; the next
    run resumes from the checkpoint. ``state_partitions`` sets the number of state
    partitions of a stateful query on its first run (Spark then keeps that number in
    the checkpoint); the session's shuffle setting is restored once the query started.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    previous = None
    if state_partitions and spark is not None:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start(path) if path else writer.start()
    finally:
        if previous is not None:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query
