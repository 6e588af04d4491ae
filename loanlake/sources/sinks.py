"""Writers. Every dataset write is a full refresh of its folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_parquet_overwrite(df: DataFrame, root: str, name: str) -> str:
    """Replace dataset ``root/name`` with ``df`` in Parquet; an empty result keeps its schema."""
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_json_snapshot(df: DataFrame, path: str) -> str:
    """Copy ``df`` to JSON-lines files at ``path``, replacing an earlier snapshot.

    Null fields are written explicitly, so every line carries every column.
    """
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def write_csv_export(df: DataFrame, path: str) -> str:
    """Export ``df`` as headered CSV at ``path``, replacing an earlier export.

    Text is written as is (no trimming), quotes inside a field are doubled (RFC 4180, as
    dashboard tools expect); a null is an empty field and an empty string is quoted, so
    both read back as they were written.
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "")
     .option("emptyValue", '""')
     .csv(path))
    return path


def publish_values(values: DataFrame, value_column: str, path: str | None = None,
                   kafka_options: dict[str, str] | None = None, topic: str | None = None) -> int:
    """Publish each row's text as one keyless UTF-8 message; return the number sent.

    With ``kafka_options`` the messages go to the topic through Spark's Kafka sink;
    otherwise they are appended, as a ``value`` binary column, to the Parquet folder
    ``path`` that stands in for the topic. The count is observed during the write
    itself, so the values are computed once.
    """
    sent = Observation("published")
    messages = (values.select(F.encode(F.col(value_column), "UTF-8").alias("value"))
                .observe(sent, F.count(F.lit(1)).alias("messages")))
    if kafka_options is not None:
        writer = messages.write.format("kafka").options(**kafka_options)
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
    elif path is not None:
        messages.write.mode("append").parquet(path)
    else:
        raise ValueError("give a Parquet path or Kafka options to publish to")
    return int(sent.get["messages"])
