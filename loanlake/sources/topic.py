"""Bounded snapshots of a message topic.

A snapshot holds every message present when the read starts, each partition from its
earliest to its latest offset, read once. With a broker this is Spark's Kafka batch
source with fixed end offsets; without one, the same snapshot is a table of consumed
messages (``topic, msg_partition, msg_offset, msg_key, msg_value, broker_ts, ts_type``).
Both give the same columns, so every later step is shared.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.schemas import DEFAULT_TOPIC

SNAPSHOT_COLUMNS = ["topic", "msg_partition", "msg_offset", "msg_value", "broker_ts"]

#: Environment variables that may hold the broker credentials.
USER_ENV = "LOANLAKE_KAFKA_USERNAME"
PASSWORD_ENV = "LOANLAKE_KAFKA_PASSWORD"


def security_options(protocol: str | None, mechanism: str | None, jaas_config: str | None) -> dict[str, str]:
    """Broker login options, only those that are non-empty.

    Credentials alone select an encrypted SCRAM-SHA-512 login.
    """
    if jaas_config:
        protocol, mechanism = protocol or "SASL_SSL", mechanism or "SCRAM-SHA-512"
    named = {"kafka.security.protocol": protocol, "kafka.sasl.mechanism": mechanism, "kafka.sasl.jaas.config": jaas_config}
    return {k: v for k, v in named.items() if v}


def kafka_read_options(servers: str, topic: str = DEFAULT_TOPIC,
                       security_protocol: str | None = None,
                       sasl_mechanism: str | None = None,
                       jaas_config: str | None = None,
                       min_partitions: int | None = None,
                       end_offsets: dict[int, int] | None = None) -> dict[str, str]:
    """Options of a bounded Kafka read; a security option is set only when non-empty.

    ``end_offsets`` gives the offset after the last message of each partition, so that all
    actions of a run see one snapshot while producers keep writing. Without it, each action
    reads up to what is latest then: read the topic once and go on from what was written, as
    the jobs do. Offsets lost to retention fail the read
    (Spark's default) rather than silently shrinking the snapshot. ``min_partitions``
    splits large topic partitions over more Spark tasks.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "endingOffsets": json.dumps({topic: {str(p): o for p, o in end_offsets.items()}}) if end_offsets else "latest",
    }
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options | security_options(security_protocol, sasl_mechanism, jaas_config)


def kafka_write_options(servers: str, security_protocol: str | None = None,
                        sasl_mechanism: str | None = None, jaas_config: str | None = None) -> dict[str, str]:
    """Options of a Kafka write; a security option is set only when non-empty."""
    return {"kafka.bootstrap.servers": servers} | security_options(security_protocol, sasl_mechanism, jaas_config)


def scram_jaas_from_env(mechanism: str = "SCRAM-SHA-512") -> str | None:
    """A JAAS line built from credentials in the environment, or None when unset.

    The secret is only passed to the reader's options; it is never logged or shown.
    """
    user, password = os.environ.get(USER_ENV), os.environ.get(PASSWORD_ENV)
    if not user or not password:
        return None
    module = ("org.apache.kafka.common.security.scram.ScramLoginModule"
              if mechanism.upper().startswith("SCRAM")
              else "org.apache.kafka.common.security.plain.PlainLoginModule")
    return f'{module} required username="{user}" password="{password}";'


def read_topic_bounded(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                       security_protocol: str | None = None,
                       sasl_mechanism: str | None = None,
                       jaas_config: str | None = None,
                       min_partitions: int | None = None,
                       end_offsets: dict[int, int] | None = None) -> DataFrame:
    """Bounded read of ``topic`` from a Kafka cluster, in snapshot columns.

    Needs the Spark Kafka connector on the classpath.
    """
    options = kafka_read_options(servers, topic, security_protocol, sasl_mechanism, jaas_config,
                                 min_partitions, end_offsets)
    raw = spark.read.format("kafka").options(**options).load()
    return raw.select(
        F.col("topic"), F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"), F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def topic_snapshot(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The messages of one topic from a table of consumed messages, in snapshot columns.

    Key, timestamp type and headers are dropped; values stay bytes.
    """
    return messages.filter(F.col("topic") == F.lit(topic)).select(*SNAPSHOT_COLUMNS)


def read_topic_table(spark: SparkSession, path: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """A bounded snapshot from a Parquet table of consumed messages."""
    return topic_snapshot(spark.read.parquet(path), topic)
