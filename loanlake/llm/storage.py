"""Cut lineage with Parquet tables in the shared folder, and turn small tables into DataFrames."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.session import run_dir


#: Whether Spark removes the shuffle files of a query as soon as it ends, instead of when its plan is collected.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Free the disk of the shuffles of what is written inside: it is read from its files from then on."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


#: For each open ``working_tables``, the folders that go when it ends.
WORKING: ContextVar[tuple[list[str], ...]] = ContextVar("working", default=())


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Free the disk of tables that are stored inside when the block ends, except those stored to last.

    Nothing that is read later may depend on them.
    """
    folders: list[str] = []
    token = WORKING.set((*WORKING.get(), folders))
    try:
        yield
    finally:
        WORKING.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, last: bool = False) -> DataFrame:
    """Write ``df`` once below the shared folder and return a reader of what was written.

    Values that differ between two runs of a plan, such as generated row ids, are fixed by
    this, and the loss of an executor never reaches behind the written files. A table that is
    stored to ``last`` outlives the innermost ``working_tables``.
    """
    path = run_dir(df.sparkSession, name)
    for folders in WORKING.get()[::-1][last:][:1]:
        folders.append(path)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A DataFrame of a few driver-side rows, made by Spark's own JSON reader."""
    text = F.lit(json.dumps(rows))
    return spark.range(1).select(F.inline(F.from_json(text, f"array<struct<{schema}>>")))


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``stored``, dealt into buckets by ``key``: joins on it then leave these rows where they are."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path, table = run_dir(spark, name), f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    with shuffles_freed(spark):
        df.repartition(buckets, key).write.option("path", path).bucketBy(buckets, key).saveAsTable(table, format="parquet")
    return spark.table(table)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Store the rows with a number of their own: ``row_id``, and the row itself in ``document``."""
    rows = df.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document"))
    return stored_by(rows, "row_id", "documents")
