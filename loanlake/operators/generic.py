"""Small generic steps the jobs share: named views, counts, ordered limits, the greatest row of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_over_views(spark: SparkSession, frames: dict[str, DataFrame], sql: str) -> DataFrame:
    """Name each frame as a session view and run ``sql`` over them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """One row with the number of rows of ``df`` under ``alias``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def limit_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of ``df``: the first ones under ``order_by`` (ascending, nulls first),
    or any ``n`` rows without an order. A top-n keeps only n rows per task."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def greatest_rows(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (nulls least), then by all other columns.

    The maximum of a struct is a partial aggregate: however many rows a key has, each task
    passes on one of them.
    """
    rest = [c for c in df.columns if c not in [*key, *order]]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*key).agg(best).select(*[F.col(c) if c in key else F.col("_best")[c].alias(c) for c in df.columns])
