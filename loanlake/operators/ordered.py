"""Rows in order within groups of any size: neighbours and running totals.

A window over a whole group puts all its rows into one task, which fails for a customer
with a tenth of all rows. Here the rows are sorted into ranges (blocks) of about equal size
over all groups, so that a large group spans several blocks. Windows run inside a block;
what crosses a border is one row per block, few enough to send to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.session import run_dir

BLOCK = "_block"


def in_blocks(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Store ``df`` sorted into blocks by ``group`` and ``order``, numbered in ``_block``.

    ``group`` and ``order`` together tell rows apart; ``group`` is never null. There are as
    many blocks as the session has shuffle partitions.
    """
    spark = df.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = run_dir(spark, "ordered-blocks")
    dealt = df.repartitionByRange(blocks, group, *order).withColumn(BLOCK, F.spark_partition_id())
    dealt.write.parquet(path)
    return spark.read.schema(dealt.schema).parquet(path)


def _inside(group: str, order: list[str]) -> Window:
    return Window.partitionBy(BLOCK, group).orderBy(*order)


def with_neighbour(blocks: DataFrame, group: str, order: list[str], columns: list[str], name: str,
                   ahead: bool = True) -> DataFrame:
    """Add ``name``: a struct of ``columns`` of the group's next row (or the one before), null if there is none."""
    row = F.struct(*columns)
    step, edge = (F.lead, F.min) if ahead else (F.lag, F.max)
    beyond = Window.orderBy(BLOCK)
    borders = blocks.groupBy(BLOCK).agg(edge(F.struct(group, *order, row.alias("_row"))).alias("_edge")).select(
        BLOCK, step("_edge").over(beyond).alias("_edge"))
    near = step(row).over(_inside(group, order))
    far = F.when(F.col(f"_edge.{group}") == F.col(group), F.col("_edge._row"))
    return blocks.withColumn("_near", near).join(F.broadcast(borders), BLOCK).withColumn(
        name, F.coalesce("_near", far)).drop("_near", "_edge")


def with_running_totals(blocks: DataFrame, group: str, order: list[str], totals: dict[str, str | Column]) -> DataFrame:
    """Add the sum of each column over the group's rows up to and including this one, as {name: column}."""
    sums = [F.sum(c).alias(f"_{n}") for n, c in totals.items()]
    # Only the first and the last group of a block can go on in another one.
    ends = blocks.groupBy(BLOCK).agg(F.array(F.min(group), F.max(group)).alias("_ends"))
    crossing = blocks.join(F.broadcast(ends), BLOCK).where(F.array_contains("_ends", F.col(group))).groupBy(BLOCK, group).agg(*sums)
    before = Window.partitionBy(group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = crossing.select(BLOCK, group, *[F.sum(f"_{n}").over(before).alias(f"_before_{n}") for n in totals])
    up_to = _inside(group, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Rows are dealt before the columns to add up are worked out, so that these need not travel.
    inside = blocks.repartition(BLOCK, group).select("*", *[F.sum(c).over(up_to).alias(n) for n, c in totals.items()])
    return inside.join(F.broadcast(carried), [BLOCK, group], "left").select(
        *blocks.columns, *[(F.coalesce(n, F.lit(0)) + F.coalesce(f"_before_{n}", F.lit(0))).alias(n) for n in totals])
