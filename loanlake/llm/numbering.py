"""Number the rows of groups without gaps, whatever the size of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are sorted together. A group of more rows is dealt over several blocks.
BLOCK_ROWS = 16_384


def numbered(df: DataFrame, group: str, key: str, name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: the row's place from 0 in its group, in the order of ``key``.

    ``key`` is a long, unique in the group and spread evenly over all longs (a hash). Equal
    ranges of it form blocks of about ``block_rows`` rows; each block is sorted by itself and
    starts where the blocks before it end. ``df`` must give the same rows each time it is
    read. The number of groups must be small (shards, lengths up to a bound): their sizes are
    broadcast. Rows with a null group are dropped.
    """
    sizes = df.groupBy(group).agg(F.ceil(F.count("*") / block_rows).alias("_blocks"))
    share = F.col(key) / F.lit(2.0 ** 64) + 0.5
    dealt = df.join(F.broadcast(sizes), group).withColumn(
        "_block", F.least(F.floor(share * F.col("_blocks")), F.col("_blocks") - 1)).drop("_blocks")
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_block").agg(F.count("*").alias("_n")).select(
        group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_block").orderBy(key)
    return (dealt.join(starts, [group, "_block"])
            .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1)
            .drop("_block", "_start"))
