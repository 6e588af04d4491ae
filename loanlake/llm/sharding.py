"""A uniform shuffle of rows into shards of exact sizes.

The rows of every input partition are permuted by themselves and dealt to the shards. How many
rows go from a partition to a shard is drawn beforehand from the multivariate hypergeometric
distribution, so that the counts are those of a uniform permutation of all rows and every
shard gets exactly its size. Each shard then permutes what it received.
"""

from __future__ import annotations

import math
import random
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.numbering import numbered
from loanlake.llm.storage import small_table, stored


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items, taken without return from ``good + bad``, are good.

    Inversion that walks outward from the most likely count; it takes about as many steps as
    the standard deviation, and works for populations far beyond a billion.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def log_ways(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    p = math.exp(log_ways(good, mode) + log_ways(bad, draws - mode) - log_ways(good + bad, draws))
    left = rng.random() - p
    down, up, p_down, p_up = mode, mode, p, p
    while left > 0 and (p_down > 0 or p_up > 0):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        else:
            p_up = 0.0
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        else:
            p_down = 0.0
    return mode


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows sent from each partition to each shard; shard sizes are at most one apart."""
    rng = random.Random(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        counts, others = [], sum(room)
        for s in range(shards):
            others -= room[s]
            k = hypergeometric(rng, room[s], others, n)
            counts.append(k)
            room[s] -= k
            n -= k
        matrix.append(counts)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in the shard).

    Shard sizes differ by one row at most. Every row counts, whatever it holds: nulls, equal
    rows and empty texts are placed like all others, and an empty table stays empty. Columns
    named ``shard`` or ``slot`` in the input are replaced.
    """
    spark = df.sparkSession
    row = F.monotonically_increasing_id()
    rows = stored(df.select(F.struct("*").alias("row"), F.spark_partition_id().alias("_part"),
                            F.xxhash64(F.lit(2 * seed), row).alias("_local"),
                            F.xxhash64(F.lit(2 * seed + 1), row).alias("_final")), "shards")
    parts = sorted((r["_part"], r["n"]) for r in rows.groupBy("_part").agg(F.count("*").alias("n")).collect())
    matrix = communication_matrix([n for _, n in parts], shards, seed)
    ends = small_table(spark, [{"_part": p, "_ends": list(accumulate(counts))}
                               for (p, _), counts in zip(parts, matrix)], "_part int, _ends array<bigint>")
    local = F.row_number().over(Window.partitionBy("_part").orderBy("_local"))
    dealt = (rows.withColumn("_place", local).join(ends, "_part")
             .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
             .drop("_part", "_ends", "_place", "_local"))
    placed = numbered(dealt, "shard", "_final", "slot")
    kept = [F.col("row")[c].alias(c) for c in df.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, F.col("shard").cast("int"), F.col("slot").cast("long"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to a folder ``shard=N`` below ``path``, its files sorted by slot."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
