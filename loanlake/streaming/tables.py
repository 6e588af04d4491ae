"""Small helpers for tables that incremental jobs rewrite partition by partition."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Replace only the partitions present in ``df``; the others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(path))
