"""Reading the landed tables.

A table lives under a root folder as ``<root>/<name>.parquet`` (one file or a folder of
part files). Reads are lazy: column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path`` under ``schema``, or an empty frame before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one published dataset (such as ``applications_daily_summary``) below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole table of the session catalog."""
    return spark.table(name)


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str, lower_bound: int, upper_bound: int,
                    num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole database table over JDBC in ``num_partitions`` parallel range queries.

    ``partition_column`` is a number, date or time. Its bounds only shape the ranges: rows
    beyond them are read too.
    """
    options = {"url": url, "dbtable": table, "partitionColumn": partition_column, "lowerBound": lower_bound,
               "upperBound": upper_bound, "numPartitions": num_partitions}
    return spark.read.format("jdbc").options(**(properties or {}), **options).load()


def save_catalog_table(df: DataFrame, name: str, path: str | None = None) -> str:
    """Replace catalog table ``name`` with ``df`` (Parquet; at ``path`` when given)."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name
