"""Exact deduplication against a stored index of text digests.

The index is a table bucketed and sorted by digest. New documents are reduced to one row per
digest, joined against the index by a sort-merge anti-join, and only unseen digests are
appended, so that a new delivery is never compared with more than the digests before it.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.storage import stored
from loanlake.session import run_dir


def normalised(text: str) -> F.Column:
    """The text with A-Z in lower case and all else as it is; null becomes empty."""
    t = F.coalesce(F.col(text), F.lit(""))
    # In a text of single bytes, Spark's faster general function does just that.
    return F.when(F.octet_length(t) == F.char_length(t), F.lower(t)).otherwise(
        F.translate(t, string.ascii_uppercase, string.ascii_lowercase))


class DigestIndex:
    """Digests seen so far, each with the row that stands for it.

    ``path`` is a folder on shared storage. An index written there earlier is taken up again
    under ``table``; ``buckets`` must then be as it was.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int) -> None:
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets
        if not spark.catalog.tableExists(table):
            spark.sql(f"CREATE TABLE {table} (digest BINARY, doc_id BIGINT, row_id BIGINT) USING parquet "
                      f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, rows: DataFrame) -> None:
        """Append the digests of ``rows`` (digest, doc_id, row_id) that the index lacks.

        Of equal digests in ``rows``, the row with the largest doc_id stands for all; of rows
        that share this doc_id too, the one with the largest row_id.
        """
        newest = (rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row_id")).alias("keep"))
                  .select("digest", "keep.doc_id", "keep.row_id").repartition(self.buckets, "digest"))
        unseen = newest.join(self.spark.table(self.table).select("digest").hint("merge"), "digest", "left_anti")
        (unseen.write.mode("append").format("parquet").option("path", self.path)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)


def deduplicate(docs: DataFrame, digests_per_bucket: int = 2_000_000) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): which document of its group stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256. Texts are equal when identical
    after lower-casing A-Z; a null text counts as empty. The largest doc_id stays; null ids
    come last, and of rows that repeat text and id exactly one stays. The later half of the
    ids is entered into a new index first, so that the earlier half meets the documents that
    win over it. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row_id"),
                              F.unhex(F.sha2(normalised("text"), 256)).alias("digest")), "digests")
    size = rows.agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", run_dir(spark, "digest-index"),
                        8 + size["n"] // digests_per_bucket)
    middle = ((size["low"] or 0) + (size["high"] or 0)) // 2
    later = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    index.add(rows.where(later))
    index.add(rows.where(~later))
    repeated = rows.groupBy("digest").agg(F.count("*").alias("group_size")).where("group_size > 1")
    groups = stored(index.entries().select("digest", F.col("doc_id").alias("keep_id"), F.col("row_id").alias("keep_row"))
                    .join(repeated, "digest"), "digest-groups")
    return rows.join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row_id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
