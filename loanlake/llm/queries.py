"""Each operation applied to the whole of its table; all take (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import (bpe, exact_dedup, html_text, language, licences, near_dedup, ngram_join, packing, quality,
                          ranked_search, sharding, token_alignment)

SHARDS = 8


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Documents whose crc32(doc_id) leaves 2 when divided by 4 are held out to measure accuracy.
    """
    docs = documents(spark, root)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents name."""
    return licences.find_notices(documents(spark, root))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document, of which one stays."""
    rows = documents(spark, root).withColumn("row_id", F.monotonically_increasing_id())
    return near_dedup.near_duplicates(rows).drop("row_id")


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics of every document, and whether it is worth keeping."""
    return quality.rate(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(spark.read.parquet(f"{root}/pages.parquet"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards whose counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, root).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                          F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.shuffle_into_shards(sized, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Word-level tokens of every document: their number and digests of ids and decoded text."""
    return bpe.encode_and_decode(documents(spark, root), bpe.vocabulary_text("word_bpe_49k.json"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as byte-level tokens, packed into training sequences of 2048."""
    return packing.pack_documents(documents(spark, root), bpe.vocabulary_text("byte_bpe_50k.json"))


def distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which of the documents with the same text stays."""
    return exact_dedup.deduplicate(documents(spark, root))


def best_documents_by_item(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def documents_joined_by_word_runs(spark: SparkSession, root: str) -> DataFrame:
    """The group of documents that share most of their runs of four words, for each document."""
    return ngram_join.join_similar(documents(spark, root))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How byte-level and piece-level tokens line up in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.align_tokenizers(documents(spark, root), *[open(f, "rb").read() for f in files])
