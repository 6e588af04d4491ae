"""Near-duplicate documents by weighted MinHash over runs of five words.

A document is a bag of word runs: a run that occurs three times has weight 3. For every run,
Poisson processes over the weight axis (0, 1], (1, 2], (2, 4], (4, 8], ... throw points onto
the registers of the signature; a document sees the points below its own weight, and each
register keeps its earliest. Two documents agree in a register with a probability equal to
their weighted Jaccard similarity. Documents that agree in all registers of a band are
compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.arrow import with_text_columns
from loanlake.llm.groups import groups_that_meet
from loanlake.llm.ngram_join import meeting_links
from loanlake.llm.shingles import mixed, shingles, words_by_text
from loanlake.llm.storage import stored, working_tables

#: The similarity that links two documents, in percent.
PERCENT = 80
#: At the similarity asked for, 48 bands of 7 registers miss one pair in 80,000. Documents that
#: share a passage, but little else, hardly ever agree in a band.
BANDS, ROWS = 48, 7
#: Documents that a task compares with each other, or with as many others.
BLOCK = 1024
REGISTERS = BANDS * ROWS


def signatures(items: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The earliest point in each register of ``n`` documents, whose distinct ``items`` have integer weights."""
    registers = np.full(n * REGISTERS, np.inf)
    # One process for each item and each interval of the weight axis that its weight reaches.
    levels = [(0, items, weights, owner)]
    for level in range(1, int(weights.max(initial=1) - 1).bit_length() + 1):
        reached = weights > 1 << (level - 1)
        levels.append((level, items[reached], weights[reached], owner[reached]))
    seed = np.concatenate([x + np.uint64(level * 0xD1342543DE82EF95 % 2 ** 64) for level, x, _, _ in levels])
    low = np.concatenate([np.full(len(x), 1 << level >> 1) for level, x, _, _ in levels])
    weight, owner = (np.concatenate([x[k] for x in levels]) for k in (2, 3))
    size, time, drawn = np.maximum(low, 1), np.zeros(len(seed)), 0
    while len(seed):
        for _ in range(1 if len(seed) > 4096 else 8):
            drawn += 1
            point = mixed(seed + np.uint64(drawn * 0x9E3779B97F4A7C15 % 2 ** 64))
            time = time - np.log(((point >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / size
            height = low + ((mixed(point) >> np.uint64(11)) * 2.0 ** -53 * size).astype(np.int64)
            seen = height < weight
            place = owner * REGISTERS + (point % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(registers, place[seen], time[seen])
        early = time < registers.reshape(n, REGISTERS).max(axis=1)[owner]
        seed, low, size, weight, time, owner = (x[early] for x in (seed, low, size, weight, time, owner))
    return registers.reshape(n, REGISTERS)


SKETCH = pa.schema([("digest", pa.binary()), ("bands", pa.list_(pa.int64())), ("body", pa.string())])


def sketches(texts: list[str | None]) -> list[tuple]:
    """A digest of the bag, a key per band, and the text itself; all null for a text without words."""
    rows = []
    for words, ends in words_by_text(texts):
        bags = [np.sort(shingles(words[a:b])) for a, b in zip(ends[:-1], ends[1:])]
        owner = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
        runs, first, counts = repeats(bags, owner)
        registers = signatures(runs[first], counts, owner[first], len(bags)).view(np.uint64).reshape(-1, BANDS, ROWS)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bags), 1))
        for k in range(ROWS):
            keys = mixed(keys + registers[:, :, k])
        for bag, bands in zip(bags, keys.view(np.int64)):
            rows.append((hashlib.md5(bag.tobytes()).digest(), bands, texts[len(rows)]) if len(bag) else (None, None, None))
    return rows


def repeats(bags: list[np.ndarray], owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of some sorted bags, where each different run of a bag starts, and how often it occurs."""
    runs = np.concatenate(bags)
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return runs, first, np.diff(np.append(first, len(runs)))


def bag_items(texts: list[str]) -> Iterator[np.ndarray]:
    """Each text's bag of word runs as a set in which repeats are told apart."""
    for words, ends in words_by_text(texts):
        for a, b in zip(ends[:-1], ends[1:]):
            bag = np.sort(shingles(words[a:b]))
            runs, first, counts = repeats([bag], np.zeros(len(bag), np.int64))
            repeat = (np.arange(len(runs)) - np.repeat(first, counts)).astype(np.uint64)
            yield np.unique(mixed(runs + repeat * np.uint64(0x9E3779B97F4A7C15)))


def links_of_meeting(met: pa.Table) -> pa.Table:
    return meeting_links(met, bag_items, PERCENT)


def near_duplicates(docs: DataFrame, fixed: bool = False) -> DataFrame:
    """The class of near copies that each document belongs to, and whether it stays.

    ``docs`` has row_id (unique; may be generated in the plan), doc_id and text. Returns
    row_id, doc_id, class_id (the doc_id that stays), class_size and kept. The document with
    the least id stays, null ids last. Texts without a word are never copies of each other.
    If ``docs`` is ``fixed``, so that a row has the same id each time, its texts are read again
    instead of being stored once more.
    """
    with working_tables(docs.sparkSession):
        texts = docs.select("row_id", F.col("doc_id").cast("long"), F.col("text").cast("string"))
        # Without a body, the last field is left out.
        drawn = stored(with_text_columns(texts, sketches, SKETCH.remove(2) if fixed else SKETCH), "sketches")
        bodies = texts.select(F.col("row_id").alias("node"), F.col("text").alias("body")) if fixed else drawn.select(F.col("row_id").alias("node"), "body")
        order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
        copies = stored(drawn.where("digest is not null").groupBy("digest").agg(
            F.min(order).alias("first"), F.count("*").alias("n"), F.min(F.struct("row_id", "bands")).alias("node"))
            .select("digest", "first", "n", F.col("node.row_id").alias("node"), "node.bands"), "copies")
        # One document stands for all with the same bag of word runs.
        groups = groups_that_meet(copies.select(F.explode("bands").alias("key"), "node"), bodies, links_of_meeting, BLOCK)
        placed = stored(copies.drop("bands").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "copies")
        classes = placed.groupBy("root").agg(F.min("first").alias("first"), F.sum("n").alias("class_size"))
        verdict = stored(placed.select("digest", "root").join(classes, "root").select("digest", "first", "class_size"), "classes")
        return stored(drawn.select("row_id", "doc_id", "digest").join(verdict, "digest", "left").select(
            "row_id", "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
            F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
            F.coalesce(F.col("first.row_id") == F.col("row_id"), F.lit(True)).alias("kept")), "verdicts", last=True)
