"""Ranked lexical search: the best documents for each of many queries.

Documents are read once and reduced to postings of the terms that queries hold. Each task then
takes its documents in segments. In a segment, every term has a list of documents with the score
it gives them, and a sparse table that tells the greatest score within any part of the list. The
sum of these maxima bounds what a document of an interval can score. The interval with the
highest bound is split at the document with the greatest single score, which is scored itself,
until no interval can hold a better document than those found.

All scores are whole numbers, so that they do not depend on the order of documents or tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.shingles import LOWER, TOGETHER, hashed_words
from loanlake.llm.storage import stored

#: Bytes between terms: all of ASCII but digits and letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Queries that are answered in one reading of the postings; more are dealt over several.
QUERIES = 5_000
#: Postings of a segment, its documents at most (as a power of two), and intervals split at a time.
POSTINGS, DOCUMENT_BITS, TOGETHER_SPLIT = 1_500_000, 20, 64
LAST = (1 << DOCUMENT_BITS) - 1


def term_hashes(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the terms of many texts, some texts at a time, and where each text starts and the last ends."""
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode().translate(LOWER))
        size += len(group[-1])
        if size > TOGETHER:
            yield hashed_words(group, BETWEEN)
            group, size = [], 0
    yield hashed_words(group, BETWEEN)


def postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, the number of terms of each document, and which of ``terms`` (sorted hashes) it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, often = [], [], []
            for words, borders in term_hashes(batch["text"].to_pylist()):
                sizes += np.diff(borders).tolist()
                place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                known = terms[place] == words
                owner = np.repeat(np.arange(len(borders) - 1), np.diff(borders))[known]
                found, counts = np.unique(owner * len(terms) + place[known], return_counts=True)
                cuts = np.searchsorted(found, np.arange(1, len(borders) - 1) * len(terms))
                held += [x.astype(np.int32).tobytes() for x in np.split(found % len(terms), cuts)]
                often += [x.astype(np.int32).tobytes() for x in np.split(counts, cuts)]
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes[:n], pa.int64()), pa.array(held[:n], pa.binary()), pa.array(often[:n], pa.binary())],
                                             ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_terms long, terms binary, counts binary")


def document_frequencies(found: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int32), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": held, "documents": total[held]})

    frequencies = np.zeros(terms, np.int64)
    for term, documents in found.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        frequencies[term] = documents
    return frequencies


class Segment:
    """Posting lists of some documents, with the greatest score of every stretch of twice the length below it."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, documents: np.ndarray, scores: np.ndarray, all_terms: int) -> None:
        # A posting is one number: its score, then its document, the first one greatest.
        order = np.lexsort((documents, terms))
        self.ids, self.keys = ids, (terms << DOCUMENT_BITS | documents)[order]
        self.starts = np.searchsorted(self.keys, np.arange(all_terms + 1) << DOCUMENT_BITS)
        longest = int(np.diff(self.starts).max(initial=1))
        self.table = np.zeros((longest.bit_length(), len(order)), np.int64)
        self.table[0] = (scores << DOCUMENT_BITS | (LAST - documents))[order]
        for level in range(1, len(self.table)):
            half = 1 << (level - 1)
            np.maximum(self.table[level - 1, :-half], self.table[level - 1, half:], out=self.table[level, :-half])
        self.flat = self.table.reshape(-1)

    def greatest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The greatest posting of each stretch; 0 for an empty one."""
        sizes = ends - starts
        level = np.frexp(np.maximum(sizes, 1).astype(np.float64))[1].astype(np.int64) - 1
        row, last = level * len(self.keys), np.left_shift(1, level)
        inside = sizes > 0
        a, b = np.where(inside, row + starts, 0), np.where(inside, row + ends - last, 0)
        return np.where(inside, np.maximum(self.flat[a], self.flat[b]), 0)

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this segment, as (-score, doc_id) in order."""
        held = self.starts[terms + 1] > self.starts[terms]
        terms, repeats = terms[held], repeats[held][:, None]
        if not len(terms):
            return best
        # Columns are intervals of documents, rows the stretch of each term's list that lies inside.
        low, starts, ends = np.zeros(1, np.int64), self.starts[terms][:, None], self.starts[terms + 1][:, None]
        greatest = self.greatest(starts, ends)
        while True:
            scores = (greatest >> DOCUMENT_BITS) * repeats
            bounds = scores.sum(axis=0)
            least, last_id = (-best[-1][0], best[-1][1]) if len(best) == k else (0, -1 << 63)
            # Documents are in the order of their ids: of equal scores, only earlier ones are better.
            open_ = np.flatnonzero((bounds > least) | ((bounds == least) & (least > 0) & (self.ids[np.minimum(low, len(self.ids) - 1)] < last_id)))
            if not len(open_):
                return best
            now = open_[np.argsort(-bounds[open_], kind="stable")[:TOGETHER_SPLIT]]
            later = np.setdiff1d(open_, now, assume_unique=True)
            document = LAST - (greatest[scores[:, now].argmax(axis=0), now] & LAST)
            keys = terms[:, None] << DOCUMENT_BITS | document
            at = np.searchsorted(self.keys, keys)
            holds = self.keys[np.minimum(at, len(self.keys) - 1)] == keys
            own = ((self.table[0][np.minimum(at, len(self.keys) - 1)] >> DOCUMENT_BITS) * holds * repeats).sum(axis=0)
            best = sorted([*best, *zip((-own).tolist(), self.ids[document].tolist())])[:k]
            new_starts, new_ends = np.hstack([starts[:, now], at + holds]), np.hstack([at, ends[:, now]])
            greatest = np.hstack([greatest[:, later], self.greatest(new_starts, new_ends)])
            low = np.concatenate([low[later], low[now], document + 1])
            starts, ends = np.hstack([starts[:, later], new_starts]), np.hstack([ends[:, later], new_ends])


def segments(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, length: int) -> Iterator[Segment]:
    """Postings with their scores, some documents at a time, in the order of their ids (null last)."""
    def made(rows: pa.Table) -> Segment:
        rows = rows.sort_by("doc_id")
        ids = rows["doc_id"].fill_null(2 ** 63 - 1).to_numpy()
        terms, counts = (np.frombuffer(b"".join(rows[c].to_pylist()), np.int32).astype(np.int64) for c in ("terms", "counts"))
        owner = np.repeat(np.arange(len(ids)), [len(x) // 4 for x in rows["terms"].to_pylist()])
        spread = (25 + 75 * rows["n_terms"].to_numpy() * documents // length)[owner]
        return Segment(ids, terms, owner, weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * spread)), len(weights))

    group, size = [], 0
    for batch in batches:
        group.append(batch)
        size += sum(map(len, batch["terms"].to_pylist())) // 4
        if size > POSTINGS or sum(b.num_rows for b in group) > LAST // 2:
            yield made(pa.Table.from_batches(group))
            group, size = [], 0
    if group:
        yield made(pa.Table.from_batches(group))


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item, with a score above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Returns
    item_id, rank (from 1), doc_id and score; of equal scores, the least doc_id comes first,
    null last. Terms are runs of letters, digits and all characters beyond ASCII, and only A to
    Z are lower-cased. A null text has no terms. Rows that repeat an item are ranked each.
    """
    rows = stored(items.select("item_id", F.col("text").cast("string")).withColumn("item", F.monotonically_increasing_id()), "search-items")
    parts = math.ceil(rows.count() / QUERIES)
    found = [search_part(docs, rows.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part), k) for part in range(max(parts, 1))]
    return reduce(DataFrame.union, found)


def search_part(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Answer queries few enough to send to every task."""
    spark, queries = docs.sparkSession, items.select("item", "text").collect()
    hashes = [words for found, borders in term_hashes([q["text"] for q in queries]) for words in np.split(found, borders[1:-1])]
    terms = np.unique(np.concatenate([*hashes, np.zeros(1, np.uint64)]))
    asked = [(q["item"], *np.unique(np.searchsorted(terms, words), return_counts=True)) for q, words in zip(queries, hashes) if len(words)]
    found = stored(postings(docs, terms), "postings")
    corpus = found.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("length")).first()
    documents, length = corpus["documents"], max(corpus["length"], 1)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in document_frequencies(found, len(terms)).tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in asked]
        for segment in segments(batches, weights, documents, length):
            best = [segment.search(held, repeats, known, k) for (_, held, repeats), known in zip(asked, best)]
        answers = [(item, None if doc == 2 ** 63 - 1 else doc, -score) for (item, _, _), known in zip(asked, best) for score, doc in known]
        yield pa.RecordBatch.from_arrays([pa.array([a[i] for a in answers], pa.int64()) for i in range(3)], ["item", "doc_id", "score"])

    answers = found.where("n_terms > 0").mapInArrow(run, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return items.select("item", "item_id").join(ranked, "item").select("item_id", "rank", "doc_id", "score")
