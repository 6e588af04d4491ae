"""Quality rules, and an isolation forest over their statistics.

Fixed rules refuse very short and repetitive texts. For the others, random trees split a
sample of well-rated documents along the statistics until every row stands alone; a text that
such splits single out after a few steps is unlike good ones. The score from which a text is
refused is set from all rated documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from loanlake.llm.arrow import with_text_columns
from loanlake.llm.storage import stored

#: Rows that the forest is grown from, trees, and rows per tree.
SAMPLE_ROWS, TREES, TREE_ROWS = 20_000, 200, 256
#: Share of well-rated documents that may score above the limit.
GOOD_LOST = 0.002

WINDOW = 5
STATISTICS = pa.schema([(n, pa.int64()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")])

SPACE, SYMBOL, CAPITAL, MARK, FOLLOWS = (np.zeros(256, dtype=bool) for _ in range(5))
SPACE[[32, *range(9, 14)]] = True
SYMBOL[list(b"#*$%&|<>")] = True
CAPITAL[65:91] = True
MARK[list(b"!?")] = True
FOLLOWS[128:192] = True  # bytes that continue a character


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = ids[:len(ids) - WINDOW + 1]
    for k in range(1, WINDOW):  # exact: windows are renumbered after each word
        windows = np.unique(windows * len(numbers) + ids[k:len(ids) - WINDOW + 1 + k], return_inverse=True)[1]
    twice = np.bincount(windows)[windows] > 1
    starts = np.concatenate([twice.astype(np.int64), np.zeros(WINDOW - 1, dtype=np.int64)])
    return int(np.count_nonzero(np.convolve(starts, np.ones(WINDOW, dtype=np.int64))[:len(words)]))


def text_statistics(texts: list[str | None]) -> list[tuple]:
    rows = []
    for text in texts:
        data = (text or "").encode()
        words, codes = data.split(), np.frombuffer(data, np.uint8)
        seen: set[bytes] = set()
        lines = [x for x in data.split(b"\n") if x.strip()]
        repeated = sum(1 for x in lines if x in seen or seen.add(x))
        rows.append((len(words), len(codes) - int(np.count_nonzero(SPACE[codes] | FOLLOWS[codes])),
                     int(np.count_nonzero(SYMBOL[codes])), repeated, repeated_words(words),
                     int(np.count_nonzero(CAPITAL[codes])), int(np.count_nonzero(MARK[codes]))))
    return rows


#: What the forest looks at: shares that do not depend on the length, which the fixed rules judge.
SHAPE = {"chars_per_word": "word_chars / greatest(n_words, 1)", "symbol_share": "n_symbols / greatest(word_chars, 1)",
         "capital_share": "n_capitals / greatest(word_chars, 1)", "mark_share": "n_marks / greatest(word_chars, 1)"}


def expected_depth(n: int) -> float:
    """Mean depth of an unsuccessful search in a binary tree over ``n`` rows."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


class Forest:
    """Random trees in arrays: the feature and value of each split, or the depth at a leaf."""

    def __init__(self, rows: np.ndarray, margin: np.ndarray, seed: int = 0) -> None:
        """``margin``: how far beyond its rows a node may split each feature.

        Values that no row of the forest has then fall on an empty side.
        """
        rng = np.random.default_rng(seed)
        self.margin = margin
        self.trees, self.norm = [], max(expected_depth(min(TREE_ROWS, len(rows))), 1.0)
        for _ in range(TREES if len(rows) else 0):
            nodes: list[list[float]] = []  # feature (-1: leaf), split or depth, left, right
            self.grow(rows[rng.permutation(len(rows))[:TREE_ROWS]], 0, nodes, rng)
            self.trees.append(np.array(nodes))

    def grow(self, rows: np.ndarray, depth: int, nodes: list, rng: np.random.Generator) -> int:
        at, low, high = len(nodes), rows.min(axis=0) - self.margin, rows.max(axis=0) + self.margin
        nodes.append([-1, depth + expected_depth(len(rows)), 0, 0])
        if len(rows) > 1 and depth < math.log2(TREE_ROWS) + 2 and (high > low).any():
            f = int(rng.choice(np.flatnonzero(high > low)))
            split = rng.uniform(low[f], high[f])
            left = rows[:, f] < split
            sides = [self.grow(rows[s], depth + 1, nodes, rng) if s.any() else self.leaf(depth + 1, nodes)
                     for s in (left, ~left)]
            nodes[at] = [f, split, *sides]
        return at

    @staticmethod
    def leaf(depth: int, nodes: list) -> int:
        nodes.append([-1, depth, 0, 0])
        return len(nodes) - 1

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Near 1 for rows that few splits set apart, below 0.5 for common ones."""
        total = np.zeros(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), dtype=np.int64)
            while (inner := tree[at, 0] >= 0).any():
                i = np.flatnonzero(inner)
                node = tree[at[i]]
                right = rows[i, node[:, 0].astype(np.int64)] >= node[:, 1]
                at[i] = np.where(right, node[:, 3], node[:, 2]).astype(np.int64)
            total += tree[at, 1]
        return 2.0 ** -(total / max(len(self.trees), 1) / self.norm)


def rate(docs: DataFrame, labels: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Statistics and verdict for each document of ``docs`` (doc_id, text and ``carry``).

    ``labels`` holds doc_id and quality (1 good, 0 bad). Returns doc_id, the statistics,
    base_failed, kept, anomaly (the forest's score) and the carried columns. A null text has
    no words and fails the base rules. Without any rated document, the base rules decide alone.
    """
    measured = with_text_columns(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carry),
                                 text_statistics, STATISTICS)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = stored(measured.withColumns({n: F.expr(x) for n, x in SHAPE.items()} | {"base_failed": failed}), "text-statistics")
    ratings = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long")).agg(
        F.min("quality").alias("_quality"))
    rated = stored(measured.where(~F.col("base_failed")).select("doc_id", *SHAPE).join(ratings, "doc_id"), "rated-statistics")
    good = rated.where("_quality = 1").orderBy(F.xxhash64("doc_id"), *SHAPE).limit(SAMPLE_ROWS).select(*SHAPE).collect()
    spread = measured.agg(*[F.coalesce(F.stddev_pop(n), F.lit(0.0)) for n in SHAPE]).first()
    forest = Forest(np.array(good, dtype=float).reshape(-1, len(SHAPE)), np.array(spread) / 2)

    def score(batches):
        for batch in batches:
            rows = np.column_stack([batch[n].to_numpy(zero_copy_only=False) for n in SHAPE])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(rows))],
                                             names=[*batch.schema.names, "anomaly"])

    def scored(df: DataFrame) -> DataFrame:
        return df.mapInArrow(score, StructType([*df.schema.fields, StructField("anomaly", DoubleType())]))

    step = F.floor(F.col("anomaly") * 1000)
    counts = scored(rated).groupBy(step.alias("step"), "_quality").agg(F.count("*").alias("n")).collect()
    limit = score_limit([(r["step"], r["_quality"], r["n"]) for r in counts])
    return (scored(measured).withColumn("kept", ~F.col("base_failed") & (step < limit))
            .select("doc_id", *STATISTICS.names[:5], "base_failed", "kept", "anomaly", *SHAPE, *carry))


def score_limit(counts: list[tuple[int, int, int]]) -> int:
    """The lowest score, in thousandths, from which at most ``GOOD_LOST`` of good documents lie.

    It is raised as far as no further bad document escapes.
    """
    good = {s: n for s, q, n in counts if q == 1}
    bad = sorted(s for s, q, _ in counts if q != 1)
    allowed, limit = GOOD_LOST * sum(good.values()), 1001
    for s in sorted(good, reverse=True):
        allowed -= good[s]
        if allowed < 0:
            limit = s + 1
            break
        limit = s
    above = [s for s in bad if s >= limit]
    return above[0] if above else 1001
