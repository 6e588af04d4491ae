"""Ranked search against scoring every document for every item. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loanlake.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall((text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))


def plain(docs, items, k=10):
    bags = [(key, Counter(terms(text))) for key, text in docs]
    n = sum(bool(b) for _, b in bags)
    length = sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for key, bag in bags:
            m = 25 + 75 * sum(bag.values()) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, key is None, key or 0))
        out += [(item, i + 1, None if none else key, -score) for i, (score, none, key) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


def made_up():
    draw = random.Random(9)
    words = [f"w{i}" for i in range(60)] + ["Über", "über", "日本語", "a-b", "x_y", "THE", "the", "the", "the"]
    docs = [(i * 3, " ".join(draw.choices(words, k=draw.choice([1, 5, 30, 80])))) for i in range(300)]
    docs += [(2000 + i, docs[5][1]) for i in range(30)] + [(1, None), (4, ""), (7, "—"), (None, docs[8][1]), (10, "w1 " * 5000)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 25])))) for i in range(25)] + [(90, None), (91, "?!"), (92, "unseen"), (93, docs[5][1])]
    return docs, items


@pytest.mark.parametrize("queries", [5000, 10])
def test_best_documents_equal_scoring_all(spark, monkeypatch, queries):
    monkeypatch.setattr(ranked_search, "QUERIES", queries)
    docs, items = made_up()
    random.Random(1).shuffle(docs)
    got = ranked_search.search(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3),
                               spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int"))
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, items)


def test_segments_pass_on_what_they_found(monkeypatch):
    draw, count, width = np.random.default_rng(3), 900, 12
    monkeypatch.setattr(ranked_search, "POSTINGS", 400)
    monkeypatch.setattr(ranked_search, "TOGETHER_SPLIT", 3)
    held = [np.flatnonzero(draw.random(width) < draw.choice([.1, .5])).astype(np.int32) for _ in range(count)]
    often = [draw.integers(1, 4, len(h)).astype(np.int32) for h in held]
    batch = pa.RecordBatch.from_pydict({"doc_id": draw.permutation(count), "n_terms": [int(o.sum()) + 1 for o in often],
                                        "terms": [h.tobytes() for h in held], "counts": [o.tobytes() for o in often]})
    weights, asked, repeats = draw.integers(0, 9, width), np.array([1, 3, 4, 8]), np.array([1, 2, 1, 1])
    batches = [batch.slice(i, 100) for i in range(0, count, 100)]
    parts, best = list(ranked_search.segments(iter(batches), weights, count, 3000)), []
    for part in parts:
        best = part.search(asked, repeats, best, 10)
    spread = [25 + 75 * n * count // 3000 for n in batch["n_terms"].to_pylist()]
    scores = [sum(int(r * weights[t]) * (10 ** 9 * int(n) // (1000 * int(n) + 8 * m)) for t, r in zip(asked, repeats) for n in o[h == t])
              for h, o, m in zip(held, often, spread)]
    assert len(parts) > 3 and best == sorted((-s, d) for s, d in zip(scores, batch["doc_id"].to_pylist()) if s)[:10]


def test_no_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in ranked_search.search(docs, items).collect()] == plain([(1, "a b")], [(1, "a")])
