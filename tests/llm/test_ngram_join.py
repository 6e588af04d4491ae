"""The n-gram join against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import string

from loanlake.llm import ngram_join

SCHEMA = "doc_id long, text string, centre string, n_shingles int"


def runs(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def all_pairs(rows):
    """doc_id -> (size, least doc_id reachable), by comparing every document with every other."""
    sets = {key: runs(text) for key, text in rows}
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


def made_up_texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = [draw.choice(words) for _ in range(60)]
    out = []
    for _ in range(25):
        text = [draw.choice(words) for _ in range(draw.choice([3, 5, 12, 40, 150]))]
        if draw.random() < 0.4:
            text += passage
        out.append(" ".join(text))
        for _ in range(draw.randrange(6)):
            changed = list(text)
            for _ in range(draw.randrange(1 + len(text) // 40) + draw.randrange(2)):
                changed[draw.randrange(len(changed))] = draw.choice(words)
            out.append(draw.choice(" \n\t").join(changed))
    return out + [out[0].upper(), out[1], "", None, " \t ", "one", "One", "a b c", "A B C ", "a b c d", "Ä b c", "ä b c", "x" * 5000, "long " * 9000]


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = [(7 * i + 3, text) for i, text in enumerate(made_up_texts())]
    want = all_pairs(rows)
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert {r[0]: tuple(r)[1:] for r in ngram_join.join_similar(frame).collect()} == want


def test_large_meetings_in_blocks_lose_no_link(spark, monkeypatch):
    draw = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(120):
        text = list(base)
        for _ in range(draw.randrange(6)):
            text[draw.randrange(120)] = f"v{draw.randrange(99)}"
        rows.append((i, " ".join(text)))
    monkeypatch.setattr(ngram_join, "BLOCK", 25)
    got = ngram_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == all_pairs(rows)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (None, text), (5, text), (5, text), (None, None), (None, "alone")]
    got = ngram_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 27, 5)] * 2 + [(5, 27, 5)] * 2 + [(None, 0, None), (None, 1, None)], key=str)


def test_no_documents(spark):
    assert ngram_join.join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
