"""Token alignment against a plain byte-by-byte version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from loanlake.llm import token_alignment
from loanlake.llm.bpe import byte_letters

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = ["", None, " ", "a", "  two  spaces ", "tab\tand\nline\n\n end", "x<|endoftext|>y <s> <0x41>", "a▁b and more", "Ünï çødé 日本語 👩‍👩 don't",
       "a\x1c b  c　d", "same words same words", "same words", "y" * 3000, "\u0000 nul"]


CONTENTS = tuple(open(f, "rb").read() for f in (BYTES, PIECES))


def texts():
    draw = random.Random(4)
    words = ["the", "Quick", "brown,", "fox.", "über", "12345", "unbelievable", "re-enter", "it's", "naïve", "(yes)", "\n", "data"]
    return ODD + [draw.choice(["", " "]) + " ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(40)]


def plain(rows):
    """The expected columns of each text, from the token of every byte."""
    first, second, letters = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES), byte_letters()
    first.encode_special_tokens = True
    found = []
    for text in rows:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        ids = (a.ids if text else [], second.encode(text) if text else [])
        spelled = ([bytes(letters[c] for c in first.id_to_token(i)) for i in ids[0]],
                   [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if not text or any(b"".join(s) != b" " + text.encode() for s in spelled):
            found.append(None)
            continue
        owners = [[k for k, t in enumerate(s) for _ in t] for s in spelled]
        links = sorted(set(zip(*owners)))
        groups, held = [], (set(), set())
        for at, (x, y) in enumerate(zip(*owners)):
            held[0].add(x), held[1].add(y)
            if at + 1 == len(owners[0]) or (owners[0][at + 1] != x and owners[1][at + 1] != y):
                groups.append("|".join(",".join(str(ids[k][i]) for i in sorted(held[k])) for k in (0, 1)))
                held = (set(), set())
        found.append((ids, [(ids[0][x], ids[1][y]) for x, y in links], groups))
    counts = Counter(pair for f in found if f for pair in set(f[1]))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    return [(0, 0, 0, "", 0, 0, 0) if f is None else (
        len(f[0][0]), len(f[0][1]), len(f[2]), hashlib.sha256(";".join(f[2]).encode()).hexdigest(), len(f[1]),
        sum(counts[p] == best[p[0]] for p in f[1]), sum(counts[p] for p in f[1])) for f in found]


def test_alignment_equals_the_plain_version(spark):
    rows = texts()
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], "doc_id long, text string, first string").repartition(5)
    want = dict(enumerate(plain(rows)))
    got = token_alignment.align_tokenizers(frame, *CONTENTS)
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == want
    # In several turns, as for more pairs than fit in memory.
    turns = token_alignment.align_tokenizers(frame, *CONTENTS, pairs_at_once=40)
    assert {r["doc_id"]: tuple(r)[1:] for r in turns.select(*got.columns).collect()} == want


def test_no_documents_and_no_tokens(spark):
    schema = "doc_id long, text string"
    assert token_alignment.align_tokenizers(spark.createDataFrame([], schema), *CONTENTS).count() == 0
    got = token_alignment.align_tokenizers(spark.createDataFrame([(None, None), (None, None), (1, "")], schema), *CONTENTS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(x, 0, 0, 0, "", 0, 0, 0) for x in (None, None, 1)], key=str)


def test_perfect_hash_gives_each_key_its_own_number():
    keys = np.unique(np.random.default_rng(0).integers(0, 2 ** 62, 50_000))
    places = token_alignment.PerfectHash(keys).places(keys)
    assert np.array_equal(np.sort(places), np.arange(len(keys)))
    assert len(token_alignment.PerfectHash(keys[:0]).places(keys[:0])) == 0
