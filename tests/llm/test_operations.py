"""Each operation against a plain version of it or a round trip, on small rows made for the tests."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import tempfile
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from loanlake.llm import (bpe, exact_dedup, html_text, language, licences, near_dedup, packing, quality,
                          sharding, storage)

SCHEMA = "doc_id long, text string, kept string, lang string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: plain, changed and repeated ones, and null, empty, odd and long rows."""
    rng = random.Random(3)
    base = [sentence(rng, 120) for _ in range(30)]
    texts = [*base, *base[:5], base[0].upper()]
    for t in base[:10]:
        words = t.split()
        words[60] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n ", "Ünï   Σ “x”", "a" * 5000, "x<|endoftext|>y", sentence(rng, 6000)]
    rows = [(i, t, "clash", "xx") for i, t in enumerate(texts)] + [(None, base[1], None, None), (3, base[3], "clash", "xx")]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_are_exact_and_gapless(docs):
    out = sharding.shuffle_into_shards(docs, 8).collect()
    assert len(out) == docs.count()
    slots = defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_hypergeometric_mean_and_margins():
    rng = random.Random(1)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(sum(draws) / 4000 - 6) < 0.15 and min(draws) >= 0 and max(draws) <= 20
    matrix = sharding.communication_matrix([5, 0, 17, 9], 8, 0)
    assert [sum(r) for r in matrix] == [5, 0, 17, 9] and sorted(map(sum, zip(*matrix))) == [3, 4, 4, 4, 4, 4, 4, 4]


def test_exact_copies(docs):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[hashlib.sha256((r["text"] or "").translate(low).encode()).hexdigest()].append(r["doc_id"])
    out = exact_dedup.deduplicate(docs).collect()
    assert Counter(r["text_sha256"] for r in out) == {k: len(v) for k, v in groups.items()}
    for r in out:
        own = groups[r["text_sha256"]]
        assert r["group_size"] == len(own) and r["keep_id"] == max((i for i in own if i is not None), default=None)
    assert sum(r["kept"] for r in out) == len(groups)


def test_word_tokens_equal_the_library(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    out = bpe.encode_and_decode(docs, bpe.vocabulary_text("word_bpe_49k.json")).collect()
    want = []
    for r in docs.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        want.append((r["doc_id"], len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert Counter(map(tuple, out)) == Counter(want)


def test_packing_places_every_token_once(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    out = packing.pack_documents(whole, bpe.vocabulary_text("byte_bpe_50k.json")).collect()
    ids = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in whole.collect()}
    total, sequences = Counter(), defaultdict(list)
    for r in out:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        total[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert total == {k: len(v) for k, v in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_plan_uses_all_pieces_and_few_sequences():
    rng = random.Random(5)
    counts = Counter(rng.randint(1, 2048) for _ in range(5000))
    plan = packing.plan_sequences(dict(counts))
    used = Counter()
    for lengths, n in plan:
        assert n > 0 and sum(lengths) <= 2048
        for x in lengths:
            used[x] += n
    assert used == counts
    # No plan needs fewer sequences than all tokens fill, or than there are pieces of over half a sequence.
    least = max(sum(x * n for x, n in counts.items()) / 2048, sum(n for x, n in counts.items() if x > 1024))
    assert sum(n for _, n in plan) <= 1.01 * least + 1


def test_quality_statistics_against_plain_counts(docs):
    for r in docs.collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        got = quality.text_statistics([r["text"]])[0]
        assert got[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), 0, len(covered))
    assert quality.text_statistics(["a b c d e f a b c d e f\nx\nx\n\n\n"])[0][3:5] == (1, 12)


def test_forest_refuses_unlike_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 60), 1) for i in range(150)] + [(i, " ### ".join(sentence(rng, 60).split()), 0) for i in range(150, 170)]
    out = quality.rate(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
                       spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")).collect()
    assert all(r["kept"] == (r["doc_id"] < 150) for r in out)


def test_language_of_held_out_texts(spark):
    rng, letters = random.Random(4), {"xx": "abcdefg", "yy": "nopqrst"}
    rows = [(i, " ".join("".join(rng.choices(letters[k], k=5)) for _ in range(40)), k) for i in range(60) for k in letters]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 40"))
    out = language.identify(table.where("doc_id >= 40"), model, carry=("lang",)).collect()
    assert len(out) == 40 and all(r["lang"] == r["lang_pred"] and not r["rejected"] and 0 <= r["score"] <= 1 for r in out)
    odd = language.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "² ½ ① Ⅷ _")], "doc_id long, text string"), model)
    assert {(r["lang_pred"], r["rejected"]) for r in odd.collect()} == {("und", True)}


def test_unknown_languages_are_rejected_at_any_length(spark):
    """Made-up languages of different letters, of which one is not learned."""
    rng, letters = random.Random(9), {"xx": "abcdefg", "yy": "nopqrst", "zz": "hijkuvw"}
    rows = [(i, " ".join("".join(rng.choices(letters[k], k=5)) for _ in range(n)), k)
            for i in range(40) for k in letters for n in (3, 12, 300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 30 and lang <> 'zz'"))
    assert min(model.limits.values()) > 0
    out = language.identify(table.where("doc_id >= 30"), model, carry=("lang",)).collect()
    assert len(out) == 90 and all(r["rejected"] == (r["lang"] == "zz") for r in out)


def test_near_copies_against_all_pairs(docs):
    rows = docs.withColumn("row_id", F.monotonically_increasing_id())
    bags = []
    for r in docs.collect():
        words = re.findall(r"[a-zà-öø-ÿσ0-9]+", (r["text"] or "").lower())
        n = min(5, len(words))
        bags.append(Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if words else Counter())
    group = list(range(len(bags)))
    for i, a in enumerate(bags):
        for j in range(i):
            if (a & bags[j]).total() >= 0.8 * max((a | bags[j]).total(), 1):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = near_dedup.near_duplicates(rows).collect()
    assert sorted(r["class_size"] for r in out if r["kept"]) == sorted(Counter(group).values())


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffles():
        return set(glob.glob(f"{tempfile.gettempdir()}/blockmgr-*/*/shuffle_*.data"))

    before = shuffles()
    written = storage.stored(spark.range(1000).repartition(5, "id"), "numbers")
    end = time.time() + 20
    while shuffles() - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffles() - before
    assert written.count() == 1000


def test_near_copies_with_fixed_row_ids(docs):
    rows = storage.with_row_ids(docs).select("row_id", "document.doc_id", "document.text")
    assert sorted(map(str, near_dedup.near_duplicates(rows, fixed=True).collect())) == sorted(map(str, near_dedup.near_duplicates(rows).collect()))


def test_licences_found_anywhere(spark):
    rng = random.Random(6)
    rows = [(i, f"{sentence(rng, 30)} {text}. {sentence(rng, 30)}") for i, (_, text) in enumerate(licences.NOTICES)]
    rows += [(100, None), (101, "the MIT"), (102, sentence(rng, 200))]
    out = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in out) == [(i, name) for i, (name, _) in enumerate(licences.NOTICES)]


def test_versions_of_a_licence_are_told_apart(spark):
    texts = [f"This work is licensed under the GNU General Public License, version {v}" for v in (2, 3)]
    out = licences.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in out) == [(0, "GPL-2.0"), (1, "GPL-3.0")]


def test_licences_in_other_words(spark):
    """Made-up headers in the usual wordings."""
    gnu = ("This program is free software; you can redistribute it and/or\n# modify it under the terms of the GNU %s Public License\n"
           "# as published by the Free Software Foundation; either version %s\n# of the License, or (at your option) any later version.")
    texts = {
        "Licensed under the MIT License.": ["MIT"], "// SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"], "# SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
        "licensed under the GNU General Public License, version 2": ["GPL-2.0"], "Our code is available under GPLv3, as is this.": ["GPL-3.0"],
        gnu % ("General", "2"): ["GPL-2.0"], gnu % ("General", "3"): ["GPL-3.0"], gnu % ("Lesser General", "2.1"): ["LGPL-2.1"],
        gnu % ("Lesser General", "3"): ["LGPL-3.0"], gnu % ("Affero General", "3"): ["AGPL-3.0"],
        "Photos are shared under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "Text released under CC0 by its author": ["CC0-1.0"], "It is distributed under the 2-clause BSD license": ["BSD-2-Clause"],
        "Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.": ["BSD-3-Clause"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": ["MPL-2.0"],
        "released under pressure and mit": [], "licensed under the Apache License, Version 1.1": []}
    out = licences.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = defaultdict(list)
    for row in sorted(out, key=lambda r: r["licence"]):
        found[row["doc_id"]].append(row["licence"])
    assert {text: found[i] for i, text in enumerate(texts)} == texts


def test_article_text_without_the_rest():
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Home, here.</a></nav><div class='ad'>Buy this, now.</div>"
            "<article><h1>Title</h1><p>One &amp; two,\n three. <b>Four</b>, five.<p>Short.</article>"
            "<div id=comments><p>Me, too. Yes, really.</p></div><footer>&copy; all, rights.</footer>")
    assert html_text.main_text(page) == "Title\nOne & two, three. Four, five.\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class=no-sidebar", "div class='post comments-open'", "form"])
@pytest.mark.parametrize("article", ["article", "div"])
def test_article_in_a_wrapper(wrapper, article):
    text = "One, two and three. Four, five and six, which is all there is to say here."
    page = (f"<body><nav>Home</nav><{wrapper}><{article}><p>{text}</p><p>{text}</p></{article}><div class=sidebar><p>More, here.</p></div>"
            f"</{wrapper.split()[0]}><div class=ad><p>Buy this, now.</p></div>")
    assert html_text.main_text(page) == f"{text}\n{text}"


def test_long_comments_are_no_wrapper():
    comment = "<article><p>Me too, and yes, really, I do think so. It goes on, and on, and on.</p></article>"
    assert html_text.main_text(f"<main><article><p>One, two.</p></article><div id=comments>{comment * 9}</div></main>") == "One, two."
