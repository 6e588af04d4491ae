"""Language identification by the nearest of several centroids per language.

A text becomes a unit vector of hashed letter n-grams, weighted by how rare they are among
all training documents. Each language is described by a few cluster centres of such vectors.
The language of the centre with the largest cosine wins; a text far from every centre, for
one of its length, is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.arrow import with_text_columns

#: Hashed n-grams, centres per language, and training documents per language for the centres.
DIMENSIONS, CENTRES, SAMPLE_PER_LANGUAGE = 4096, 3, 400
#: A text is rejected below this share of the cosine that all but ``LOWEST`` of the texts of its length reach.
REJECTED_BELOW, LOWEST = 0.75, 0.001
#: Texts that such a cosine must rest on; lengths with fewer are taken together with the nearest ones.
ENOUGH = 50
#: Size classes: bits of the number of characters.
SIZES = range(1, 33)
#: Characters taken at a time.
CHUNK = 1 << 20

#: Numbers such as a raised two or a Roman eight are no letters.
LETTER = regex.compile(r"\p{L}")
CODE = np.zeros(256, dtype=np.uint32)
CODE[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


def gram_counts(text: str) -> np.ndarray:
    """Counts of hashed pairs and triples of letter bytes; other characters count as one gap."""
    counts = np.zeros(DIMENSIONS)
    for at in range(0, len(text), CHUNK):
        codes = CODE[np.frombuffer(f" {text[at:at + CHUNK].lower()} ".encode(), np.uint8)]
        codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
        pairs = codes[:-1] * np.uint32(257) + codes[1:]
        triples = pairs[:-1] * np.uint32(257) + codes[2:] + np.uint32(1 << 24)
        for grams in (pairs, triples):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def unit_vector(text: str, rarity: np.ndarray) -> np.ndarray:
    vector = np.log1p(gram_counts(text)) * rarity
    return (vector / max(float(np.linalg.norm(vector)), 1e-12)).astype(np.float32)


def centres_of(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Centres of a clustering by cosine."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.permutation(len(vectors))[:CENTRES]]
    for _ in range(12):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k]
                         for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


class Model:
    """Rarity of the n-grams, centres with their languages, and the least cosine by text length."""

    def __init__(self, rarity: np.ndarray, centres: np.ndarray, languages: list[str]) -> None:
        self.rarity, self.centres, self.languages = rarity, centres, languages
        self.limits: dict[int, float] = {}

    def predict(self, texts: list[str | None]) -> list[tuple]:
        """(language, cosine, size class) of each text; ``und`` without a letter."""
        rows = []
        for text in texts:
            if not text or not self.languages or not LETTER.search(text):
                rows.append(("und", 0.0, 0))
                continue
            cosines = self.centres @ unit_vector(text, self.rarity)
            best = int(cosines.argmax())
            rows.append((self.languages[best], min(1.0, max(0.0, float(cosines[best]))), len(text).bit_length()))
        return rows


def limits_by_size(lowest: dict[int, tuple[float, int]]) -> dict[int, float]:
    """The limit of each size class from the low cosine and the number of texts of the classes seen."""
    limits = {}
    for size in SIZES if lowest else ():
        cosines, texts, last = [], 0, 0
        for distance, near in sorted((abs(size - s), s) for s in lowest):
            if texts >= ENOUGH and distance > last:
                break
            cosines.append(lowest[near][0])
            texts, last = texts + lowest[near][1], distance
        limits[size] = REJECTED_BELOW * min(cosines)
    return limits


PREDICTION = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("_size", pa.int32())])


def train(docs: DataFrame) -> Model:
    """Learn from ``docs`` (text, lang). Rows without text, letter or language are left out.

    Rarities and least cosines come from all rows; only the centres are made from about
    ``SAMPLE_PER_LANGUAGE`` documents of each language.
    """
    docs = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text rlike '\\\\p{L}' and lang is not null")

    def occurrences(batches):
        for batch in batches:
            total = np.zeros(DIMENSIONS, dtype=np.int64)
            for text in batch["text"]:
                total += gram_counts(text.as_py()) > 0
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS)), pa.array(total)], ["gram", "n"])

    found = docs.select("text").mapInArrow(occurrences, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    seen = np.zeros(DIMENSIONS)
    for r in found:
        seen[r["gram"]] = r["n"]
    rarity = np.log((1 + sum(sizes.values())) / (1 + seen)) + 1

    def cluster(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        made = centres_of(np.stack(rows["vector"].to_numpy()))
        return pd.DataFrame({"lang": key[0], "centre": [c.tolist() for c in made]})

    if not sizes:
        return Model(rarity, np.zeros((0, DIMENSIONS), np.float32), [])
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(SAMPLE_PER_LANGUAGE / n)).otherwise(share)
    # The row number keeps many copies of one text from being taken all together.
    chance = F.xxhash64("text", F.monotonically_increasing_id()) / 2.0 ** 64 + 0.5
    vectors = with_text_columns(docs.where(chance < share),
                                lambda texts: [(unit_vector(t, rarity).tolist(),) for t in texts],
                                pa.schema([("vector", pa.list_(pa.float32()))]))
    clusters = vectors.groupBy("lang").applyInPandas(cluster, "lang string, centre array<float>").collect()
    clusters.sort(key=lambda r: (r["lang"], r["centre"]))
    model = Model(rarity, np.array([r["centre"] for r in clusters], dtype=np.float32), [r["lang"] for r in clusters])
    lowest = with_text_columns(docs, model.predict, PREDICTION).where("lang = lang_pred").groupBy("_size").agg(
        F.percentile_approx("score", LOWEST, 100000).alias("score"), F.count("*").alias("n")).collect()
    model.limits = limits_by_size({r["_size"]: (r["score"], r["n"]) for r in lowest})
    return model


def identify(docs: DataFrame, model: Model, carry: tuple[str, ...] = ()) -> DataFrame:
    """lang_pred, score and rejected for each document of ``docs`` (doc_id, text and ``carry``).

    A null text and one without letters get ``und``, score 0, and are rejected. Ties go to
    the first language by name.
    """
    found = with_text_columns(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carry),
                              model.predict, PREDICTION)
    floor = F.lit(0.0)
    for size, limit in model.limits.items():
        floor = F.when(F.col("_size") == size, F.lit(limit)).otherwise(floor)
    rejected = (F.col("lang_pred") == "und") | (F.col("score") < floor)
    return found.select("doc_id", "lang_pred", "score", rejected.alias("rejected"), *carry)
