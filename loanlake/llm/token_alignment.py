"""How the tokens of two tokenizers line up over the same bytes, and how often in the corpus.

Every document is encoded twice. Where tokens of both end at the same byte, groups are cut;
tokens that share a byte are linked. To count how many documents link each pair of ids, all
distinct pairs get a minimal perfect hash: each its own place in one dense array of counts.
Tasks count into arrays of their own, which are summed in a tree. A second pass lines the
documents up again and looks their pairs up, checking the pair stored at each place.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.bpe import byte_letters, encoder
from loanlake.llm.shingles import mixed
from loanlake.llm.storage import stored

#: Pairs whose counts are held in memory at a time. More are counted in several turns, by ranges of the first id.
PAIRS = 8_000_000
#: Counts in one row of a task's array, and arrays that are summed at a time.
SLICE, FAN = 1 << 16, 32
#: Letters that are encoded in one call, and parts whose ids a task keeps.
TOGETHER, KEPT = 1 << 19, 300_000
#: Both tokenizers start a new token at a single space between other letters, so texts can be cut there.
CUT = re.compile(r"(?<=\S) (?=\S)")
ODD_SPACE = re.compile(r"\s\s|\A\s|\s\Z")


class Tokenizers:
    """A byte-level tokenizer of the tokenizers library and a piece-level one of sentencepiece, from their files' contents."""

    def __init__(self, byte_level: bytes, piece_level: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_buffer(byte_level)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_level)
        self.plain = encoder(byte_level.decode()).merges
        letters = byte_letters()
        known = {i: t for t, i in self.first.get_vocab().items()}
        tokens = [known.get(i, "") for i in range(max(known) + 1)]
        self.first_bytes = [bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t in tokens]
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.first_sizes, self.second_sizes = (np.array(list(map(len, b))) for b in (self.first_bytes, self.second_bytes))

    def encode(self, parts: list[str]) -> tuple[list[tuple[bytes, bytes] | None], list[np.ndarray]]:
        """The ids of both for a space and each part, as ``id_type``, and all pairs of ids that are linked.

        All parts are encoded as one text. If its bytes do not come back, each half is tried by
        itself; a single part whose bytes differ has None.
        """
        text = " ".join(parts)
        whole = b" " + text.encode()
        # For ASCII, both libraries are the same, and this one is faster.
        first = self.plain.encode_ordinary(" " + text) if text.isascii() else self.first.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        second = self.second.encode(text)
        if any(b"".join(map(table.__getitem__, ids)) != whole for ids, table in ((first, self.first_bytes), (second, self.second_bytes))):
            middle = len(parts) // 2
            if not middle:
                return [None], []
            (a, pairs), (b, others) = self.encode(parts[:middle]), self.encode(parts[middle:])
            return a + b, pairs + others
        ends = np.cumsum([len(p) if text.isascii() else len(p.encode()) for p in parts]) + np.arange(1, len(parts) + 1)
        first, second, split, kind = np.array(first), np.array(second), [], id_type((self.first_sizes, self.second_sizes))
        for ids, sizes in ((first, self.first_sizes), (second, self.second_sizes)):
            data, cuts = ids.astype(kind).tobytes(), (kind.itemsize * np.searchsorted(np.cumsum(sizes[ids]), ends, side="right")).tolist()
            split.append([data[a:b] for a, b in zip([0, *cuts], cuts)])
        lines = align(first, second, (self.first_sizes, self.second_sizes))
        return list(zip(*split)), [np.unique(first[lines.left] * len(self.second_sizes) + second[lines.right])]


def id_type(sizes: tuple[np.ndarray, np.ndarray]) -> np.dtype:
    """The smallest integers that hold the ids of both tokenizers."""
    return np.dtype(np.uint16 if max(map(len, sizes)) <= 1 << 16 else np.uint32)


@lru_cache(maxsize=1)
def tokenizers(byte_level: bytes, piece_level: bytes) -> Tokenizers:
    """One pair of tokenizers per Python worker."""
    return Tokenizers(byte_level, piece_level)


class Encoder:
    """Encodes texts part by part, and each of the last parts seen only once."""

    def __init__(self, both: Tokenizers) -> None:
        self.both, self.kept, self.pairs = both, {}, np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[list[tuple[bytes, bytes]], np.ndarray]:
        """The ids of both tokenizers for each text, as ``id_type``, and linked pairs not met before.

        A text whose bytes one of them does not give back has no ids.
        """
        if len(self.kept) > KEPT:
            self.kept.clear()
        kept, found = self.kept, [self.pairs]
        cut = [CUT.split(t) if t and ODD_SPACE.search(t) else t.split(" ") if t else [] for t in texts]
        new = set(p for parts in cut for p in parts).difference(kept)
        for ascii_only in (True, False):
            group, size = [], 0
            for part in [*(p for p in new if p.isascii() == ascii_only), None]:
                if group and (part is None or size > TOGETHER):
                    ids, pairs = self.both.encode(group)
                    kept.update(zip(group, ids))
                    found += pairs
                    group, size = [], 0
                if part is not None:
                    group.append(part)
                    size += len(part) + 1
        known = np.unique(np.concatenate(found))
        fresh, self.pairs = np.setdiff1d(known, self.pairs, assume_unique=True), known
        out = []
        for parts in cut:
            ids = list(map(kept.__getitem__, parts))
            out.append((b"", b"") if None in ids else (b"".join([x[0] for x in ids]), b"".join([x[1] for x in ids])))
        return out, fresh


class Alignment(NamedTuple):
    """Ids of both tokenizers, the group of each, and the linked places."""
    first: np.ndarray
    second: np.ndarray
    first_group: np.ndarray
    second_group: np.ndarray
    left: np.ndarray
    right: np.ndarray


def align(first: np.ndarray, second: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> Alignment:
    """Line up tokens that spell the same bytes. Several texts may follow each other."""
    first_sizes, second_sizes = sizes[0][first], sizes[1][second]
    first_ends, second_ends = np.cumsum(first_sizes), np.cumsum(second_sizes)
    cuts = np.intersect1d(first_ends, second_ends, assume_unique=True)
    low = np.searchsorted(second_ends, first_ends - first_sizes, side="right")
    links = np.searchsorted(second_ends - second_sizes, first_ends) - low
    left = np.repeat(np.arange(len(first)), links)
    right = np.arange(len(left)) + np.repeat(low - np.cumsum(links) + links, links)
    return Alignment(first, second, np.searchsorted(cuts, first_ends), np.searchsorted(cuts, second_ends), left, right)


class PerfectHash:
    """Gives each of its keys a number of its own, from 0 to their count.

    Keys are thrown into twice as many slots. Those alone in their slot stay, the others are
    thrown again into new slots. The number of a key is that of the taken slots before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.starts, taken, left = [0], [], keys.astype(np.uint64)
        while len(left):
            slots = self.slot(left, len(taken), 64 * (len(left) // 32 + 1))
            alone = np.bincount(slots, minlength=64 * (len(left) // 32 + 1)) == 1
            taken.append(alone)
            self.starts.append(self.starts[-1] + len(alone))
            left = left[~alone[slots]]
        bits = np.concatenate([np.zeros(0, bool), *taken])
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    @staticmethod
    def slot(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        return (mixed(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)) % np.uint64(slots)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; an arbitrary one for a key that was not given."""
        keys, out, left = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            slots = self.slot(keys[left], level, end - start) + start
            word, bit = self.words[slots >> 6], (slots & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            inside = np.bitwise_count(word[found] & ((np.uint64(1) << bit[found]) - np.uint64(1)))
            out[left[found]] = self.before[slots[found] >> 6] + inside
            left = left[~found]
        return out


class PairTable(NamedTuple):
    """Pairs of ids by their hash, with the number of documents that link them."""
    hashed: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray


class Batch(NamedTuple):
    """Documents that are lined up together: the place of each in the encoded rows, and the pairs of their links."""
    lines: Alignment
    owner: np.ndarray
    pairs: np.ndarray


def batches(rows: Iterator[pa.RecordBatch], sizes: tuple[np.ndarray, np.ndarray], low: int, high: int) -> Iterator[tuple[pa.RecordBatch, Batch]]:
    """Encoded documents lined up again, some at a time, with the links whose first id lies in a range."""
    kind = id_type(sizes)
    for whole in rows:
        at = 0
        lengths = pc.binary_length(whole["first"]).to_numpy(zero_copy_only=False)
        while at < whole.num_rows:
            # About a million tokens at a time; a longer document is taken by itself.
            count = max(1, int(np.searchsorted(np.cumsum(lengths[at:]), kind.itemsize * TOGETHER)))
            part = whole.slice(at, count)
            at += count
            first, second = (np.frombuffer(b"".join(part[c].to_pylist()), kind).astype(np.int64) for c in ("first", "second"))
            lines = align(first, second, sizes)
            owner = np.repeat(np.arange(part.num_rows), lengths[at - count:at] // kind.itemsize)[lines.left]
            ids = first[lines.left]
            wanted = (ids >= low) & (ids < high)
            yield part, Batch(lines, owner[wanted], ids[wanted] * len(sizes[1]) + second[lines.right[wanted]])


def counted_pairs(encoded: DataFrame, distinct: DataFrame, sizes: tuple[np.ndarray, np.ndarray], low: int, high: int) -> PairTable:
    """How many documents link each pair whose first id lies from ``low`` to below ``high``."""
    spark, width = encoded.sparkSession, len(sizes[1])
    pairs = distinct.where((F.col("pair") >= low * width) & (F.col("pair") < high * width)).toArrow()["pair"].to_numpy()
    hashed = PerfectHash(pairs)
    by_place = np.empty_like(pairs)
    by_place[hashed.places(pairs)] = pairs
    sent = spark.sparkContext.broadcast((hashed, by_place))

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, known = sent.value
        totals = np.zeros(len(known), np.int64)
        for _, batch in batches(rows, sizes, low, high):
            # A document counts once for each pair that it links.
            once = np.unique(batch.owner * width * len(sizes[0]) + batch.pairs) % (width * len(sizes[0]))
            places = hashed.places(once)
            if (known[places] != once).any():
                raise ValueError("the documents changed while their pairs were counted")
            totals += np.bincount(places, minlength=len(known)) if len(once) else 0
        parts = [totals[i:i + SLICE].tobytes() for i in range(0, len(totals), SLICE)]
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(len(parts)), pa.int32()), "task": pa.array([task] * len(parts), pa.int32()),
                                          "counts": pa.array(parts, pa.binary())})

    def add(arrays: pa.Table) -> pa.Table:
        total = reduce(np.add, (np.frombuffer(x.as_py(), np.int64) for x in arrays["counts"]))
        return pa.table({"slice": arrays["slice"][:1], "task": pa.array([arrays["task"][0].as_py() // FAN], pa.int32()),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "slice int, task int, counts binary"
    sums = stored(encoded.select("first", "second").mapInArrow(count, schema), "pair-counts")
    tasks = (sums.agg(F.max("task")).first()[0] or 0) + 1
    while tasks > 1:
        sums = sums.groupBy("slice", F.floor(F.col("task") / FAN)).applyInArrow(lambda _, arrays: add(arrays), schema)
        tasks = -(-tasks // FAN)
    slices = sorted((r["slice"], r["counts"]) for r in sums.select("slice", "counts").collect())
    counts = np.frombuffer(b"".join(c for _, c in slices), np.int64)
    ids = by_place // width
    most = np.zeros(len(sizes[0]), np.int64)
    np.maximum.at(most, ids, counts)
    return PairTable(hashed, by_place, counts, counts == most[ids])


def group_texts(lines: Alignment, docs: np.ndarray) -> list[str]:
    """The groups of each document as text; ``docs`` tells how many first ids each has."""
    groups = int(lines.first_group[-1]) + 1 if len(lines.first) else 0
    of_first, of_second = np.bincount(lines.first_group, minlength=groups), np.bincount(lines.second_group, minlength=groups)
    first_places = np.arange(len(lines.first)) + (np.cumsum(of_second) - of_second)[lines.first_group]
    second_places = np.arange(len(lines.second)) + np.cumsum(of_first)[lines.second_group]
    last_first, last_second = np.append(np.diff(lines.first_group) > 0, True), np.append(np.diff(lines.second_group) > 0, True)
    words = np.empty(len(lines.first) + len(lines.second), object)
    for ids, places, last, mark in ((lines.first, first_places, last_first, "|"), (lines.second, second_places, last_second, ";")):
        known, at = np.unique(ids * 2 + last[:len(ids)], return_inverse=True)
        words[places] = np.array([f"{x // 2}{mark if x % 2 else ','}" for x in known.tolist()], object)[at] if len(ids) else []
    starts = np.cumsum(docs) - docs
    begins = [int(first_places[s]) if n else 0 for s, n in zip(starts, docs)]
    ends, end = [], len(words)
    for begin, n in zip(reversed(begins), reversed(docs)):
        ends.append(end)
        end = begin if n else end
    return ["".join(words[a:b])[:-1] if n else "" for a, b, n in zip(begins, reversed(ends), docs)]


RESULT = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string(), "n_links": pa.int64(),
          "n_best": pa.int64(), "count_sum": pa.int64()}


def looked_up(encoded: DataFrame, distinct: DataFrame, sizes: tuple[np.ndarray, np.ndarray], low: int, high: int) -> DataFrame:
    """Line all documents up again and look up the counts of their pairs in one range of first ids."""
    sent = encoded.sparkSession.sparkContext.broadcast(counted_pairs(encoded, distinct, sizes, low, high))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: PairTable = sent.value
        for part, (lines, owner, pairs) in batches(rows, sizes, low, high):
            n = part.num_rows
            first, second = (pc.binary_length(part[c]).to_numpy(zero_copy_only=False).astype(np.int64) // id_type(sizes).itemsize for c in ("first", "second"))
            places = table.hashed.places(pairs)
            if (table.pairs[places] != pairs).any():
                raise ValueError("the documents changed after their pairs were counted")
            new_group = np.diff(lines.first_group, prepend=-1) > 0
            texts = group_texts(lines, first)
            sums = np.zeros(n, np.int64)
            np.add.at(sums, owner, table.counts[places])
            yield pa.RecordBatch.from_arrays([
                part["row_id"], part["doc_id"], pa.array(first), pa.array(second),
                pa.array(np.bincount(np.repeat(np.arange(n), first)[new_group], minlength=n)),
                pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]), pa.array(np.bincount(owner, minlength=n)),
                pa.array(np.bincount(owner[table.best[places]], minlength=n)), pa.array(sums)], ["row_id", "doc_id", *RESULT])

    return encoded.mapInArrow(run, "row_id long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                                   "n_links long, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, byte_level: bytes, piece_level: bytes, pairs_at_once: int = PAIRS) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common their links are.

    Reads doc_id and text; other columns are ignored. ``byte_level`` and ``piece_level`` are
    the contents of the tokenizers' files. A link is a token of each that share a byte; its count is
    the number of documents that link the same ids. ``n_best`` counts the links whose count is
    the highest of their first id. Null and empty texts have no tokens, nor do those that one of
    the tokenizers does not give back byte by byte.
    """
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizers(byte_level, piece_level)).encode
        for whole in rows:
            cuts = np.searchsorted(np.cumsum(pc.binary_length(whole["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // (4 * TOGETHER),
                                   np.arange(1, whole.nbytes // (4 * TOGETHER) + 2))
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), whole.num_rows]):
                batch = whole.slice(a, b - a)
                ids, pairs = encode(batch["text"].to_pylist())
                # One more row takes the new pairs along.
                yield pa.RecordBatch.from_arrays([
                    pa.array([*batch["row_id"].to_pylist(), None], pa.int64()), pa.array([*batch["doc_id"].to_pylist(), None], pa.int64()),
                    *(pa.array([*(x[k] for x in ids), None], pa.binary()) for k in (0, 1)), pa.array([None] * len(ids) + [pairs.tolist()], pa.list_(pa.int64()))],
                    ["row_id", "doc_id", "first", "second", "pairs"])

    both = tokenizers(byte_level, piece_level)
    sizes = both.first_sizes, both.second_sizes
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    written = stored(rows.mapInArrow(run, "row_id long, doc_id long, first binary, second binary, pairs array<long>"), "encoded-twice")
    distinct = stored(written.where("row_id is null").select(F.explode("pairs").alias("pair")).distinct(), "distinct-pairs")
    encoded = written.where("row_id is not null").drop("pairs")
    results = [looked_up(encoded, distinct, sizes, low, high) for low, high in ranges(distinct, sizes, pairs_at_once)]
    if len(results) == 1:
        return results[0].drop("row_id")
    same = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    return reduce(DataFrame.union, results).groupBy("row_id", *same).agg(
        *[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")]).drop("row_id")


def ranges(distinct: DataFrame, sizes: tuple[np.ndarray, np.ndarray], most: int) -> list[tuple[int, int]]:
    """Ranges of first ids with at most ``most`` distinct pairs each, unless a single id has more."""
    found = distinct.groupBy(F.floor(F.col("pair") / len(sizes[1])).alias("id")).count().collect()
    cuts, held = [0], 0
    for r in sorted(found):
        if held and held + r["count"] > most:
            cuts.append(r["id"])
            held = 0
        held += r["count"]
    return list(zip(cuts, [*cuts[1:], len(sizes[0])]))
