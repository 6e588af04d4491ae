"""Pack token sequences of a fixed size, filling gaps with exactly fitting lengths.

Lengths are bounded by the sequence size, so the whole input reduces to a count per length.
The plan is made from these counts alone: singles, pairs and triples of lengths that exactly
fill the gap beside a long piece are used up first, and what is left goes to the fullest
sequence that still has room. Spark then numbers the pieces of each length and looks up, by
length and number, which sequence of the plan a piece belongs to.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.bpe import encoder
from loanlake.llm.numbering import numbered
from loanlake.llm.storage import small_table, stored

SEQUENCE_TOKENS = 2048


def exact_fill(left: np.ndarray, gap: int, most: int) -> tuple[int, ...] | None:
    """At most ``most`` (1 to 3) lengths with ``left`` pieces that add up to ``gap``, longest first."""
    def pair(total: int, longest: int) -> tuple[int, int] | None:
        top = min(total - 1, longest)
        a = np.arange(top, (total - 1) // 2, -1)
        fits = a[(left[a] > 0) & (left[total - a] > (total - a == a))]
        return (int(fits[0]), int(total - fits[0])) if len(fits) else None

    if gap < 1:
        return None
    if left[gap]:
        return (gap,)
    if most > 1 and (found := pair(gap, gap)):
        return found
    for a in range(gap - 2, (gap - 1) // 3, -1) if most > 2 else ():
        if left[a]:
            left[a] -= 1
            found = pair(gap - a, a)
            left[a] += 1
            if found:
                return (a, *found)
    return None


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many such sequences), using every piece once.

    Triples and pairs spend short pieces that may be needed elsewhere, so the shortest of the
    plans with up to three, up to two and single lengths is taken.
    """
    return min((plan_with(counts, size, most) for most in (3, 2, 1)), key=lambda plan: sum(n for _, n in plan))


def plan_with(counts: dict[int, int], size: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    """The plan that fills gaps exactly with at most ``most`` lengths before the best fit."""
    left = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan, rest = [], Counter()
    for length in range(size, 0, -1):
        while left[length]:
            left[length] -= 1
            fill = exact_fill(left, size - length, most)
            left[length] += 1
            if fill is None and length < size:
                rest[length] = int(left[length])
                left[length] = 0
                break
            lengths = (length, *(fill or ()))
            times = min(int(left[x]) // n for x, n in Counter(lengths).items())
            for x in lengths:
                left[x] -= times
            plan.append((lengths, times))
    # The rest, longest first: equal sequences are kept as one entry with a count.
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], n: int) -> None:
        room = size - sum(lengths)
        if room not in rooms:
            insort(rooms, room)
        open_[room].append((lengths, n))

    for length in sorted(rest, reverse=True):
        n, placed = rest[length], []
        while n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                lengths, m = open_[room].pop()
                each = 1
                if not open_[room]:
                    rooms.pop(at)
            else:
                lengths, m, each = (), max(1, n // (size // length)), min(n, size // length)
            used = min(m, n // each)
            if used < m and lengths:
                put(lengths, m - used)
            put((*lengths, *[length] * each), used)
            n -= used * each
    return plan + [entry for entries in open_.values() for entry in entries]


def pack(pieces: DataFrame, length: str = "length", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``size`` tokens.

    ``pieces`` must give the same rows each time it is read, and have a column ``_key``, a
    hash that is unique per piece; it is removed.
    """
    spark = pieces.sparkSession
    counts = {r[length]: r["n"] for r in pieces.groupBy(length).agg(F.count("*").alias("n")).collect()}
    runs, given, sequence = [], Counter(), 0
    for lengths, times in plan_sequences(counts, size):
        offset = 0
        for x in lengths:
            runs.append({"_length": x, "_from": given[x], "_to": given[x] + times, "_sequence": sequence, "_offset": offset})
            given[x] += times
            offset += x
        sequence += times
    # At most a few runs for each length, however many pieces there are.
    table = small_table(spark, runs, "_length bigint, _from bigint, _to bigint, _sequence bigint, _offset bigint")
    runs_of = table.groupBy("_length").agg(F.sort_array(F.collect_list(
        F.struct("_from", "_to", "_sequence", "_offset"))).alias("_runs"))
    placed = numbered(pieces, length, "_key", "_number").join(F.broadcast(runs_of), F.col(length) == F.col("_length"))
    run = F.filter("_runs", lambda r: (r["_from"] <= F.col("_number")) & (F.col("_number") < r["_to"]))[0]
    return (placed.withColumn("_run", run)
            .withColumn("sequence_id", F.col("_run._sequence") + F.col("_number") - F.col("_run._from"))
            .withColumn("offset", F.col("_run._offset"))
            .drop("_run", "_runs", "_length", "_number", "_key"))


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode each text, end it with id 0, and cut what is longer than ``size`` tokens.

    Returns doc_id, piece, start, length and ids_crc32 per piece. The first piece takes what
    is left over, the others are full. A null or empty text is the single id 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = bpe.encode(text.as_py() or "") + bytes(4)
                n = len(ids) // 4
                starts = [0, *range(n % size or size, n, size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

    out = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents (doc_id, text) into as few sequences of ``size`` tokens as found.

    Every row is packed, also those without text or id and repeated ones. Returns doc_id,
    piece, start, length, ids_crc32, sequence_id, offset. An empty table gives no rows.
    """
    pieces = token_pieces(docs, vocabulary, size).withColumn("_key", F.xxhash64(F.monotonically_increasing_id()))
    packed = pack(stored(pieces, "token-pieces"), "length", size)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
