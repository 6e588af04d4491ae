"""Documents joined by the Jaccard similarity of their word runs, in prefix trees.

Every text is a set of runs of four words. Sets that may be similar are brought together and
put in one order, the runs that most of them hold first. As a prefix tree they share their
beginnings: walking down it, what a branch has in common with every other set is counted once
for all sets below, and a branch is left as soon as what remains of it cannot suffice.

Which sets meet is decided by bands of MinHashes. Each band of a set is a key; all sets that
share a key meet at the least of them, so that any two with a common key are compared. Two sets
of exactly the similarity asked for share no key in about one case of 250 million. Large
meetings are dealt over tasks in pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.arrow import with_text_columns
from loanlake.llm.groups import groups_that_meet
from loanlake.llm.shingles import LOWER, TOGETHER, hashed_words, mixed, shingles
from loanlake.llm.storage import stored

#: Words of a run, and the similarity that links two documents, in percent.
RUN, PERCENT = 4, 85
BANDS, ROWS = 50, 7
#: Sets of a block. A task compares two blocks at most.
BLOCK = 1024

WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
#: One odd factor and one mask for each MinHash.
FACTORS = (mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
MASKS = (mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) << np.uint64(20)) >> np.uint64(32)).astype(np.uint32)


def run_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The sorted hashes of the different word runs of each text. A to Z count as lower case."""
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode().translate(LOWER))
        size += len(group[-1])
        if size > TOGETHER:
            yield from sets_together(group)
            group, size = [], 0
    yield from sets_together(group)


def sets_together(group: list[bytes]) -> Iterator[np.ndarray]:
    """The sets of several texts, whose words are hashed at once."""
    words, borders = hashed_words(group, WHITE)
    for a, b in zip(borders[:-1], borders[1:]):
        yield np.unique(shingles(words[a:b], RUN))


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A key for each band of every set; no set may be empty."""
    items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    for i, (factor, mask) in enumerate(zip(FACTORS, MASKS)):
        keys[:, i % BANDS] = mixed(keys[:, i % BANDS] + np.minimum.reduceat((items ^ mask) * factor, first))
    return keys.view(np.int64)


DESCRIBED = pa.schema([("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64())), ("body", pa.string())])


def described(texts: list[str | None]) -> list[tuple]:
    """Size, digest and band keys of each text's set, and the text itself; only the size 0 for a text without words."""
    rows, some, size = [], [], 0

    def finish() -> None:
        keys = iter(band_keys([s for _, s in some if len(s)])) if any(len(s) for _, s in some) else iter(())
        rows.extend((len(s), hashlib.md5(s.tobytes()).digest(), next(keys), text) if len(s) else (0, None, None, None) for text, s in some)
        some.clear()

    for text, found in zip(texts, run_sets(texts)):
        some.append((text, found))
        size += len(found)
        if size > TOGETHER // 8:
            finish()
            size = 0
    finish()
    return rows


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set, the first one it is linked to, directly or over others; its own place if there is none.

    Sets are linked if their common items are at least ``percent`` of all items of both.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets])
    items, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(count), sizes)
    # Items that only one set holds are never common. The others are ranked, frequent ones first.
    rank = np.empty(len(items), np.int64)
    rank[np.argsort(-held, kind="stable")] = np.arange(len(items))
    shared = held[place] > 1
    owner, ranks = owner[shared], rank[place[shared]]
    by_rank = np.lexsort((owner, ranks))
    holders = owner[by_rank]
    ends = np.concatenate([[0], np.cumsum(np.sort(held)[::-1])])
    by_owner = np.lexsort((ranks, owner))
    paths = np.split(ranks[by_owner], np.cumsum(np.bincount(owner, minlength=count))[:-1])
    # Sorted, the paths are the prefix tree: neighbours share as much as their branch is deep.
    order = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())
    lengths = np.array([len(paths[i]) for i in order])
    depths = np.array([0] + [common_length(paths[a], paths[b]) for a, b in zip(order, order[1:])])
    order_sizes, parent = sizes[order], list(range(count))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    branches = [(0, count, 0, np.zeros(count, np.int64))]
    while branches:
        low, high, depth, common = branches.pop()
        path = paths[order[low]]
        end = int(depths[low + 1:high].min()) if high - low > 1 else len(path)
        if end > depth:
            common = common + np.bincount(np.concatenate([holders[ends[r]:ends[r + 1]] for r in path[depth:end]]), minlength=count)
        # The most that any set of the branch can have in common with each set, and the least that it needs.
        most = common + np.minimum(lengths[low:high].max() - end, sizes - common)
        possible = most * (100 + percent) >= percent * (order_sizes[low:high].min() + sizes)
        if high - low == 1:
            possible[order[low]] = False
            for other in np.flatnonzero(possible).tolist():
                a, b = sorted((root(order[low]), root(other)))
                parent[b] = a
        elif possible.any():
            cuts = [low, *(np.flatnonzero(depths[low + 1:high] == end) + low + 1).tolist(), high]
            branches += [(a, b, end, common) for a, b in zip(cuts, cuts[1:])]
    return [root(i) for i in range(count)]


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = a[:size] != b[:size]
    return int(differ.argmax()) if differ.any() else size


def meeting_links(met: pa.Table, sets: Callable[[list[str]], Iterable[np.ndarray]], percent: int) -> pa.Table:
    """The links (a, b) that connect the nodes of a meeting whose bodies have similar sets."""
    met = met.sort_by("node")
    nodes = met["node"].to_pylist()
    pairs = [(nodes[i], nodes[first]) for i, first in enumerate(linked(list(sets(met["body"].to_pylist())), percent)) if first != i]
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def links_of_meeting(met: pa.Table) -> pa.Table:
    return meeting_links(met, run_sets, PERCENT)


def join_similar(docs: DataFrame) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Reads doc_id and text; other columns are ignored. Returns doc_id, n_shingles and
    component_id, the least doc_id that links lead to. Rows are told apart even if they
    repeat an id or have none; an id of null is never the least unless all are null. A null text
    or one without words has no runs and is linked with nothing.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = stored(with_text_columns(rows, described, DESCRIBED), "run-sets")
    # One document stands for all with the same set.
    copies = stored(sets.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("row_id", "bands")).alias("node"), F.min("doc_id").alias("least")).select("digest", "node.row_id", "node.bands", "least"), "run-set-copies")
    keys = copies.select(F.explode("bands").alias("key"), F.col("row_id").alias("node"))
    groups = groups_that_meet(keys, sets.select(F.col("row_id").alias("node"), "body"), links_of_meeting, BLOCK)
    placed = copies.select("digest", "row_id", "least").join(groups.withColumnRenamed("node", "row_id"), "row_id", "left").withColumn(
        "root", F.coalesce("root", "row_id"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    found = stored(placed.join(least, "root").select("digest", "component_id"), "run-set-groups")
    return sets.select("doc_id", "n_shingles", "digest").join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
