"""Join similar items into groups: candidates that share a key, verified links, components."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The connected components of ``edges`` (a, b): each node that has an edge, with the least node as ``root``.

    Every step connects nodes to the least neighbour of their neighbours, which turns each
    component into a star around its least node; all steps are joins of the stored edges.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = stored(small.select("a", F.col("m").alias("b")).union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "edges")
        reached = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if reached == state:
            roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
        state = reached


def in_blocks(members: DataFrame, block: int) -> DataFrame:
    """Deal meetings (centre, node) of more than ``block`` nodes over several in pairs of blocks: centre, x, y, node."""
    blocks = members.groupBy("centre").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "centre").select("centre", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return dealt.select("centre", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "node")


def groups_that_meet(keys: DataFrame, bodies: DataFrame, links: Callable[[pa.Table], pa.Table], block: int) -> DataFrame:
    """Group nodes that are linked, directly or over others. Returns node, root for linked nodes.

    ``keys`` (key, node) says which nodes may be similar, ``bodies`` (node, body) what they
    consist of. All nodes of a key meet at the least of them, so any two with a common key meet
    at least once, and a node is sent no further for keys that lead to the same meeting.
    ``links`` takes the nodes and bodies of a meeting of at most two blocks and returns links
    (a, b) that connect its similar nodes.
    """
    centres = keys.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1").select("key", "centre")
    # Both sides are always dealt by key: repeated keys are a steady share of all.
    members = stored(keys.join(centres.hint("shuffle_hash"), "key").select("centre", "node").distinct(), "meetings")
    met = bodies.join(in_blocks(members, block).hint("shuffle_hash"), "node").groupBy("centre", "x", "y")
    return components(stored(met.applyInArrow(links, "a long, b long"), "links"))
