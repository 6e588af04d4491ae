"""Neighbours and running totals equal plain loops, also for one group that fills most blocks."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from loanlake.operators.ordered import BLOCK, in_blocks, with_neighbour, with_running_totals


def test_large_groups_span_blocks_and_equal_plain_loops(spark):
    draw = random.Random(7)
    rows = [(draw.choice("aaaaaaaabcd"), draw.randrange(50), i, draw.choice([None, 1, 2, -3])) for i in range(600)]
    rows += [("zz", 1, 601, 5)]
    blocks = in_blocks(spark.createDataFrame(rows, "g string, t int, i int, v int"), "g", ["t", "i"])
    hot = {r[0] for r in blocks.where("g = 'a'").select(BLOCK).distinct().collect()}
    assert len(hot) > 2
    got = with_neighbour(blocks, "g", ["t", "i"], ["i", "v"], "following")
    got = with_neighbour(got, "g", ["t", "i"], ["i"], "earlier", ahead=False)
    got = with_running_totals(got, "g", ["t", "i"], {"total": "v"})
    found = {r.i: (r.following and tuple(r.following), r.earlier and r.earlier.i, r.total) for r in got.collect()}
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[0]].append(row)
    for group in groups.values():
        total = 0
        for k, row in enumerate(group):
            total += row[3] or 0
            after = group[k + 1][2:] if k + 1 < len(group) else None
            assert found[row[2]] == (after, group[k - 1][2] if k else None, total)


def test_columns_to_add_up_do_not_travel(spark):
    blocks = in_blocks(spark.createDataFrame([("a", 1, 2), ("a", 2, 3)], "g string, t int, v int"), "g", ["t"])
    got = with_running_totals(blocks, "g", ["t"], {"twice": F.col("v") * 2})
    assert sorted(r.twice for r in got.collect()) == [4, 10]
    plan = got._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dealt = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line)
    assert "Relation" in plan[dealt + 1]


def test_no_rows(spark):
    blocks = in_blocks(spark.createDataFrame([], "g string, t int"), "g", ["t"])
    assert with_running_totals(with_neighbour(blocks, "g", ["t"], ["t"], "n"), "g", ["t"], {"s": "t"}).count() == 0
