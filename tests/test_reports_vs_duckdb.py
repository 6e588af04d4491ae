"""Every report with a DuckDB statement returns the same rows as that statement.

Run over the ``sf0.01`` tables and over the small ``odd`` tables (nulls, repeated rows
and repeated keys). Reports whose statement ends in ORDER BY ... LIMIT are compared in
order; the others as multisets.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest

from loanlake.plans import jobs, merges, reports
from loanlake.plans.duckdb_sql import statements
from tests.compare import diff, duck_rows, duckdb_views, spark_rows
from tests.conftest import table_root

STATEMENTS = statements()
ROOTS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def tables(request):
    root = table_root(request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    return root, duckdb_views(root)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_statement(spark, tables, name):
    root, con = tables
    df = next(getattr(m, name) for m in (reports, jobs, merges) if hasattr(m, name))
    df = df(spark, root)
    cols, expected = duck_rows(con, STATEMENTS[name])
    assert df.columns == cols
    got = spark_rows(df)
    if "LIMIT" in STATEMENTS[name].upper().split("ORDER BY")[-1]:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected), diff(got, expected)
