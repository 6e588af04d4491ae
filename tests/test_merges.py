"""Merging intake files into the stored application table, against a plain loop over files."""

from __future__ import annotations

import random
from collections import Counter

from loanlake.operators import applications as apps
from loanlake.plans import inputs, merges
from tests.conftest import table_root
from tests.rows import application, applications_frame


def plain_merge(rows, stored=None):
    """The report and the table of merging file after file; ``rows`` are (id, time, file, line) or None for the id."""
    table, report = dict(stored or {}), []
    for file in sorted({r[2] for r in rows}):
        offers = {}
        for key, time, f, line in rows:
            if f == file and key:
                offers[key] = max(offers.get(key, ("",)), (time, f, line))
        done = Counter()
        for key, version in offers.items():
            done["new" if key not in table else "over" if version[:2] > table[key][:2] else "kept"] += 1
            table[key] = max(table.get(key, ("",)), version)
        report.append((file, len(offers), done["new"], done["over"], done["kept"], len(table)))
    return report, table


def test_report_equals_a_loop_over_files(spark, scratch):
    draw = random.Random(3)
    rows = [(draw.choice(["", "a", "b", "c", "d", "e"]), f"2026-05-0{draw.randint(1, 4)} 10:00:00", draw.choice("fghij"), i)
            for i in range(60)] + [("", "2026-05-01 10:00:00", "z", 1)]
    rows += rows[:5]

    def frame(part):
        return applications_frame(spark, [application(r[3], r[2], application_id=r[0], event_time=r[1]) for r in part])

    # Files i, j and z arrive first, the others later.
    late = [r for r in rows if r[2] in "fgh"]
    early = [r for r in rows if r[2] not in "fgh"]
    stored = None
    for part in (early, late, late):
        want, stored = plain_merge(part, stored)
        got = merges.merge_application_files(spark, frame(part), scratch)
        assert sorted(tuple(r) for r in got.collect()) == want
    table = merges.application_table(spark, scratch).read()
    assert {r.application_id: (r.event_time, r.source_file, r.line_no) for r in table.collect()} == stored


def test_all_files_merged_give_the_latest_versions(spark, scratch):
    root = table_root("sf0.001")
    raw = inputs.raw_applications(spark, root)
    report = merges.merge_application_files(spark, raw, scratch)
    want = apps.latest_application_versions(apps.clean_from_raw(raw, keep_lineage=True))
    table = merges.application_table(spark, scratch).read()
    assert Counter(map(tuple, table.collect())) == Counter(map(tuple, want.collect()))
    assert report.agg({"table_rows": "max"}).first()[0] == table.count()
    assert report.count() == raw.select("source_file").distinct().count()
