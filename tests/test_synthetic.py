"""Generated tables: value domains, rules between fields, partition-count independence."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from loanlake.operators import applications as apps
from loanlake.operators import events
from loanlake.sources import read_intake_csv, write_csv_export
from loanlake.sources import synthetic as syn


def test_applications_domains_and_rules(spark):
    df = syn.synth_applications(spark, 5000)
    rows = df.collect()
    assert len(rows) == 5000 and len({r.application_id for r in rows}) == 5000
    assert rows[0].application_id.startswith("app_202605_") and len(rows[0].application_id) == 20
    for r in rows:
        assert r.region_code in syn.REGIONS and r.product_type in syn.PRODUCTS and r.term_months in syn.TERMS
        assert 1000 <= r.requested_amount <= 79500 and r.requested_amount % 500 == 0
        assert 300 <= r.credit_score <= 850 and 3 <= r.processing_time_sec <= 600
        assert r.risk_level == ("low" if r.credit_score >= 700 else "medium" if r.credit_score >= 560 else "high")
        assert r.employee_review_flag == (r.decision_status == "manual_review")
        if r.decision_status == "approved":
            assert r.approved_amount == r.requested_amount
        elif r.decision_status == "rejected":
            assert r.approved_amount == 0
        else:
            assert 0.3 * r.requested_amount - 1 <= r.approved_amount <= 0.8 * r.requested_amount
    share = Counter(r.decision_status for r in rows)
    assert abs(share["approved"] / 5000 - 0.55) < 0.03 and abs(share["manual_review"] / 5000 - 0.20) < 0.03


def test_independent_of_partition_count(spark):
    for make in (syn.synth_applications, syn.synth_calls, syn.synth_loan_events):
        a = make(spark, 700, partitions=2).drop("documents")
        b = make(spark, 700, partitions=7).drop("documents")
        assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())


def test_calls_rules(spark):
    for r in syn.synth_calls(spark, 3000).collect():
        if r.call_status == "answered":
            assert r.client_response in syn.ANSWERED_RESPONSES and 20 <= r.duration_sec <= 900
        else:
            assert r.client_response == "no_answer" and 0 <= r.duration_sec <= 25
        assert r.follow_up_required == (r.client_response in ("interested", "callback"))
        assert r.call_time >= "2026-05-01 08:00:00"


def test_events_round_trip_through_json(spark):
    gen = syn.synth_loan_events(spark, 500)
    msgs = gen.select(F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
                      F.encode("value_text", "UTF-8").alias("msg_value"))
    parsed = events.parse_messages(msgs)
    got = {r.application_id: r.documents_count for r in parsed.collect()}
    want = {r.application_id: len(r.documents) for r in gen.collect()}
    assert got == want and all(1 <= n <= 3 for n in want.values())


def test_applications_as_intake_csv(spark, scratch):
    gen = syn.synth_applications(spark, 300)
    path = os.path.join(scratch, "intake")
    write_csv_export(gen, path)
    typed = apps.type_applications(read_intake_csv(spark, path), keep_lineage=False)
    assert Counter(tuple(r) for r in typed.collect()) == Counter(tuple(r) for r in gen.collect())
