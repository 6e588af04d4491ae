"""Hand-worked cases of the application rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from loanlake.operators import applications as apps
from loanlake.operators import dashboard, ordered, quality
from tests.rows import application, applications_frame


def enriched(spark, rows):
    return apps.enriched_from_raw(applications_frame(spark, rows), keep_lineage=True)


def test_typing_is_permissive_and_exact(spark):
    rows = [application(1, requested_amount=v) for v in
            ["1.5", "3000000000", " 5000", "12500.0", "1e4", "+5", "-500", "0007", "", None, "2147483647"]]
    rows.append(application(12, employee_review_flag="TRUE"))
    rows.append(application(13, employee_review_flag="1"))
    rows.append(application(14, employee_review_flag="yes"))
    rows.append(application(15, application_id=""))
    typed = apps.type_applications(applications_frame(spark, rows)).orderBy("line_no").collect()
    assert [r.requested_amount for r in typed[:11]] == [None, None, None, None, None, None, -500, 7, None, None,
                                                      2147483647]
    assert [r.employee_review_flag for r in typed[11:14]] == [True, None, None]
    assert typed[14].application_id is None
    assert typed[0].application_id == "app_202605_000000001"


def test_strict_event_time(spark):
    times = ["2026-02-30 00:00:00", "2026-05-01", "2026-5-1 1:02:03", "2026-05-01T00:00:00",
             "2026-05-01 00:00:00.5", "01-05-2026 10:00:00", "2026-05-31 23:59:59", "2026-06-01 00:00:00"]
    rows = [application(i, event_time=t) for i, t in enumerate(times)]
    out = enriched(spark, rows).orderBy("line_no").collect()
    assert all(r.event_ts is None and r.event_date is None and r.event_month is None for r in out[:6])
    assert out[6].event_ts == dt.datetime(2026, 5, 31, 23, 59, 59)
    assert [out[6].event_month, out[7].event_month] == ["2026-05", "2026-06"]
    assert out[7].event_date == dt.date(2026, 6, 1)


def test_flags_and_ratio_guard(spark):
    rows = [
        application(1),
        application(2, decision_status="manual_review", approved_amount="4500"),
        application(3, decision_status=None), application(4, decision_status="Approved"),
        application(5, decision_status="cancelled"),
        application(6, requested_amount="0"), application(7, requested_amount="-500"),
        application(8, requested_amount=""), application(9, requested_amount="1.5"),
        application(10, approved_amount=""), application(11, approved_amount="15000"),
    ]
    out = {r.line_no: r for r in enriched(spark, rows).collect()}
    assert (out[1].is_approved, out[1].is_rejected, out[1].is_manual_review, out[1].approval_rate_amount) == (1, 0, 0, 1.0)
    assert (out[2].is_manual_review, out[2].approval_rate_amount) == (1, 0.45)
    for n in (3, 4, 5):
        assert (out[n].is_approved, out[n].is_rejected, out[n].is_manual_review) == (0, 0, 0)
    for n in (6, 7, 8, 9):
        assert out[n].approval_rate_amount == 0.0
    assert out[10].approval_rate_amount is None
    assert out[11].approval_rate_amount == 1.5


def test_clean_quarantine_split(spark):
    bad = application(3, application_id="")
    rows = [application(1), application(1), bad, bad, application(5, region_code=None),
            application(6, event_time="2026-05-01"), application(7, application_id=" ")]
    e = enriched(spark, rows)
    clean = apps.clean_applications(e)
    assert clean.count() == 3  # the repeated valid row twice, and the id of one space
    rejected = apps.rejected_applications(e.drop("source_file", "line_no"))
    assert rejected.count() == 3  # the repeated invalid row once
    plan = rejected._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_rounded_means(spark):
    # 40 rows whose scores sum to 12001: the exact mean 300.025 rounds up to 300.03.
    scores = [300] * 39 + [301]
    rows = [application(i, credit_score=str(s), processing_time_sec="1" if i else "2") for i, s in enumerate(scores)]
    daily = apps.daily_summary(apps.clean_applications(enriched(spark, rows))).collect()
    assert len(daily) == 1
    assert daily[0].avg_credit_score == 300.03
    assert daily[0].avg_processing_time_sec == 1.03  # 41 / 40 = 1.025
    monthly = apps.monthly_summary(apps.clean_applications(enriched(spark, rows))).collect()
    assert monthly[0].avg_credit_score == 300.03


def test_ratio_mean_half_away_and_nulls(spark):
    rows = [application(1, requested_amount="20000", approved_amount="1"),
            application(2, requested_amount="20000", approved_amount="")]
    daily = apps.daily_summary(apps.clean_applications(enriched(spark, rows))).collect()[0]
    assert daily.avg_approval_rate_amount == 0.0001  # 0.00005 rounds away from zero
    none = [application(1, credit_score="", approved_amount="", requested_amount="x")]
    row = apps.daily_summary(apps.clean_applications(enriched(spark, none))).collect()[0]
    assert row.avg_credit_score is None and row.requested_amount_sum is None
    assert row.avg_approval_rate_amount == 0.0


def test_null_keys_form_groups(spark):
    rows = [application(1, product_type=""), application(2, product_type=None), application(3)]
    daily = apps.daily_summary(apps.clean_applications(enriched(spark, rows)))
    assert daily.filter(F.col("product_type").isNull()).collect()[0].applications_count == 2


def test_credit_score_chart_is_unweighted(spark):
    rows = [(dt.date(2026, 5, 1), "low", 700.0), (dt.date(2026, 5, 2), "low", 800.0)]
    daily = spark.createDataFrame(rows, "event_date date, risk_level string, avg_credit_score double")
    assert dashboard.credit_score_by_risk(daily).collect()[0].avg_credit_score == 750.0


def test_decision_consistency_rules(spark):
    rows = [
        application(1),
        application(2, approved_amount="9000"),
        application(3, decision_status="manual_review", approved_amount="4000", employee_review_flag="True"),
        application(4, decision_status="manual_review", approved_amount="4000"),
        application(5, credit_score="650"),
        application(6, decision_status="cancelled"),
        application(7, credit_score=None),
    ]
    clean = apps.clean_applications(enriched(spark, rows))
    out = {r.line_no: r.failed_rules for r in quality.decision_consistency(clean).collect()}
    assert 1 not in out and 3 not in out
    assert out[2] == ["amount"]
    assert out[4] == ["review_flag"]
    assert out[5] == ["risk_level"]
    assert out[6] == ["amount", "review_flag"]
    assert out[7] == ["risk_level"]


def test_field_quality_counts(spark):
    rows = [application(1, requested_amount="", event_time="2026-05-01T00:00:00"),
            application(2, requested_amount=None, employee_review_flag="yes"),
            application(3, requested_amount="1.5", customer_id="")]
    q = {r.field_name: r for r in quality.field_quality(applications_frame(spark, rows)).collect()}
    assert len(q) == 14
    assert (q["requested_amount"].null_count, q["requested_amount"].empty_count,
            q["requested_amount"].invalid_count) == (1, 1, 1)
    assert q["event_time"].invalid_count == 1
    assert q["employee_review_flag"].invalid_count == 1
    assert (q["customer_id"].empty_count, q["customer_id"].invalid_count) == (1, 0)
    assert all(r.rows_count == 3 for r in q.values())


def test_latest_version_and_repeats(spark):
    rows = [application(1, source_file="f1"),
            application(2, source_file="f2", event_time="2026-05-02 10:00:00", decision_status="rejected"),
            application(3, source_file="f2", event_time="2026-05-02 10:00:00", decision_status="rejected"),
            application(4, source_file="f2", event_time="2026-05-02 10:00:00", decision_status="rejected")]
    clean = apps.clean_applications(enriched(spark, rows))
    latest = apps.latest_application_versions(clean).collect()
    assert len(latest) == 1 and latest[0].line_no == 4 and latest[0].decision_status == "rejected"
    rep = apps.repeated_application_ids(clean).collect()[0]
    assert (rep.rows_count, rep.distinct_rows, rep.files_count) == (4, 2, 2)


def test_repeats_tell_rows_apart_by_every_field(spark):
    # Made-up values that look alike once they are joined, moved to another field or left out.
    variants = [{}, {"customer_id": None}, {"customer_id": "-1"}, {"customer_id": "a b", "product_type": "c"},
                {"customer_id": "a", "product_type": "b c"}, {"customer_id": "a 1 b", "product_type": None},
                {"customer_id": "a", "product_type": "b"}, {"customer_id": "A", "product_type": "b"},
                {"requested_amount": None, "term_months": "5"}, {"requested_amount": "5", "term_months": None},
                {"employee_review_flag": None}, {"event_time": "2026-05-01 10:00:01"}]
    rows = [application(i, **v) for i, v in enumerate(variants)] + [application(99, source_file="other", **v) for v in variants[:4]]
    rows += [application(1, application_id="twice")] * 2 + [application(1, application_id="once")]
    found = apps.repeated_application_ids(apps.clean_applications(enriched(spark, rows)))
    assert {r.application_id: (r.rows_count, r.distinct_rows, r.files_count) for r in found.collect()} == {
        "app_202605_000000001": (16, 12, 2), "twice": (2, 1, 1)}
    # Whole rows are never dealt by key.
    keys = re.findall(r"Aggregate \[(.*?)\]", found._jdf.queryExecution().optimizedPlan().toString())
    assert len(keys) == 3 and all(k.count("#") <= 2 for k in keys)


def test_recent_applications_equal_a_plain_loop(spark):
    draw = random.Random(5)
    start, hour = dt.datetime(2026, 5, 1), dt.timedelta(hours=1)
    # Times a whole number of hours apart often meet the exact ends of both windows, and each other.
    rows = [(f"app{i}", draw.choice(["busy"] * 6 + ["b", "c", "", None]), start + hour * 12 * draw.randrange(60), draw.choice([None, 0, -5, 100, 2 ** 31 - 1]))
            for i in range(400)] + [("alone", "d", start, None)]
    latest = spark.createDataFrame(rows, "application_id string, customer_id string, event_ts timestamp, requested_amount int")
    want = {}
    for app, customer, at, _ in rows:
        if customer is not None:
            want[app] = (customer, at)
            for length in (24, 168):
                recent = [r[3] for r in rows if r[1] == customer and at - length * hour < r[2] <= at]
                known = [v for v in recent if v is not None]
                want[app] += (len(recent), sum(known) if known else None)
    found = apps.recent_applications(latest)
    assert found.columns == ["application_id", "customer_id", "event_ts", "applications_24h", "requested_amount_24h",
                             "applications_7d", "requested_amount_7d"]
    assert sorted(map(tuple, found.collect())) == sorted((app, *figures) for app, figures in want.items())


def test_times_of_a_customer_are_combined_before_moments_are_made(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(apps, "in_blocks", lambda moments, *by: dealt.append(moments) or ordered.in_blocks(moments, *by))
    rows = [(f"app{i}", "a", dt.datetime(2026, 5, 1), 1) for i in range(5)]
    assert apps.recent_applications(spark.createDataFrame(
        rows, "application_id string, customer_id string, event_ts timestamp, requested_amount int")).count() == 5
    plan = dealt[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")


def test_direct_rounded_means_equal_the_sum_path(spark):
    from collections import Counter

    from loanlake.functions import rounded_int_mean, rounded_ratio_mean
    from loanlake.plans import inputs
    from loanlake.schemas import DAILY_KEYS
    from tests.conftest import table_root
    clean = inputs.clean_applications(spark, table_root("sf0.01"))
    direct = clean.groupBy(*DAILY_KEYS).agg(
        rounded_int_mean("credit_score", 2).alias("a"), rounded_int_mean("processing_time_sec", 2).alias("b"),
        rounded_ratio_mean("approval_rate_amount", 4).alias("c"))
    via_sums = apps.daily_summary(clean).select(*DAILY_KEYS, "avg_credit_score", "avg_processing_time_sec",
                                                "avg_approval_rate_amount")
    assert Counter(tuple(r) for r in direct.collect()) == Counter(tuple(r) for r in via_sums.collect())
