"""Data-quality reports on landed application files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions import parse_timestamp
from loanlake.operators.applications import is_valid, typed_field
from loanlake.schemas import APPLICATION_FIELDS


def _invalid(name: str, kind: str) -> F.Column:
    """True for present, non-empty text that fails the field's type."""
    raw = F.col(name)
    present = raw.isNotNull() & (raw != F.lit(""))
    if kind in ("int", "boolean"):
        return present & typed_field(name, kind).isNull()
    if name == "event_time":
        return present & parse_timestamp(raw).isNull()
    return F.lit(False)


def field_quality(raw: DataFrame) -> DataFrame:
    """Per intake field: rows, nulls, empty texts and values failing the field's type.

    One scan computes all 14 x 3 counters as a single global aggregate (partial counts
    per task, one tiny merge); the counters are then turned into one row per field.
    """
    aggs = [F.count(F.lit(1)).alias("rows_count")]
    for name, kind in APPLICATION_FIELDS:
        aggs += [
            F.count_if(F.col(name).isNull()).alias(f"{name}__null"),
            F.count_if(F.col(name) == F.lit("")).alias(f"{name}__empty"),
            F.count_if(_invalid(name, kind)).alias(f"{name}__invalid"),
        ]
    totals = raw.agg(*aggs)
    per_field = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field_name"),
                 F.col(f"{name}__null").alias("null_count"),
                 F.col(f"{name}__empty").alias("empty_count"),
                 F.col(f"{name}__invalid").alias("invalid_count"))
        for name, _ in APPLICATION_FIELDS
    ])).alias("f")
    return totals.select("rows_count", per_field).select(
        "f.field_name", "rows_count", "f.null_count", "f.empty_count", "f.invalid_count")


def file_report(enriched_with_lineage: DataFrame) -> DataFrame:
    """Per intake file: lines, clean and invalid lines, repeated lines, event-time range.

    Two partial aggregations: per (file, line number), then per file; a repeated line
    adds its copies beyond the first.
    """
    per_line = enriched_with_lineage.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_valid()).alias("clean"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return per_line.groupBy("source_file").agg(
        F.sum("n").alias("lines_count"),
        F.sum("clean").alias("clean_count"),
        (F.sum("n") - F.sum("clean")).alias("invalid_count"),
        F.sum(F.col("n") - 1).alias("repeated_lines"),
        F.min("first_ts").alias("first_event_ts"),
        F.max("last_ts").alias("last_event_ts"),
    )


def decision_consistency(clean_with_lineage: DataFrame) -> DataFrame:
    """Clean rows whose amount, review flag or risk level break the decision/score rules.

    A rule with a null input fails, and so do the decision rules for a decision that is
    not one of the three exact words. ``failed_rules`` lists the failed names sorted.
    """
    d, req, appr = F.col("decision_status"), F.col("requested_amount"), F.col("approved_amount")
    flag, score, risk = F.col("employee_review_flag"), F.col("credit_score"), F.col("risk_level")
    amount_ok = (F.when(d == "approved", appr == req)
                 .when(d == "rejected", appr == 0)
                 .when(d == "manual_review", (appr >= 0) & (appr <= req)))
    flag_ok = F.when(d.isin("approved", "rejected", "manual_review"),
                     flag == (d == "manual_review"))
    expected_risk = (F.when(score >= 700, F.lit("low")).when(score >= 560, F.lit("medium"))
                     .when(score.isNotNull(), F.lit("high")))
    risk_ok = risk == expected_risk
    failed = F.array_compact(F.array(
        F.when(~F.coalesce(amount_ok, F.lit(False)), F.lit("amount")),
        F.when(~F.coalesce(flag_ok, F.lit(False)), F.lit("review_flag")),
        F.when(~F.coalesce(risk_ok, F.lit(False)), F.lit("risk_level")),
    ))
    return (clean_with_lineage
            .select("application_id", "source_file", "line_no", failed.alias("failed_rules"))
            .filter(F.size("failed_rules") > 0))


def landing_date(source_file: F.Column) -> F.Column:
    """The landing date named by a ``dt=YYYY-MM-DD`` folder in the file path, else null."""
    text = F.regexp_extract(source_file, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.to_date(F.try_to_timestamp(F.when(text != F.lit(""), text), F.lit("yyyy-MM-dd")))


def late_intake_lines(clean_with_lineage: DataFrame) -> DataFrame:
    """Clean lines that landed after their event date, per landing date and lag in days:
    the past dates an incremental summary must rewrite when a file lands."""
    lag = F.datediff(landing_date(F.col("source_file")), F.col("event_date"))
    return (clean_with_lineage
            .select(landing_date(F.col("source_file")).alias("landing_date"), lag.alias("lag_days"))
            .filter(F.col("lag_days") > 0)
            .groupBy("landing_date", "lag_days")
            .agg(F.count(F.lit(1)).alias("lines_count")))
