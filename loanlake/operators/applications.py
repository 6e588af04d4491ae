"""Loan-application intake: typing, enrichment, the clean/quarantine split and summaries.

The input is raw intake lines, every field as text (``RAW_APPLICATION_SCHEMA`` plus
``source_file`` and ``line_no``). Every step is a narrow projection or filter except the
summaries and the quarantine's de-duplication, which are partial + final hash
aggregations: hot keys (one partner customer holds a tenth of the rows) are combined on
the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions import (
    approval_ratio, blank_to_null, decision_flags, event_date, event_month, parse_bool,
    parse_int32, parse_timestamp, row_digest,
)
from loanlake.functions.rounding import rounded_mean_of_sums
from loanlake.operators.generic import greatest_rows
from loanlake.operators.ordered import in_blocks, with_running_totals
from loanlake.schemas import (
    APPLICATION_COLUMNS, APPLICATION_FIELDS, DAILY_KEYS, ENRICHED_COLUMNS, LINEAGE_COLUMNS,
    MONTHLY_KEYS,
)


def typed_field(name: str, kind: str, raw: Column | None = None) -> Column:
    """The typed value of one raw text field (see ``loanlake.functions.typing``)."""
    text = blank_to_null(F.col(name) if raw is None else raw)
    if kind == "int":
        return parse_int32(text)
    if kind == "boolean":
        return parse_bool(text)
    return text


def type_applications(raw: DataFrame, keep_lineage: bool = True) -> DataFrame:
    """The 14 intake fields typed permissively; one row per input row, nothing dropped."""
    cols = [typed_field(n, k).alias(n) for n, k in APPLICATION_FIELDS]
    if keep_lineage:
        cols += [F.col(c) for c in LINEAGE_COLUMNS]
    return raw.select(*cols)


def enrich_applications(typed: DataFrame) -> DataFrame:
    """Add the parsed time, its date and month, the decision flags and the approval ratio.

    Columns of ``typed`` beyond the 14 fields (such as lineage) are carried at the end.
    """
    extra = [c for c in typed.columns if c not in APPLICATION_COLUMNS]
    ts = parse_timestamp("event_time")
    flags = decision_flags("decision_status")
    return typed.select(
        *APPLICATION_COLUMNS,
        ts.alias("event_ts"),
        event_date(ts).alias("event_date"),
        event_month(ts).alias("event_month"),
        *[c.alias(n) for n, c in flags.items()],
        approval_ratio().alias("approval_rate_amount"),
        *extra,
    )


def is_valid() -> Column:
    """The required-field check: an id, a parsed event time and a region."""
    return (F.col("application_id").isNotNull() & F.col("event_ts").isNotNull()
            & F.col("region_code").isNotNull())


def clean_applications(enriched: DataFrame) -> DataFrame:
    """Enriched rows passing the required-field check; repeats kept with their multiplicity."""
    return enriched.filter(is_valid())


def rejected_applications(enriched: DataFrame) -> DataFrame:
    """Distinct enriched rows failing the required-field check (the quarantine output).

    Only the quarantine is de-duplicated, over all 21 columns with nulls equal; it is
    written as filter + distinct so that no join is planned.
    """
    return enriched.filter(~is_valid()).select(*ENRICHED_COLUMNS).distinct()


def has_required_text() -> Column:
    """The required-field check stated on the raw text columns.

    It keeps a superset of the clean rows (the time must still parse) and is made of
    plain comparisons, so Spark hands it to the Parquet scan as pushed filters.
    """
    return (F.col("application_id").isNotNull() & (F.col("application_id") != F.lit(""))
            & F.col("region_code").isNotNull() & (F.col("region_code") != F.lit(""))
            & F.col("event_time").isNotNull())


def clean_from_raw(raw: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Clean rows straight from raw intake lines, with the raw-text check pushed down."""
    return clean_applications(enriched_from_raw(raw.filter(has_required_text()), keep_lineage))


def enriched_from_raw(raw: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Typing and enrichment of raw intake lines in one projection."""
    return enrich_applications(type_applications(raw, keep_lineage=keep_lineage))


#: Exact sums kept per daily group; both summaries are finished from them.
SUM_COLUMNS = ["n", "requested_sum", "approved_sum", "score_sum", "score_n", "time_sum", "time_n",
               "ratio_sum", "ratio_n", "approved_count", "rejected_count", "manual_review_count"]


def group_sums(clean: DataFrame) -> DataFrame:
    """Exact sums per daily group (and its month, which the date determines).

    Integer sums and a decimal sum of the ratios: merging or re-grouping them never loses
    precision, so the daily summary, the monthly summary and incremental updates all
    round the same exact means.
    """
    return clean.groupBy(*DAILY_KEYS, "event_month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("requested_amount").alias("requested_sum"),
        F.sum("approved_amount").alias("approved_sum"),
        F.sum("credit_score").alias("score_sum"), F.count("credit_score").alias("score_n"),
        F.sum("processing_time_sec").alias("time_sum"), F.count("processing_time_sec").alias("time_n"),
        F.sum(F.col("approval_rate_amount").cast("decimal(22,12)")).cast("decimal(38,12)").alias("ratio_sum"),
        F.count("approval_rate_amount").alias("ratio_n"),
        F.sum("is_approved").cast("bigint").alias("approved_count"),
        F.sum("is_rejected").cast("bigint").alias("rejected_count"),
        F.sum("is_manual_review").cast("bigint").alias("manual_review_count"),
    )


def daily_from_sums(sums: DataFrame) -> DataFrame:
    """The daily summary from exact sums at daily grain (one row per daily group)."""
    staged = sums.select(
        "*", F.expr("CAST(ratio_sum * 1000000000000 AS DECIMAL(38,0))").alias("_u"),
        (F.col("ratio_n").cast("decimal(38,0)") * F.lit(10 ** 12)).alias("_un"))
    return staged.select(
        *DAILY_KEYS,
        F.col("n").alias("applications_count"),
        F.col("requested_sum").alias("requested_amount_sum"),
        F.col("approved_sum").alias("approved_amount_sum"),
        rounded_mean_of_sums("score_sum", "score_n", 2).alias("avg_credit_score"),
        rounded_mean_of_sums("time_sum", "time_n", 2).alias("avg_processing_time_sec"),
        rounded_mean_of_sums("_u", "_un", 4).alias("avg_approval_rate_amount"),
    )


def monthly_from_sums(sums: DataFrame) -> DataFrame:
    """The monthly summary from daily exact sums: sums add up exactly, so the monthly
    mean is the mean over detail rows, never a mean of rounded daily means."""
    return (sums.groupBy(*MONTHLY_KEYS).agg(
        F.sum("n").alias("applications_count"),
        F.sum("approved_count").alias("approved_count"),
        F.sum("rejected_count").alias("rejected_count"),
        F.sum("manual_review_count").alias("manual_review_count"),
        F.sum("requested_sum").alias("requested_amount_sum"),
        F.sum("approved_sum").alias("approved_amount_sum"),
        F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"))
        .select(*MONTHLY_KEYS, "applications_count", "approved_count", "rejected_count",
                "manual_review_count", "requested_amount_sum", "approved_amount_sum",
                rounded_mean_of_sums("score_sum", "score_n", 2).alias("avg_credit_score")))


def daily_summary(clean: DataFrame) -> DataFrame:
    """Per event date, region, product, risk and decision: counts, sums and rounded means."""
    return daily_from_sums(group_sums(clean))


def monthly_summary(clean: DataFrame) -> DataFrame:
    """Per month, region and product: decision counts, sums and the rounded mean score.

    The mean is taken over detail rows; it cannot be rebuilt from daily rounded means.
    """
    return monthly_from_sums(group_sums(clean))


def clean_count(clean: DataFrame) -> DataFrame:
    """One row: ``rows_count`` of the clean rows."""
    return clean.agg(F.count(F.lit(1)).alias("rows_count"))


def daily_summary_preview(daily: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` daily rows by date, region, then the other keys (nulls first).

    A global top-n: each task keeps its own n best rows, so only n rows per task move.
    """
    return daily.orderBy(*[F.col(k).asc_nulls_first() for k in DAILY_KEYS]).limit(n)


# --- Customer views -------------------------------------------------------------------------

def applications_by_customer(clean: DataFrame) -> DataFrame:
    """Per customer: counts by decision, amount sums, first and last time, products."""
    return clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("applications_count"),
        F.sum("is_approved").cast("bigint").alias("approved_count"),
        F.sum("is_rejected").cast("bigint").alias("rejected_count"),
        F.sum("is_manual_review").cast("bigint").alias("manual_review_count"),
        F.sum("requested_amount").alias("requested_amount_sum"),
        F.sum("approved_amount").alias("approved_amount_sum"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct("product_type").alias("products_count"),
    )


def top_customers_by_requested_amount(clean: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest requested total, ties by id; ranked 1..k."""
    totals = (clean.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.coalesce(F.sum("requested_amount"), F.lit(0)).cast("bigint")
                   .alias("requested_amount_sum"),
                   F.count(F.lit(1)).alias("applications_count")))
    order = [F.col("requested_amount_sum").desc(), F.col("customer_id").asc()]
    top = totals.orderBy(*order).limit(k)
    # The ranking window runs over the k rows that survive the top-k only.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "customer_id", "requested_amount_sum", "applications_count",
    )


def approx_distinct_customers_daily(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per event date and region.

    Each task builds a mergeable HLL sketch per group (2^lg_k slots, about 0.8% error at
    lg_k=14); small groups stay in the sketch's exact coupon list, so they do not suffer
    the register collisions that make HyperLogLog++ miss by one on tiny counts.
    """
    return clean.groupBy("event_date", "region_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers_estimate"),
        F.count(F.lit(1)).alias("applications_count"),
    )


def approx_processing_time_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of processing time per channel (streaming sketch)."""
    rows = clean.filter(F.col("processing_time_sec").isNotNull())
    q = F.percentile_approx("processing_time_sec", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("rows_count"), q.alias("q"))
            .select("channel", "rows_count",
                    F.col("q")[0].cast("int").alias("p50_sec"),
                    F.col("q")[1].cast("int").alias("p90_sec"),
                    F.col("q")[2].cast("int").alias("p99_sec")))


def repeated_application_ids(clean: DataFrame) -> DataFrame:
    """Ids on two or more clean rows, telling exact re-deliveries from resubmissions.

    ``distinct_rows`` counts distinct 14-field rows (nulls equal): first the distinct
    (id, row) pairs are found, then counted per id, so no group is ever collected. Most ids
    have one row only, hence a digest stands for the row where the pairs are dealt.
    """
    rows_per_id = clean.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.count_distinct("source_file").alias("files_count"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    ).filter(F.col("rows_count") >= 2)
    fields = [c for c in APPLICATION_COLUMNS if c != "application_id"]
    variants = (clean.select("application_id", row_digest(*fields).alias("digest")).distinct()
                .groupBy("application_id").agg(F.count(F.lit(1)).alias("distinct_rows")))
    return (rows_per_id.join(variants, "application_id")
            .select("application_id", "rows_count", "distinct_rows", "files_count",
                    "first_event_ts", "last_event_ts"))


#: What makes a version of an application later than another.
VERSION_ORDER = ["event_ts", "source_file", "line_no"]


def latest_application_versions(clean_with_lineage: DataFrame) -> DataFrame:
    """One row per application id: greatest event time, then source file, then line.

    The result does not depend on the order or batching of the files merged.
    """
    return greatest_rows(clean_with_lineage.select(*ENRICHED_COLUMNS, *LINEAGE_COLUMNS), ["application_id"], VERSION_ORDER)


def funnel_by_channel(clean: DataFrame) -> DataFrame:
    """Per event date and intake channel: applications, decisions, amounts, and the
    approved share of the requested amount (exact sums divided once; null without a
    positive requested total)."""
    sums = clean.groupBy("event_date", "channel").agg(
        F.count(F.lit(1)).alias("applications_count"),
        F.sum("is_approved").cast("bigint").alias("approved_count"),
        F.sum("is_rejected").cast("bigint").alias("rejected_count"),
        F.sum("is_manual_review").cast("bigint").alias("manual_review_count"),
        F.sum("requested_amount").alias("requested_amount_sum"),
        F.sum("approved_amount").alias("approved_amount_sum"),
    )
    share = F.when(F.col("requested_amount_sum") > 0,
                   F.col("approved_amount_sum").cast("double") / F.col("requested_amount_sum").cast("double"))
    return sums.withColumn("approved_amount_share", share)


def recent_applications(latest: DataFrame) -> DataFrame:
    """Each application with the number and amount of its customer's applications in the last
    24 hours and 7 days, itself and others of the same second included.

    ``latest`` has one row per application. An application adds to its customer's figures at
    its own time and is taken off again 24 hours and 7 days later, so that the figures of any
    moment are running totals. An application of exactly that age no longer counts.
    """
    rows = latest.where(F.col("customer_id").isNotNull()).select("application_id", "customer_id", "event_ts", "requested_amount")
    # Equal times of a customer are one moment, which also bounds what a busy customer sends.
    times = rows.groupBy("customer_id", "event_ts").agg(
        F.count("*").alias("n"), F.sum("requested_amount").alias("amount"), F.count("requested_amount").alias("known"))
    # The kinds of change are numbered as they count at one moment: what leaves a window goes first.
    windows = {"24h": (1, "INTERVAL 24 HOURS"), "7d": (2, "INTERVAL 168 HOURS")}
    added = 3
    changes = [F.struct((F.col("event_ts") + F.expr(length)).alias("moment"), F.lit(kind).alias("change")) for kind, length in windows.values()]
    changes.append(F.struct(F.col("event_ts").alias("moment"), F.lit(added).alias("change")))
    moments = times.withColumn("c", F.explode(F.array(*changes))).select("customer_id", "c.*", "n", "amount", "known")
    figures = {f"{name}_{w}": F.when(F.col("change") == added, F.col(name)).when(F.col("change") == kind, -F.col(name))
               for w, (kind, _) in windows.items() for name in ("n", "amount", "known")}
    order = ["moment", "change"]
    totals = with_running_totals(in_blocks(moments, "customer_id", order), "customer_id", order, figures).where(F.col("change") == added)
    recent = totals.select("customer_id", F.col("moment").alias("event_ts"), *[c for w in windows for c in (
        F.col(f"n_{w}").alias(f"applications_{w}"),
        F.when(F.col(f"known_{w}") > 0, F.col(f"amount_{w}")).alias(f"requested_amount_{w}"))])
    return rows.drop("requested_amount").join(recent, ["customer_id", "event_ts"]).select("application_id", *recent.columns)


def merged_sums(sums: DataFrame) -> DataFrame:
    """Add up exact sums of the same daily groups, such as those of several deliveries."""
    merged = sums.groupBy(*DAILY_KEYS, "event_month").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
    return merged.withColumn("ratio_sum", F.col("ratio_sum").cast("decimal(38,12)"))


#: A time whose parts may have one digit, with a 'T' or a fraction: all that strict times are not.
LOOSE_TIME = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}([.][0-9]{1,6})?)\z"


def with_repaired_times(refused: DataFrame) -> DataFrame:
    """Read the event times of refused rows once more, less strictly; date and month follow.

    Only rows with an id and a region can become clean. The text of the time stays as sent.
    """
    part = [F.regexp_extract("event_time", LOOSE_TIME, i) for i in range(1, 7)]
    second = part[5].try_cast("decimal(8,6)")
    time = F.try_make_timestamp(*[p.try_cast("int") for p in part[:5]], second)
    usable = F.col("application_id").isNotNull() & F.col("region_code").isNotNull() & (second < 60)
    return refused.withColumn("event_ts", F.coalesce("event_ts", F.when(usable, time))).withColumns(
        {"event_date": event_date("event_ts"), "event_month": event_month("event_ts")})
