"""Customers and volumes seen in more than one flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customers_across_flows(clean: DataFrame, parsed_events: DataFrame) -> DataFrame:
    """Customers present in both clean applications and loan events, with activity counts.

    Each side is aggregated per customer first (partial aggregates absorb the hot
    customer), so the join matches one row per customer on each side.
    """
    apps = (clean.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("applications_count"),
                 F.sum("is_approved").cast("bigint").alias("approved_applications"),
                 F.max("event_ts").alias("last_event_ts")))
    events = (parsed_events.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("events_count"),
                   F.max("submitted_ts").alias("last_submitted_ts")))
    return apps.join(events, "customer_id").select(
        "customer_id", "applications_count", "approved_applications", "events_count",
        "last_event_ts", "last_submitted_ts")


def applications_and_messages(clean: DataFrame, parsed_events: DataFrame) -> DataFrame:
    """Per day and region, the rows of clean applications and of loan-event messages.

    Both sides are counted before they meet. A null day or region is a value of its own.
    """
    days = clean.select("event_date", "region_code", F.lit(1).alias("application"), F.lit(0).alias("message")).union(
        parsed_events.select(F.to_date("submitted_ts"), "region_code", F.lit(0), F.lit(1)))
    counts = days.groupBy("event_date", "region_code").agg(
        F.sum("application").alias("applications_count"), F.sum("message").alias("messages_count"))
    return counts.withColumn("messages_per_application", F.when(
        F.col("applications_count") > 0, F.col("messages_count") / F.col("applications_count")))
