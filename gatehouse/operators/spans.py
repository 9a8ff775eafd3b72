"""Sessionization of each account's attempts into spans separated by inactivity.

Attempts are pre-aggregated into time slots as wide as the allowed gap, since all attempts in such
a slot belong to one span. This leaves at most one row per account and slot, so the window that
merges the slots is bounded by the time range rather than by traffic volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_millis

from gatehouse.functions.times import to_millis, time_bucket


def aggregate_spans_by_slot(
    attempts: DataFrame, gap: timedelta, **conditions: Column
) -> DataFrame:
    """Compute ``span_start``, ``span_end`` and a count for each condition per account and slot.

    Slots never cross midnight.
    """
    slot = time_bucket(col("login_time"), gap).alias("slot")
    by_slot = attempts.groupBy("user_id", "login_date", slot)
    return by_slot.agg(
        F.min("login_time").alias("span_start"),
        F.max("login_time").alias("span_end"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    ).drop("slot")


def merge_spans(
    spans: DataFrame,
    gap: timedelta,
    *aggregates: Column,
    keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Merge spans with the same ``keys`` that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    max_previous_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    inactivity_ms = unix_millis("span_start") - unix_millis(max_previous_end)
    return (
        spans.withColumn("is_apart", inactivity_ms > to_millis(gap))
        .withColumn("span_no", count_if("is_apart").over(window))
        .groupBy(*keys, "span_no")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            *aggregates,
        )
        .drop("span_no")
    )
