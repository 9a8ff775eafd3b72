"""Tests that approximate reports stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, length, lit

from gatehouse.plans.audience import (
    approx_distinct_users,
    build_daily_sketches,
    estimate_users_by_period,
    save_sketches,
)
from gatehouse.plans.latency import network_quantiles
from gatehouse.schemas import LOG_RECORD_SCHEMA
from gatehouse.sources.tables import read_log
from tests.comparing import parse_time, rows_of
from tests.made_up import frame, make_login, read_rows


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_distinct_users_per_period(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users_by_period = defaultdict(list)
    first_day_by_country = {}
    rows = read_rows(data_dir, "login_log")
    log = [row | {"time": parse_time(row["login_timestamp"])} for row in rows]
    valid_rows = [
        row for row in log if None not in (row["time"], row["user_id"], row["country"])
    ]
    for row in sorted(valid_rows, key=lambda row: row["time"]):
        day, country = row["time"].date(), row["country"]
        period_starts = {"day": day, "week": day - timedelta(day.weekday())}
        for grain, start in (
            period_starts | {"all": first_day_by_country.setdefault(country, day)}
        ).items():
            users_by_period[grain, start, country].append(row["user_id"])

    estimates = rows_of(approx_distinct_users(spark, data_dir))
    assert len(estimates) == len(users_by_period)
    for row in estimates:
        users = users_by_period[row["grain"], row["period_start"], row["country"]]
        assert row["n_attempts"] == len(users)
        assert row["approx_users"] == pytest.approx(len(set(users)), rel=0.05, abs=1)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    log_df = spark.range(600_000).select(
        (col("id") % 250_001).alias("user_id"),
        lit("FI").alias("country"),
        format_string("2025-03-0%d 12:00:00.0", col("id") % 2 + 3).alias(
            "login_timestamp"
        ),
    )
    sketches_df = build_daily_sketches(log_df)
    assert sketches_df.agg(F.max(length("users"))).first()[0] < 17_000
    total = estimate_users_by_period(sketches_df).where("grain = 'all'").first()
    assert total.approx_users == pytest.approx(250_001, rel=0.03)


def test_sketches_include_late_rows_without_double_counting_replayed_batch(
    spark, tmp_path
):
    rows = [
        make_login(index, user_id=user) for index, user in enumerate([1, 2, 3, 3, 4])
    ]
    for batch in (rows[:3], rows[3:], rows[3:]):
        sketches_df = save_sketches(
            frame(spark, batch, LOG_RECORD_SCHEMA), str(tmp_path)
        )
    total = estimate_users_by_period(sketches_df).where("grain = 'day'").first()
    assert (total.n_attempts, total.approx_users) == (5, 4)


def test_quantiles_are_observed_values_within_rank_error(spark, odd_dir):
    hot_key_df = spark.range(60_000).selectExpr(
        "7 AS asn", "double(id * 7919 % 50021) AS round_trip_ms"
    )
    log_df = read_log(spark, odd_dir).select(*hot_key_df.columns).union(hot_key_df)
    latencies_by_asn = defaultdict(list)
    for row in rows_of(log_df):
        if row["asn"] is not None and 0 < (row["round_trip_ms"] or 0) < math.inf:
            latencies_by_asn[row["asn"]].append(row["round_trip_ms"])

    estimates = rows_of(network_quantiles(log_df))
    assert len(estimates) == len(latencies_by_asn)
    for row in estimates:
        latencies = sorted(latencies_by_asn[row["asn"]])
        assert row["n_measured"] == len(latencies)
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_ms"]
            assert value in latencies
            assert (
                bisect_left(latencies, value)
                <= (percentile + 0.5) / 100 * len(latencies) + 1
            )
            assert (
                bisect_right(latencies, value)
                >= (percentile - 0.5) / 100 * len(latencies) - 1
            )
