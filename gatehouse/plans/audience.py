"""Counts of distinct accounts over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from gatehouse.functions.aggregates import sum_where
from gatehouse.functions.times import start_of_week
from gatehouse.operators.columns import explode_alternatives
from gatehouse.operators.log_rows import account_attempts, successful_logins
from gatehouse.schemas import BINARY, DATE, LONG, STRING, build_schema
from gatehouse.scratch import create_scratch_folder
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sources.tables import read_log

DAILY_SKETCH_SCHEMA = build_schema(
    login_date=DATE, country=STRING, n_attempts=LONG, users=BINARY
)

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def count_active_accounts(
    log: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active account counts over trailing windows for each date with logins.

    Avoids a distinct count per window. On any date an account is counted only through its latest
    active day, so it is enough to know how many accounts were active on each date and how many
    days passed until their next login.
    """
    user_days = successful_logins(log).select("user_id", "login_date").distinct()
    user_window = Window.partitionBy("user_id").orderBy("login_date")
    max_days = max(window_days)
    gap_days = least(
        datediff(lead("login_date").over(user_window), "login_date"), lit(max_days)
    )
    gap_counts = (
        user_days.withColumns(
            {"away": gap_days, "is_first": row_number().over(user_window) == 1}
        )
        .groupBy("login_date", "away")
        .agg(count("*").alias("n_users"), count_if("is_first").alias("n_new"))
    )
    age_days = col("age")
    return (
        gap_counts.withColumn("age", explode(sequence(lit(0), col("away") - 1)))
        .groupBy(date_add("login_date", age_days).alias("login_date"))
        .agg(
            *(
                sum_where(age_days < days, "n_users").alias(f"users_{days}d")
                for days in window_days
            ),
            sum_where(age_days == 0, "n_new").alias("new_users"),
            bool_or(age_days == 0).alias("has_logins"),
        )
        .where("has_logins")
        .drop("has_logins")
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 1-, 7- and 28-day active accounts and new accounts for each date.

    Only successful logins count, so that attacks do not inflate the audience size.
    """
    return count_active_accounts(read_log(spark, data_dir))


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute retention for each cohort and week with logins. Weeks start on Monday."""
    week = start_of_week(col("login_date")).alias("week")
    user_weeks = successful_logins(log).select("user_id", week).distinct()
    user_weeks = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active_counts = user_weeks.groupBy("cohort_week", weeks_later).agg(
        count("*").alias("n_active")
    )
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    return active_counts.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        "n_active",
        (col("n_active") / cohort_size).alias("retention"),
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many accounts in each weekly cohort log in again in later weeks.

    An account's cohort is the week of its first successful login by event time, not arrival time.
    """
    return cohort_retention(read_log(spark, data_dir))


def build_daily_sketches(log: DataFrame) -> DataFrame:
    """Build an attempt count and a mergeable HLL sketch of accounts per date and country."""
    grouped = account_attempts(log.where("country IS NOT NULL")).groupBy(
        "login_date", "country"
    )
    return grouped.agg(
        count("*").alias("n_attempts"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )


def save_sketches(log: DataFrame, path: str) -> DataFrame:
    """Append the daily sketches for a batch of log rows, and return all saved sketches.

    Late-arriving rows count toward their login date. Replaying the same batch is idempotent.
    """
    sink = BatchFolder(log.sparkSession, path, DAILY_SKETCH_SCHEMA)
    batch_hash = log.agg(bit_xor(xxhash64("row_index"))).first()[0]
    sink.append(build_daily_sketches(log), label=f"rows{batch_hash or 0:+x}")
    return sink.read()


def estimate_users_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each country's distinct users by day, week and overall."""
    login_date = col("login_date")
    periods = explode_alternatives(
        {"grain": lit("day"), "period": login_date},
        {"grain": lit("week"), "period": start_of_week(login_date)},
        {"grain": lit("all"), "period": lit(None).cast("date")},
    )
    merged = (
        sketches.select("*", periods)
        .groupBy("grain", "period", "country")
        .agg(
            coalesce("period", F.min(login_date)).alias("period_start"),
            F.sum("n_attempts").alias("n_attempts"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )
    return merged.select(
        "grain", "period_start", "country", "n_attempts", "approx_users"
    )


def approx_distinct_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct accounts per country and period from compact saved daily sketches.

    Distinct counts are not additive across days, but sketches are mergeable, so any period can be
    queried without rescanning the log. Later runs into the same folder should get only new rows.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/user_sketches"
    return estimate_users_by_period(save_sketches(read_log(spark, data_dir), path))
