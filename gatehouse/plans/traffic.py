"""Login traffic reports by time, location, device and browser."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnotnull,
    lit,
    regexp_extract,
    weekday,
)

from gatehouse.functions.aggregates import most_frequent, sum_where
from gatehouse.functions.fields import (
    browser_name,
    failed,
    flag_or_default,
    is_from_attack_ip,
    is_successful_login,
)
from gatehouse.functions.times import hour_of_day, start_of_week
from gatehouse.operators.columns import with_columns_evaluated_once
from gatehouse.operators.log_rows import (
    account_attempts,
    successful_logins,
    filter_valid_login_times,
)
from gatehouse.sources.tables import read_log

# Captures the browser family (up to the last space) and major version (up to a dot or the end).
_BROWSER_VERSION = r"(?s)\A(.*) (\d{1,9})(?:\.[^ ]*)?\z"


def traffic_by_weekday_and_hour(log_df: DataFrame) -> DataFrame:
    """Aggregate login attempts by weekday and hour of day, both in UTC."""
    grouped = filter_valid_login_times(log_df).groupBy(
        (weekday("login_date") + 1).alias("day_of_week"),
        hour_of_day(col("login_time")).alias("login_hour"),
    )
    return grouped.agg(
        count("*").alias("n_attempts"),
        count_distinct("user_id").alias("n_users"),
        count_if(failed()).alias("n_failed"),
        count_if(is_from_attack_ip()).alias("n_attack"),
        count_if(flag_or_default("is_account_takeover")).alias("n_takeovers"),
        count_if("is_account_takeover").alias("n_confirmed_takeovers"),
    ).withColumn("failure_rate", col("n_failed") / col("n_attempts"))


def login_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, failures, attacks and takeovers by weekday (Monday is 1) and hour of day.

    Shows when load and attack activity peak. ``n_takeovers`` counts null flags as takeovers,
    matching the keyed table, while ``n_confirmed_takeovers`` excludes them.
    """
    return traffic_by_weekday_and_hour(read_log(spark, data_dir))


def traffic_cube(log_df: DataFrame) -> DataFrame:
    """Compute exact counts for all eight grouping sets of country, device type and browser name."""
    dimensions = ("country", "device_type", "browser_name")
    conditions = {
        "n_attempts": lit(True),
        "n_failed": failed(),
        "n_attack": is_from_attack_ip(),
    }
    # Pre-aggregate by account, because the cube expands each input row into eight.
    per_user_df = (
        log_df.withColumn("browser_name", browser_name())
        .groupBy(*dimensions, "user_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    cube_df = per_user_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("totalled_mask"),
        count_distinct("user_id").alias("n_users"),
        *(F.sum(name).alias(name) for name in conditions),
    )
    return cube_df.select(
        "totalled_mask", *dimensions, "n_attempts", "n_users", "n_failed", "n_attack"
    )


def login_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dashboard counts for every combination of country, device and browser, with subtotals.

    ``totalled_mask`` is the grouping ID, which distinguishes subtotals from null values. It adds
    4 when country is rolled up, 2 for device and 1 for browser.
    """
    return traffic_cube(read_log(spark, data_dir))


def account_profiles(log_df: DataFrame) -> DataFrame:
    """Build one profile per account, without collecting sets that would grow large for hot keys."""
    dimensions = ("hour", "country", "ip_text", "asn", "user_agent_string")
    # One row per account and distinct value of each dimension, with the other dimensions null.
    value_stats_df = (
        account_attempts(log_df)
        .withColumn("hour", hour_of_day(col("login_time")))
        .groupingSets(
            [("user_id", dimension) for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            count_if(is_successful_login()).alias("n_successes"),
            count_if(failed()).alias("n_failed"),
            F.min("login_time").alias("first_seen"),
            F.max("login_time").alias("last_seen"),
        )
    )
    is_hour_row = isnotnull("hour")
    n_successes = col("n_successes")
    return value_stats_df.groupBy("user_id").agg(
        sum_where(is_hour_row, n_successes + col("n_failed")).alias("n_attempts"),
        sum_where(is_hour_row, "n_failed").alias("n_failed"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count("ip_text").alias("n_addresses"),
        count("asn").alias("n_networks"),
        count("user_agent_string").alias("n_agents"),
        most_frequent(col("hour"), n_successes).alias("usual_hour"),
        most_frequent(col("country"), n_successes).alias("usual_country"),
    )


def user_login_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's activity, sources, and most frequent successful login hour and country.

    This is the baseline for evaluating suspicious logins.
    """
    return account_profiles(read_log(spark, data_dir))


def browser_versions(log_df: DataFrame) -> DataFrame:
    """Count accounts by week, browser family and major version, skipping unversioned browsers."""
    # Deduplicate each account's logins first, so that far fewer strings need parsing.
    week = start_of_week(col("login_date")).alias("week_start")
    usage_df = (
        successful_logins(log_df)
        .select("user_id", week, "browser_and_version")
        .distinct()
    )
    versions_df = with_columns_evaluated_once(
        usage_df,
        browser_family=regexp_extract("browser_and_version", _BROWSER_VERSION, 1),
        major_version=regexp_extract("browser_and_version", _BROWSER_VERSION, 2),
    ).where("major_version != ''")
    family_week_window = Window.partitionBy("week_start", "browser_family")
    latest_version = F.max("major_version").over(family_week_window)
    return (
        versions_df.groupBy("user_id", "week_start", "browser_family")
        .agg(F.max(col("major_version").cast("int")).alias("major_version"))
        .groupBy("week_start", "browser_family", "major_version")
        .agg(count("*").alias("n_users"))
        .withColumn(
            "user_share", col("n_users") / F.sum("n_users").over(family_week_window)
        )
        .withColumn("versions_behind", latest_version - col("major_version"))
    )


def browser_version_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly browser version share, using each account's highest major version per family.

    ``versions_behind`` is the difference from the latest version seen that week, which shows how
    many accounts run an outdated browser.
    """
    return browser_versions(read_log(spark, data_dir))
