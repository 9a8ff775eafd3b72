"""Point-in-time velocity features for each login attempt's account and IP address."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    unix_millis,
    when,
    xxhash64,
)

from gatehouse.functions.fields import failed
from gatehouse.functions.times import DAY, HOUR, to_millis
from gatehouse.operators.columns import explode_alternatives
from gatehouse.operators.log_rows import account_attempts
from gatehouse.operators.ordered import max_before, min_after, sum_before, with_running
from gatehouse.scratch import materialize
from gatehouse.sources.tables import read_log

_COUNTERS = ("attempts", "failures", "others")


def _steps(
    events_df: DataFrame, key: str, distinct_col: str, lookback: timedelta
) -> DataFrame:
    """Emit counter deltas per ``key``: an increment at each event and a decrement when it expires.

    To count each value of ``distinct_col`` only once, its decrement is moved up to its next
    occurrence if that falls within the lookback window.
    """
    instant = col("instant")
    attempts = col("attempts")
    failures = col("failures")
    with_next_df = with_running(
        events_df, [key, distinct_col], ["instant"], next_instant=min_after(instant)
    )
    expiry = instant + to_millis(lookback)
    has_value = isnotnull(distinct_col).cast("long")
    zero = lit(0)

    def build_delta(
        time_ms: Column, *changes: Column, success: Column | None = None
    ) -> dict[str, Column]:
        return {
            "instant": time_ms,
            **dict(zip(_COUNTERS, changes)),
            "success": lit(success),
        }

    deltas = explode_alternatives(
        build_delta(
            instant,
            attempts,
            failures,
            has_value,
            success=when(attempts > failures, instant),
        ),
        build_delta(expiry, -attempts, -failures, zero),
        build_delta(least(expiry, col("next_instant")), zero, zero, -has_value),
    )
    return with_next_df.select(key, xxhash64(distinct_col).alias("row_index"), deltas)


def _recent_activity(
    attempts_df: DataFrame,
    events_df: DataFrame,
    key: str,
    distinct_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Compute rolling counts as of each attempt. On timestamp ties, attempts sort before deltas."""
    deltas_df = materialize(
        _steps(events_df.dropna(subset=key), key, distinct_col, lookback)
    )
    keyed_attempts_df = attempts_df.dropna(subset=key).select(
        key, "row_index", "instant"
    )
    running_totals_df = with_running(
        keyed_attempts_df.unionByName(
            deltas_df.withColumn("is_step", lit(True)), allowMissingColumns=True
        ),
        [key],
        ["instant", "is_step", "row_index"],
        **{f"n_{name}": sum_before(col(name)) for name in _COUNTERS},
        last_success=max_before(col("success")),
    )
    return running_totals_df.where("is_step IS NULL")


def velocity_features(log_df: DataFrame) -> DataFrame:
    """Compute exact rolling counts for each attempt: 24 hours by account, one hour by IP address.

    Uses running totals per key, because a range join would be quadratic for high-volume accounts.
    """
    instant = unix_millis("login_time").alias("instant")
    attempts_df = materialize(
        account_attempts(log_df).select(
            "row_index", "user_id", "ip_text", instant, "login_successful"
        )
    )
    events_df = materialize(
        attempts_df.groupBy("user_id", "ip_text", "instant").agg(
            count("*").alias("attempts"), count_if(failed()).alias("failures")
        )
    )
    user_df = _recent_activity(attempts_df, events_df, "user_id", "ip_text", DAY).alias(
        "user"
    )
    ip_df = _recent_activity(attempts_df, events_df, "ip_text", "user_id", HOUR).alias(
        "address"
    )
    return user_df.join(ip_df, "row_index", "left").selectExpr(
        "row_index",
        "user_id",
        "timestamp_millis(user.instant) AS login_time",
        "user.n_attempts AS user_attempts_24h",
        "user.n_failures AS user_failures_24h",
        "user.n_others AS user_addresses_24h",
        "address.n_attempts AS address_attempts_1h",
        "address.n_failures AS address_failures_1h",
        "address.n_others AS address_users_1h",
        "user.instant - user.last_success AS ms_since_success",
    )


def login_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt with its recent account and IP address activity, for rules and models.

    Only strictly earlier attempts are counted, which prevents leakage of future data.
    """
    return velocity_features(read_log(spark, data_dir))
