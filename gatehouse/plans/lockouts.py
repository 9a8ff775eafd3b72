"""Backtesting of rules that lock an account after repeated login failures."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, unix_millis, when

from gatehouse.functions.fields import failed, is_from_attack_ip, is_successful_login
from gatehouse.functions.times import to_millis
from gatehouse.operators.log_rows import account_attempts
from gatehouse.operators.ordered import sum_before, with_running
from gatehouse.operators.thresholds import count_by_threshold
from gatehouse.sources.tables import read_log

FAILURE_LIMITS = (3, 5, 10, 20)
LOOK_BACK = timedelta(minutes=15)


def with_recent_failures(attempts: DataFrame, look_back: timedelta) -> DataFrame:
    """Add ``n_recent``: the account's count of strictly earlier failures within ``look_back``.

    This is a running sum: each failure adds 1 just after its timestamp and -1 when it expires.
    """
    delta = col("step")
    deltas = when(failed(), lit([0, 1, -1])).otherwise(lit([0]))
    delay_ms = when(delta == -1, to_millis(look_back)).otherwise(0)
    events = attempts.withColumn("step", explode(deltas)).withColumns(
        {"instant": unix_millis("login_time") + delay_ms, "is_step": delta != 0}
    )
    order_by = ["instant", "is_step", "row_index"]
    running_counts = with_running(
        events, ["user_id"], order_by, n_recent=sum_before(delta)
    )
    return running_counts.where("NOT is_step").select(*attempts.columns, "n_recent")


def backtest_lockouts(
    log: DataFrame,
    limits: Sequence[int] = FAILURE_LIMITS,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Backtest blocking attempts once recent failures reach a limit, with one row per limit."""
    is_takeover = col("is_account_takeover")
    blocked = count_by_threshold(
        with_recent_failures(account_attempts(log), look_back),
        {limit: col("n_recent") >= limit for limit in limits},
        attempts=lit(True),
        attacks=is_from_attack_ip(),
        takeovers=is_takeover,
        owner_logins=is_successful_login() & ~is_takeover,
    )
    return blocked.selectExpr(
        "threshold AS max_failures",
        "attempts.n_rows AS n_refused",
        "attacks.n_rows AS n_attacks_refused",
        "takeovers.n_rows AS n_takeovers_stopped",
        "owner_logins.n_rows AS n_owner_logins_refused",
        "owner_logins.n_users AS n_owners_locked_out",
    )


def lockout_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blocked attacks with locked-out owners for each limit on failures in 15 minutes.

    A low limit stops more takeovers, but lets any attacker lock an owner out. The log is evaluated
    as recorded: a blocked attempt still counts towards later lockouts. Logins with a null takeover
    flag count as neither takeovers nor owner logins.
    """
    return backtest_lockouts(read_log(spark, data_dir))
