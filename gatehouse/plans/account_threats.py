"""Reports on sequences of login attempts that put an account at risk."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    upper,
    when,
)

from gatehouse.functions.fields import failed, is_successful_login
from gatehouse.functions.times import DAY, to_millis, time_bucket
from gatehouse.operators.log_rows import account_attempts, successful_logins
from gatehouse.operators.ordered import max_before, min_after, sum_before, with_running
from gatehouse.operators.skew import salted_join
from gatehouse.operators.spans import merge_spans, aggregate_spans_by_slot
from gatehouse.scratch import materialize
from gatehouse.sources.tables import read_log


def detect_failure_bursts(
    log: DataFrame, gap: timedelta = timedelta(minutes=5), min_failures: int = 5
) -> DataFrame:
    """Return one row per burst of at least ``min_failures`` failed logins on an account.

    Consecutive failures in a burst are at most ``gap`` apart. Successful logins do not end a
    burst, and no account is exempt.
    """
    login_time = col("login_time")
    span_start = col("span_start")
    input_cols = (
        "row_index",
        "user_id",
        "login_time",
        "login_date",
        "ip_text",
        "login_successful",
    )
    attempts = materialize(
        account_attempts(log).select(
            *input_cols, time_bucket(login_time, gap).alias("slot")
        )
    )
    slots = aggregate_spans_by_slot(attempts.where(failed()), gap, n_failures=lit(True))
    bursts = merge_spans(slots, gap, F.sum("n_failures").alias("n_failures"))
    # Bursts are more than a gap apart, so at most two per account overlap any slot.
    lookahead_end = timestamp_millis(unix_millis("span_end") + to_millis(gap))
    burst_slots = bursts.where(col("n_failures") >= min_failures).withColumn(
        "slot",
        explode(
            sequence(time_bucket(span_start, gap), time_bucket(lookahead_end, gap))
        ),
    )
    return (
        salted_join(attempts, burst_slots, ["user_id", "slot"], spread_by=["row_index"])
        .where(login_time.between(span_start, lookahead_end))
        .groupBy(
            "user_id",
            span_start.alias("burst_start"),
            col("span_end").alias("burst_end"),
        )
        .agg(
            F.max("n_failures").alias("n_failures"),
            count_distinct(when(failed(), col("ip_text"))).alias("n_addresses"),
            F.min(when(is_successful_login(), login_time)).alias("first_success_at"),
        )
    )


def brute_force_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bursts of five or more failures on an account, at most five minutes apart.

    A burst suggests password guessing. ``first_success_at`` is the first successful login, if any,
    during it or within five minutes after. ``n_addresses`` counts the failures' distinct addresses.
    """
    return detect_failure_bursts(read_log(spark, data_dir))


def detect_country_changes(
    log: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find successful logins within ``max_gap`` of the account's previous one in another country.

    Only two-letter country codes are compared, case-insensitively. Other rows are ignored and do
    not break the sequence.
    """
    geolocated = successful_logins(log.where(col("country").rlike(r"\A[A-Za-z]{2}\z")))
    country = upper("country").alias("country")
    logins = geolocated.select("row_index", "user_id", "login_time", country)
    order_cols = ["login_time", "row_index"]
    with_previous = with_running(
        logins,
        ["user_id"],
        order_cols,
        previous=max_before(struct(*order_cols, "country")),
    )
    return with_previous.select(
        *logins.columns,
        col("previous.row_index").alias("previous_index"),
        col("previous.country").alias("previous_country"),
        (unix_millis("login_time") - unix_millis("previous.login_time")).alias(
            "gap_ms"
        ),
    ).where(
        (col("country") != col("previous_country"))
        & (col("gap_ms") <= to_millis(max_gap))
    )


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an account's consecutive successful logins from different countries within two hours.

    This suggests impossible travel: one of the two logins may come from an attacker or a proxy.
    """
    return detect_country_changes(read_log(spark, data_dir))


# Timeline event types, in tie-break order for equal timestamps. An owner login is emitted both
# before and after a simultaneous takeover, so that it counts as neither the next nor the
# previous login.
_OWNER_AHEAD, _TAKEOVER, _OWNER_BEHIND, _FAILURE, _FAILURE_EXPIRED = range(5)


def build_takeover_context(log: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Enrich each flagged takeover with the adjacent owner logins and the recent failure count.

    A single pass over each victim's timeline avoids joining takeovers to attempts.
    """
    is_takeover = col("is_account_takeover")
    event_type = col("entry")
    victims = log.where(is_takeover).select("user_id").distinct()
    victim_log = salted_join(log, victims, ["user_id"], ["row_index"], "left_semi")
    detail_cols = ("row_index", "user_id", "login_time", "country")
    attempts = account_attempts(victim_log).select(
        *detail_cols, "login_successful", is_takeover
    )

    def emit_events_if(condition: Column, *event_types: int) -> Column:
        return when(condition, lit(list(event_types))).otherwise(array())

    events = concat(
        emit_events_if(is_takeover, _TAKEOVER),
        emit_events_if(
            ~is_takeover & is_successful_login(), _OWNER_AHEAD, _OWNER_BEHIND
        ),
        emit_events_if(failed(), _FAILURE, _FAILURE_EXPIRED),
    )
    offset_ms = when(event_type == _FAILURE_EXPIRED, to_millis(lookback)).otherwise(0)
    timeline = materialize(attempts).select(
        *detail_cols, explode(events).alias("entry")
    )
    login = struct("login_time", "row_index", "country")
    enriched = with_running(
        timeline.withColumn("instant", unix_millis("login_time") + offset_ms),
        ["user_id"],
        ["instant", "entry", "row_index"],
        previous=max_before(when(event_type == _OWNER_BEHIND, login)),
        next_owner_time=min_after(when(event_type == _OWNER_AHEAD, col("login_time"))),
        failures_24h=sum_before(
            when(event_type == _FAILURE, 1).when(event_type == _FAILURE_EXPIRED, -1)
        ),
    )
    return enriched.where(event_type == _TAKEOVER).select(
        *detail_cols,
        col("previous.row_index").alias("previous_owner_index"),
        col("previous.login_time").alias("previous_owner_time"),
        col("previous.country").alias("previous_owner_country"),
        "next_owner_time",
        "failures_24h",
    )


def takeover_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confirmed takeovers with the prior 24 hours' failures and the nearest owner logins.

    This shows an investigator the period in which the attacker had access. An owner login is a
    successful login whose takeover flag is explicitly false; a null flag is treated as unknown.
    """
    return build_takeover_context(read_log(spark, data_dir))
