"""Unsupervised anomaly ranking of logins. Neither the attack nor the takeover flag is used.

Each login is scored on several signals, where higher always means more anomalous. A signal's
surprisal is the negative log of the fraction of logins with an equal or higher value, and the score
is the sum of the surprisals (Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical
Cumulative Distribution Functions", TKDE 2022). No weights need tuning, and scores are explainable.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from gatehouse.functions.fields import (
    browser_name,
    failed,
    measured_round_trip,
    os_name,
)
from gatehouse.functions.times import HOUR, time_bucket
from gatehouse.operators.log_rows import with_login_time
from gatehouse.operators.ordered import with_row_number, sum_before, with_running
from gatehouse.operators.skew import HotKeys
from gatehouse.scratch import materialize
from gatehouse.sources.tables import read_log

# Signals are quantized on a log scale with this many levels per doubling. The range of a double
# limits each signal to a few thousand levels.
_LEVELS_PER_DOUBLING = 4

_IDENTITY_COLUMNS = ("row_index", "user_id", "login_time", "ip_text")


def _with_context(log: DataFrame) -> DataFrame:
    """Add running counts of each account's prior attempts, plus client, ASN and IP aggregates."""
    logins = materialize(
        with_login_time(log).select(
            *_IDENTITY_COLUMNS,
            "asn",
            xxhash64(browser_name(), os_name()).alias("client"),
            time_bucket(col("login_time"), HOUR).alias("hour"),
            F.log(measured_round_trip()).alias("log_delay"),
            failed().alias("is_failure"),
        )
    )
    is_failure = col("is_failure")
    failure_flag = when(isnotnull("user_id"), is_failure.cast("int"))
    enriched = with_running(
        logins,
        ["user_id"],
        ["login_time", "row_index"],
        account_successes=sum_before(1 - failure_flag),
        successes_on_network=sum_before(1 - failure_flag, sharing="asn"),
        successes_with_client=sum_before(1 - failure_flag, sharing="client"),
        failures_in_hour=sum_before(failure_flag, sharing="hour"),
    )
    aggs_by_key = {
        "client": {"client_logins": F.count("*")},
        "asn": {"network_logins": F.count("*"), "usual_log_delay": avg("log_delay")},
        "ip_text": {
            "address_failures": count_if(is_failure),
            "address_successes": count_if(~is_failure),
        },
    }
    for key, aggs in aggs_by_key.items():
        stats = logins.groupBy(key).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        enriched = HotKeys.find(logins, key).join(
            enriched, stats, ["row_index"], "left"
        )
    return enriched


def _build_signals(n_logins: int) -> dict[str, Column]:
    def smoothed_ratio(numerator: str, denominator: str) -> Column:
        return (col(numerator) + 1) / (col(denominator) + 1)

    return {
        "rare_client": n_logins / col("client_logins"),
        "rare_network": n_logins / col("network_logins"),
        "slow_for_network": exp(col("log_delay") - col("usual_log_delay")),
        "failing_address": smoothed_ratio("address_failures", "address_successes"),
        "network_foreign_to_account": smoothed_ratio(
            "account_successes", "successes_on_network"
        ),
        "client_foreign_to_account": smoothed_ratio(
            "account_successes", "successes_with_client"
        ),
        "account_under_pressure": col("failures_in_hour") + 1,
    }


def _quantize_signal(signal: Column) -> Column:
    """Quantize a signal on a log scale. Null or invalid values map to level 0 (a ratio of 1)."""
    return coalesce(floor(log2(signal) * _LEVELS_PER_DOUBLING).try_cast("int"), lit(0))


def _compute_surprisals(levels: DataFrame, signals: Sequence[str]) -> dict[str, Column]:
    """Build a level-to-surprisal lookup expression from each signal's histogram."""
    histograms = defaultdict(dict)
    grouped = levels.unpivot([], list(signals), "signal", "level").groupBy(
        "signal", "level"
    )
    for signal, level, n_logins in grouped.count().collect():
        histograms[signal][level] = n_logins

    def build_lookup(signal: str) -> Column:
        histogram = histograms[signal] or {0: 1}
        levels_desc = range(max(histogram), min(histogram) - 1, -1)
        tail_counts = list(accumulate(histogram.get(level, 0) for level in levels_desc))
        surprisal_table = lit(
            [math.log(tail_counts[-1] / count) for count in tail_counts]
        )
        return surprisal_table[levels_desc.start - col(signal)]

    return {signal: build_lookup(signal) for signal in signals}


def score_anomalies(log: DataFrame) -> DataFrame:
    """Compute ``anomaly_score``, ``main_signal`` and ``anomaly_rank`` for every log row."""
    signals = _build_signals(log.count())
    levels = (_quantize_signal(signal).alias(name) for name, signal in signals.items())
    logins = materialize(_with_context(log).select(*_IDENTITY_COLUMNS, *levels))
    surprisals = _compute_surprisals(logins, list(signals))
    contributions = (
        struct(surprisal.alias("surprise"), lit(name).alias("signal"))
        for name, surprisal in surprisals.items()
    )
    scored = logins.select(
        *_IDENTITY_COLUMNS,
        sum(surprisals.values()).alias("anomaly_score"),
        greatest(*contributions)["signal"].alias("main_signal"),
    )
    return with_row_number(
        scored.orderBy(desc("anomaly_score"), "row_index"), "anomaly_rank", 1
    )


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login's anomaly score, strongest signal and 1-based rank.

    No labels are used, so the top ranks can reveal attack types that have not been flagged yet.
    """
    return score_anomalies(read_log(spark, data_dir))
