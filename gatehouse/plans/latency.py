"""Percentiles of round-trip time and of login-to-topic delivery latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx, unix_millis, when

from gatehouse.functions.fields import measured_round_trip
from gatehouse.functions.times import date_of
from gatehouse.operators.cleaning import accepted_messages
from gatehouse.operators.percentiles import delay_percentiles
from gatehouse.sources.tables import read_log, read_messages

# The relative rank error of the estimates is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def round_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact round-trip percentiles and measurement counts by country and device type.

    Only finite, positive times count as measurements. Null grouping keys form their own groups.
    """
    log = read_log(spark, data_dir)
    return delay_percentiles(log, ["country", "device_type"], measured_round_trip())


def network_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate round-trip quantiles per ASN with a mergeable sketch. Each is an observed value."""
    measured = log.select("asn", measured_round_trip().alias("delay")).dropna()
    estimates = percentile_approx(
        "delay", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return measured.groupBy("asn").agg(
        count("*").alias("n_measured"),
        *(
            estimates[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(percentiles)
        ),
    )


def approx_round_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail round-trip times of each network in a single pass.

    A login that is far slower than usual for its network has probably been relayed.
    """
    return network_quantiles(read_log(spark, data_dir))


def publish_delay_percentiles(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of login-to-publish delay for accepted messages, by send date."""
    sent = accepted_messages(messages, ()).withColumn(
        "sent_date", date_of(col("sent_at"))
    )
    delay_ms = unix_millis("sent_at") - unix_millis("login_time")
    daily_stats = delay_percentiles(sent, ["sent_date"], when(delay_ms >= 0, delay_ms))
    return daily_stats.select(
        "sent_date",
        col("n_attempts").alias("n_messages"),
        (col("n_attempts") - col("n_measured")).alias("n_clock_errors"),
        *(name for name in daily_stats.columns if name.endswith("_ms")),
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily percentiles of the delay between a login and its delivery to the topic.

    This is a lower bound on the staleness of the keyed table and the live alerts. A message
    timestamped before its login counts as a clock error and is excluded from the percentiles.
    """
    return publish_delay_percentiles(read_messages(spark, data_dir))
