"""Streaming traffic counts by hour and by IP address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from gatehouse.functions.fields import failed, flag_or_default, is_from_attack_ip
from gatehouse.functions.times import HOUR, time_bucket, time_bucket_start
from gatehouse.operators.cleaning import accepted_messages
from gatehouse.schemas import LONG, STRING, TIMESTAMP, build_schema
from gatehouse.scratch import cached
from gatehouse.streaming.job import KeyedStreamJob, StreamJob


class HourlyCountJob(KeyedStreamJob):
    """Maintains counts per clock hour and country, updating them as late messages arrive.

    No watermark is needed, because the state holds only one row per hour and country.
    """

    schema = build_schema(
        hour_start=TIMESTAMP,
        country=STRING,
        n_attempts=LONG,
        n_failed=LONG,
        n_attack=LONG,
        n_takeovers=LONG,
    )
    keys = ("hour_start", "country")
    order = ("n_attempts",)
    output_mode = "update"

    def transform(self, messages: DataFrame) -> DataFrame:
        fields = ["country", "login_successful", "is_attack_ip", "is_account_takeover"]
        hour_start = time_bucket_start(
            time_bucket(col("login_time"), HOUR), HOUR
        ).alias("hour_start")
        hourly_groups = accepted_messages(messages, fields).groupBy(
            hour_start, "country"
        )
        return hourly_groups.agg(
            count("*").alias("n_attempts"),
            count_if(failed()).alias("n_failed"),
            count_if(is_from_attack_ip()).alias("n_attack"),
            count_if(flag_or_default("is_account_takeover")).alias("n_takeovers"),
        )


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count attempts, failures, attacks and takeovers per hour and country, applying flag defaults.

    This feeds a live dashboard: the current hour is included, and late data updates past hours.
    """
    return HourlyCountJob.over_table(spark, data_dir, output_dir)


class HeavyHitterAddressJob(StreamJob):
    """Tracks IP addresses that send at least ``1 / one_in`` of all messages, in bounded space.

    The state is a mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", PODS
    2012) with ``4 * one_in`` counters. Each counter underestimates by at most ``undercount``,
    which never exceeds ``n_total / n_counters``, regardless of batch boundaries.
    """

    schema = build_schema(ip_text=STRING, counter=LONG, undercount=LONG, n_total=LONG)

    def __init__(self, spark: SparkSession, folder: str, one_in: int = 500):
        super().__init__(spark, folder)
        self.one_in = one_in
        self.n_counters = 4 * one_in

    def transform(self, messages: DataFrame) -> DataFrame:
        return accepted_messages(messages, ()).select("ip_text")

    def finish(self, batch_df: DataFrame, label: str) -> None:
        summary_df = self.output.read()
        undercount, n_total = summary_df.select("undercount", "n_total").first() or (
            0,
            0,
        )
        merged_df = (
            batch_df.select(
                "ip_text", lit(1).alias("counter"), lit(True).alias("is_new")
            )
            .unionByName(
                summary_df.select("ip_text", "counter"), allowMissingColumns=True
            )
            .groupBy("ip_text")
            .agg(F.sum("counter").alias("counter"), count("is_new").alias("n_new"))
        )
        with cached(merged_df):
            n_total += merged_df.agg(F.sum("n_new")).first()[0] or 0
            top_k_df = merged_df.orderBy(desc("counter"), "ip_text").limit(
                self.n_counters
            )
            n_tracked, min_count = top_k_df.agg(count("*"), F.min("counter")).first()
            decrement = min_count if n_tracked == self.n_counters else 0
            state_columns = {
                "counter": col("counter") - decrement,
                "undercount": lit(undercount + decrement),
                "n_total": lit(n_total),
            }
            self.output.replace(top_k_df.withColumns(state_columns), label)

    def read(self) -> DataFrame:
        """Return each IP address that may meet the threshold, with an upper bound on its count."""
        upper_bound = col("counter") + col("undercount")
        candidates_df = self.output.read().where(
            upper_bound * self.one_in >= col("n_total")
        )
        return candidates_df.select(
            "ip_text", upper_bound.alias("approx_messages"), "n_total"
        )


def stream_heavy_hitter_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return IP addresses that sent at least 1/500 of accepted messages, as rate limit candidates.

    There are no false negatives, and counts are overestimated by at most 1/2000 of the total.
    """
    return HeavyHitterAddressJob.over_table(spark, data_dir, output_dir)
