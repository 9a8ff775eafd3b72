"""Streaming alerts for IP addresses that fail often or succeed after failing on other accounts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, unix_millis, when

from gatehouse.functions.fields import failed, is_successful_login
from gatehouse.functions.times import date_of, to_millis, time_bucket, time_bucket_start
from gatehouse.operators.cleaning import accepted_messages
from gatehouse.operators.ordered import sum_before, with_running
from gatehouse.operators.skew import salted_join
from gatehouse.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    MESSAGE_ID_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from gatehouse.scratch import materialize
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sinks.keyed_table import KeyedTable
from gatehouse.streaming.job import KeyedStreamJob


class FailureAlertJob(KeyedStreamJob):
    """Alerts on each sliding window in which an IP address has at least ``min_failures`` failures.

    Streaming aggregations do not support distinct counts, and a high-volume address's account set
    would not fit in one state row, so the state has one row per address, window and account. These
    rows are also stored in a date-partitioned table, from which each batch re-aggregates the
    windows it affects.

    There is no watermark by default. Set ``max_lateness`` to evict older windows from the state.
    """

    schema = build_schema(
        ip_text=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        n_failures=LONG,
        n_users=LONG,
    )
    keys = ("ip_text", "window_start")
    order = ("n_failures",)
    output_mode = "update"
    _WINDOW = build_schema(
        ip_text=STRING, window_date=DATE, window_start=TIMESTAMP, window_end=TIMESTAMP
    )
    _COUNT = build_schema(_WINDOW, user_id=LONG, n_failures=LONG)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_failures: int = 5,
        length: str = "10 minutes",
        slide: str = "5 minutes",
        max_lateness: str | None = None,
    ):
        super().__init__(spark, folder)
        self.min_failures = min_failures
        self.length = length
        self.slide = slide
        self.max_lateness = max_lateness
        counts_folder = BatchFolder(
            spark, f"{folder}/counts", self._COUNT, by_day="window_date"
        )
        self._counts = KeyedTable(counts_folder, (*self.keys, "user_id"), self.order)

    def transform(self, messages: DataFrame) -> DataFrame:
        failures_df = accepted_messages(messages, ["login_successful"]).where(failed())
        if self.max_lateness is not None:
            failures_df = failures_df.withWatermark("login_time", self.max_lateness)
        window = F.window("login_time", self.length, self.slide)
        return failures_df.groupBy("ip_text", window, "user_id").agg(
            count("*").alias("n_failures")
        )

    def finish(self, batch_df: DataFrame, label: str) -> None:
        start = col("window.start")
        end = col("window.end")
        window_columns = {
            "window_date": date_of(start),
            "window_start": start,
            "window_end": end,
        }
        updates_df = materialize(batch_df.withColumns(window_columns).drop("window"))
        self._counts.upsert_unique(updates_df, label)
        windows_df = (
            self._counts.read_matching(updates_df.select(*self._WINDOW.names))
            .groupBy(*self._WINDOW.names)
            .agg(F.sum("n_failures").alias("n_failures"), count("*").alias("n_users"))
        )
        self.table.upsert_unique(
            windows_df.where(col("n_failures") >= self.min_failures), label
        )


def stream_address_failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return 10-minute windows (5-minute slide) in which an IP address failed at least five times.

    An alert is emitted on the fifth failure, without waiting for the window to close, and is
    updated as more failures arrive.
    """
    return FailureAlertJob.over_table(spark, data_dir, output_dir)


def count_probes(attempts_df: DataFrame, look_back: timedelta) -> DataFrame:
    """For each success, count its IP address's failures on other accounts within ``look_back``.

    Joining successes to failures would produce too many pairs for a high-volume address, so this
    uses a sweep line: each failure emits +1 just after its timestamp and -1 when it expires. One
    pass computes running sums per address and account, and a second computes them per address.
    """
    delta = col("step")
    user_failures = col("own_failures")
    deltas = when(col("is_success"), lit([0])).otherwise(lit([1, -1]))
    delay_ms = (
        when(delta == 1, 1).when(delta == -1, to_millis(look_back) + 1).otherwise(0)
    )
    events_df = attempts_df.withColumn("step", explode(deltas))
    events_df = events_df.withColumn("instant", unix_millis("login_time") + delay_ms)
    sort_keys = ["instant", "is_success", "msg_offset"]
    user_counts_df = with_running(
        events_df, ["ip_text", "user_id"], sort_keys, own_failures=sum_before(delta)
    )

    def has_failures(n_failures: Column) -> Column:
        return (n_failures > 0).cast("int")

    ip_counts_df = with_running(
        materialize(user_counts_df),
        ["ip_text"],
        sort_keys,
        failures=sum_before(delta),
        failing_users=sum_before(
            has_failures(user_failures + delta) - has_failures(user_failures)
        ),
    )
    return ip_counts_df.where("is_success AND failures > own_failures").select(
        *attempts_df.columns,
        (col("failures") - user_failures).alias("n_failures"),
        (col("failing_users") - has_failures(user_failures)).alias("n_other_users"),
    )


class ProbingAlertJob(KeyedStreamJob):
    """Alerts on successful logins from an IP address that recently failed on other accounts.

    Attempts are stored in time buckets the size of the lookback window. A new attempt can only
    affect its address's alerts in the same bucket and the next, so each batch recomputes only
    the neighboring buckets and reads only their date partitions.
    """

    schema = build_schema(
        MESSAGE_ID_SCHEMA,
        user_id=LONG,
        ip_text=STRING,
        login_time=TIMESTAMP,
        n_failures=LONG,
        n_other_users=LONG,
    )
    keys = tuple(MESSAGE_ID_SCHEMA.names)
    order = ("n_failures",)
    _ATTEMPT = build_schema(
        MESSAGE_ID_SCHEMA,
        user_id=LONG,
        ip_text=STRING,
        login_time=TIMESTAMP,
        is_success=BOOLEAN,
        slot_date=DATE,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        look_back: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self.look_back = look_back
        attempts_folder = BatchFolder(
            spark, f"{folder}/attempts", self._ATTEMPT, by_day="slot_date"
        )
        self._attempts = KeyedTable(attempts_folder, self.keys, order=("login_time",))
        self._slot = time_bucket(col("login_time"), look_back)

    def transform(self, messages: DataFrame) -> DataFrame:
        attempts_df = accepted_messages(messages, ["login_successful"]).withColumns(
            {
                "is_success": is_successful_login(),
                "slot_date": self._date_of(self._slot),
            }
        )
        return attempts_df.select(*self._ATTEMPT.names)

    def finish(self, batch_df: DataFrame, label: str) -> None:
        new_attempts_df = materialize(batch_df)
        self._attempts.upsert_unique(new_attempts_df, label)
        # Failures may be undercounted for a success at the edge of the range read. The upsert
        # then keeps the stored alert, which this batch cannot have affected.
        self.table.upsert_unique(
            count_probes(materialize(self._near(new_attempts_df)), self.look_back),
            label,
        )

    def _date_of(self, bucket: Column) -> Column:
        return date_of(time_bucket_start(bucket, self.look_back))

    def _near(self, new_attempts_df: DataFrame) -> DataFrame:
        """Return stored attempts within one bucket of a new attempt from the same IP address."""
        neighbor_buckets = explode(sequence(self._slot - 1, self._slot + 1)).alias(
            "slot"
        )
        buckets_df = new_attempts_df.select("ip_text", neighbor_buckets)
        days = [
            day
            for (day,) in buckets_df.select(self._date_of(col("slot")))
            .distinct()
            .collect()
        ]
        stored_df = self._attempts.folder.read_days(days).withColumn("slot", self._slot)
        return salted_join(
            stored_df,
            buckets_df.distinct(),
            buckets_df.columns,
            ["msg_offset"],
            "left_semi",
        )


def stream_success_from_probing_address(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return successful logins whose IP address failed on other accounts in the prior 30 minutes.

    This pattern suggests successful credential stuffing. Matching uses event time, regardless
    of the order in which messages arrive.
    """
    return ProbingAlertJob.over_table(spark, data_dir, output_dir).drop("partition_no")
