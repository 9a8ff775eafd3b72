"""Streaming jobs that track each account's sessions, failure streaks and latest login."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    assert_true,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gatehouse.functions.fields import failed, is_from_attack_ip, is_successful_login
from gatehouse.functions.times import date_of
from gatehouse.operators.cleaning import accepted_messages, clean_records
from gatehouse.operators.ordered import min_after, with_running
from gatehouse.operators.spans import merge_spans, aggregate_spans_by_slot
from gatehouse.schemas import (
    CLEAN_LOGIN_SCHEMA,
    DATE,
    BOOLEAN,
    LONG,
    MESSAGE_ID_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from gatehouse.scratch import cached, materialize, create_scratch_folder
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sinks.keyed_table import KeyedTable
from gatehouse.sources.file_streams import OrderedFiles
from gatehouse.sources.tables import ordered_table
from gatehouse.streaming.job import KeyedStreamJob, StreamJob
from gatehouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    start_ordered_foreach_batch,
)

_STREAK_KEY = ("user_id", "partition_no")


class SessionizationJob(KeyedStreamJob):
    """Maintains a table of sessions per account. Late messages may extend or merge sessions.

    Spark's ``session_window`` does not support update mode and sends all of an account's messages
    to one task. This job instead pre-aggregates each batch by time bucket and merges it with the
    stored sessions. Sessions are stored as one segment per date, so a batch reads only its dates.
    """

    schema = build_schema(
        user_id=LONG,
        login_date=DATE,
        span_start=TIMESTAMP,
        span_end=TIMESTAMP,
        n_attempts=LONG,
        n_failed=LONG,
        n_attack=LONG,
        is_absorbed=BOOLEAN,
    )
    keys = ("user_id", "span_start")
    by_day = "login_date"
    # A session only grows until it is merged into an earlier one and permanently tombstoned.
    order = ("is_absorbed", "n_attempts")

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self.gap = gap

    def transform(self, messages: DataFrame) -> DataFrame:
        flag_columns = ["login_successful", "is_attack_ip"]
        login_date = date_of(col("login_time")).alias("login_date")
        return accepted_messages(messages, flag_columns).select(
            "user_id", "login_time", login_date, *flag_columns
        )

    def finish(self, batch_df: DataFrame, label: str) -> None:
        count_conditions = {
            "n_attempts": lit(True),
            "n_failed": failed(),
            "n_attack": is_from_attack_ip(),
        }
        new_spans_df = materialize(
            aggregate_spans_by_slot(batch_df, self.gap, **count_conditions)
        )
        merge_keys = ["user_id", "login_date"]
        stored_df = self.table.read_matching(new_spans_df.select(merge_keys))
        changed_df = merge_spans(
            new_spans_df.unionByName(
                stored_df.where("NOT is_absorbed"), allowMissingColumns=True
            ),
            self.gap,
            *(F.sum(name).alias(name) for name in count_conditions),
            bool_or(isnull("is_absorbed")).alias("has_arrivals"),
            collect_list(when(isnotnull("is_absorbed"), col("span_start"))).alias(
                "starts"
            ),
            keys=merge_keys,
        ).where("has_arrivals")
        # Upsert each changed session, plus a tombstone for each start time it supersedes.
        start_times = explode(array_union(array("span_start"), "starts"))
        updates_df = changed_df.withColumn("start", start_times).withColumns(
            {
                "is_absorbed": col("start") != col("span_start"),
                "span_start": col("start"),
            }
        )
        self.table.upsert_unique(updates_df, label)

    def read(self) -> DataFrame:
        totals = (
            F.sum(name).alias(name) for name in ("n_attempts", "n_failed", "n_attack")
        )
        sessions_df = merge_spans(
            self.table.read().where("NOT is_absorbed"), self.gap, *totals
        )
        return sessions_df.select(
            "user_id",
            col("span_start").alias("session_start"),
            col("span_end").alias("session_end"),
            "n_attempts",
            "n_failed",
            (col("n_attack") > 0).alias("any_attack"),
        )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each account's attempts, splitting on more than 30 minutes of inactivity.

    Open sessions are included, and late messages can update a session at any time.
    """
    return SessionizationJob.over_table(spark, data_dir, output_dir)


class StreakAlertJob(StreamJob):
    """Appends an alert when a successful login ends a failure streak, based on arrival order.

    Each account's open streak is stored in a state table and carried into the next batch as one
    row holding its failure count, so batches must arrive in offset order. The job fails if a batch
    has an offset at or before the end of an open streak. Offsets are only ordered within a
    partition, so streaks are tracked per partition.
    """

    schema = build_schema(
        MESSAGE_ID_SCHEMA,
        user_id=LONG,
        n_failures=LONG,
        first_failure_offset=LONG,
        same_address=BOOLEAN,
    )
    _STREAK = build_schema(
        MESSAGE_ID_SCHEMA,
        user_id=LONG,
        ip_text=STRING,
        n_failures=LONG,
        first_failure_offset=LONG,
    )

    def __init__(self, spark: SparkSession, folder: str, min_failures: int = 3):
        super().__init__(spark, folder)
        self.min_failures = min_failures
        streaks_folder = BatchFolder(spark, f"{folder}/open_streaks", self._STREAK)
        self._open_streaks = KeyedTable(
            streaks_folder, _STREAK_KEY, order=("msg_offset",)
        )

    def start(
        self, messages: DataFrame | OrderedFiles, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, label: str) -> None:
            self._handle(self.transform(batch_df), label)

        self.output.create()
        get_committed_labels = self._open_streaks.folder.labels
        return start_ordered_foreach_batch(
            messages,
            process_batch,
            get_committed_labels,
            f"{self.folder}/progress",
            trigger,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        attempts_df = accepted_messages(messages, ["login_successful"]).withColumns(
            {
                "n_failures": failed().cast("long"),
                "first_failure_offset": when(failed(), col("msg_offset")),
            }
        )
        return attempts_df.select(*self._STREAK.names)

    def finish(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            state_df = self._carried_into(batch_df)
            streaks_df = materialize(
                _failure_streaks(batch_df.unionByName(state_df.where("n_failures > 0")))
            )
        alerts_df = streaks_df.where(
            col("is_ended") & (col("n_failures") >= self.min_failures)
        )
        self.output.append(alerts_df, label)
        open_streak_length = when(col("is_ended"), 0).otherwise(col("n_failures"))
        self._open_streaks.upsert(
            streaks_df.withColumn("n_failures", open_streak_length), label
        )

    def _carried_into(self, batch_df: DataFrame) -> DataFrame:
        min_offsets_df = batch_df.groupBy(*_STREAK_KEY).agg(
            F.min("msg_offset").alias("next_offset")
        )
        state_df = self._open_streaks.read_matching(batch_df.select(*_STREAK_KEY))
        state_df = state_df.join(min_offsets_df, list(_STREAK_KEY))
        error_message = format_string(
            "message %d arrived after %d", "next_offset", "msg_offset"
        )
        in_order = assert_true(
            col("msg_offset") < col("next_offset"), error_message
        ).isNull()
        return state_df.where(in_order).drop("next_offset")

    def is_done(self, label: str) -> bool:
        # Streak state is committed last, so a retried batch sees the same state as its first run.
        return self._open_streaks.folder.holds(label)


def _failure_streaks(attempts_df: DataFrame) -> DataFrame:
    """Return one row per success with its preceding failures, plus one per open streak."""
    is_success = col("n_failures") == 0
    offset = col("msg_offset")
    success_offset = when(is_success, offset)
    annotated_df = with_running(
        attempts_df, _STREAK_KEY, ["msg_offset"], next_success=min_after(success_offset)
    )
    last_ip = max_by("ip_text", offset)
    return annotated_df.groupBy(
        *_STREAK_KEY, coalesce(success_offset, "next_success").alias("ended_by")
    ).agg(
        bool_or(is_success).alias("is_ended"),
        F.max(offset).alias("msg_offset"),
        last_ip.alias("ip_text"),
        F.sum("n_failures").alias("n_failures"),
        F.min("first_failure_offset").alias("first_failure_offset"),
        (last_ip == max_by("ip_text", when(~is_success, offset))).alias("same_address"),
    )


def stream_success_after_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return successful logins that follow three or more consecutive failures on the account.

    These may indicate a guessed password. ``same_address`` is true if the success came from the
    same IP address as the last failure. Streaks never expire and end only on a successful login.
    """
    job = StreakAlertJob(spark, output_dir or create_scratch_folder(spark))
    return job.catch_up(ordered_table(spark, data_dir, "login_messages")).drop(
        "partition_no"
    )


class LatestLoginJob(KeyedStreamJob):
    """Maintains each account's latest successful login by event time rather than arrival order."""

    schema = build_schema(CLEAN_LOGIN_SCHEMA, login_time=TIMESTAMP, msg_offset=LONG)
    keys = ("user_id",)
    # Break ties by lowest offset, so a resent duplicate is a no-op. Bitwise NOT reverses the
    # offset order like negation, but cannot overflow.
    order = ("login_time", "~msg_offset")

    def transform(self, messages: DataFrame) -> DataFrame:
        logins_df = accepted_messages(messages).where(is_successful_login())
        return clean_records(logins_df, keep=["login_time", "msg_offset"])

    def finish(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)


def stream_last_successful_login(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's latest successful login. Late data never overwrites a newer login.

    The keyed login table cannot provide this, because it is last-write-wins by arrival order.
    """
    return LatestLoginJob.over_table(spark, data_dir, output_dir)
