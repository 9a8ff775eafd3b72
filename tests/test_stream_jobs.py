"""Tests that streaming results do not depend on micro-batch boundaries, stops or restarts."""

import random
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gatehouse.models.takeover import stream_takeover_scoring
from gatehouse.schemas import LOG_RECORD_SCHEMA
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sources.tables import read_table
from gatehouse.sources.topics import FileTopic
from gatehouse.sql import load_statement
from gatehouse.streaming.accounts import (
    LatestLoginJob,
    SessionizationJob,
    StreakAlertJob,
)
from gatehouse.streaming.address_alerts import FailureAlertJob, ProbingAlertJob
from gatehouse.streaming.copies import DeduplicationJob
from gatehouse.streaming.counters import HeavyHitterAddressJob, HourlyCountJob
from gatehouse.streaming.drift import FeatureDriftJob
from gatehouse.streaming.enrichment import (
    ContextCheckJob,
    CategoryEncodingJob,
    category_index_stream,
)
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.made_up import (
    START_TIME,
    append_parquet_file,
    make_login,
    message,
    format_timestamp,
    write_tables,
)

STATEMENTS_BY_JOB = {
    DeduplicationJob: "stream_drop_resends",
    HourlyCountJob: "stream_hourly_counts",
    FailureAlertJob: "stream_address_failure_alerts",
    ProbingAlertJob: "stream_success_from_probing_address",
    SessionizationJob: "stream_user_sessions",
    StreakAlertJob: "stream_success_after_failures",
    LatestLoginJob: "stream_last_successful_login",
    ContextCheckJob: "stream_stored_context_check",
    CategoryEncodingJob: "category_index_stream",
    FeatureDriftJob: "stream_feature_drift",
}


def run_job_on_messages(job, base_dir, messages):
    topic = FileTopic(job.spark, append_parquet_file(base_dir / "topic", messages))
    return job.catch_up(topic.stream()).drop("partition_no")


def at(offset, minutes, **overrides):
    timestamp = format_timestamp(START_TIME + timedelta(minutes=minutes))
    return message(offset, make_login(login_timestamp=timestamp, **overrides))


@pytest.mark.parametrize(
    "job_class", [FailureAlertJob, ProbingAlertJob, StreakAlertJob]
)
def test_batch_replay_is_idempotent_after_writing_both_tables(
    spark, odd_dir, odd_tables, tmp_path, job_class
):
    class FailingJob(job_class):
        def finish(self, batch, label):
            super().finish(batch, label)
            raise InterruptedError("power cut")

    job_dir = str(tmp_path / "job")
    messages = odd_tables["login_messages"]
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job_on_messages(FailingJob(spark, job_dir), tmp_path, messages[:400])
    expected = run_sql(
        load_statement("gatehouse.streaming", STATEMENTS_BY_JOB[job_class]), odd_dir
    )
    assert_same_rows(
        rows_of(
            run_job_on_messages(job_class(spark, job_dir), tmp_path, messages[400:])
        ),
        expected,
    )


@pytest.mark.parametrize("job_class", [DeduplicationJob, StreakAlertJob])
def test_out_of_order_files_are_processed_in_bounded_batches(
    spark, odd_dir, odd_tables, tmp_path, job_class
):
    messages = odd_tables["login_messages"]
    for chunk in (messages[500:], messages[1:500:2], messages[:500:2]):
        topic = FileTopic(
            spark, append_parquet_file(tmp_path / "topic", chunk), files_per_batch=1
        )
    job = job_class(spark, str(tmp_path / "job"))
    actual_df = job.catch_up(
        topic.in_order() if job_class is StreakAlertJob else topic.stream()
    )
    expected = run_sql(
        load_statement("gatehouse.streaming", STATEMENTS_BY_JOB[job_class]), odd_dir
    )
    assert_same_rows(rows_of(actual_df.drop("partition_no")), expected)
    assert len(job.output.current()) == 3


def test_deduplicates_across_batches(spark, tmp_path):
    job = DeduplicationJob(spark, str(tmp_path / "job"))
    for offset in (1, 2):
        run_job_on_messages(job, tmp_path, [at(offset, 0)])
    assert job.output.read().count() == 1


@pytest.mark.parametrize("job_class", [ProbingAlertJob, StreakAlertJob])
def test_equal_offsets_in_two_partitions_raise_two_alerts(spark, tmp_path, job_class):
    user_ids = [1, 1, 1, 2, 1]
    messages = [
        at(
            offset,
            offset,
            user_id=user_id,
            ip_text=f"10.0.0.{partition}",
            login_successful=offset == 4,
        )
        | {"partition_no": partition}
        for partition in (0, 1)
        for offset, user_id in enumerate(user_ids)
    ]
    job = job_class(spark, str(tmp_path / "job"))
    run_job_on_messages(job, tmp_path, messages)
    assert sorted(job.read().select("partition_no", "msg_offset").collect()) == [
        (0, 4),
        (1, 4),
    ]


@pytest.mark.parametrize(
    "job_class", [SessionizationJob, FailureAlertJob, ProbingAlertJob]
)
def test_late_message_scans_only_its_own_date_partition(
    spark, tmp_path, monkeypatch, job_class
):
    def make_noon_failure(offset, day):
        return at(offset, day * 1440 + 720, login_successful=False)

    def spy_on_read(folder, paths=None, original_read=BatchFolder.read):
        scanned_dates.update(
            re.findall(
                r"day=([-\d]+)", " ".join(original_read(folder, paths).inputFiles())
            )
        )
        return original_read(folder, paths)

    job = job_class(spark, str(tmp_path / "job"))
    scanned_dates = set()
    run_job_on_messages(
        job, tmp_path, [make_noon_failure(day, day) for day in range(20)]
    )
    topic = FileTopic(
        spark,
        append_parquet_file(
            tmp_path / "topic", [make_noon_failure(20, 19), make_noon_failure(21, 1)]
        ),
    )
    monkeypatch.setattr(BatchFolder, "read", spy_on_read)
    job.start(topic.stream()).awaitTermination()
    assert scanned_dates == {"2025-03-04", "2025-03-22"}


@pytest.mark.parametrize("job", [category_index_stream, stream_takeover_scoring])
def test_restart_processes_only_new_messages_without_refitting(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, login_log=[make_login()], login_messages=[at(0, 0)]
    )
    [first_row] = job(spark, data_dir, str(tmp_path / "job")).collect()
    append_parquet_file(tmp_path / "login_messages.parquet", [at(1, 0)])
    takeover_login = make_login(1, user_agent_string="A", is_account_takeover=True)
    append_parquet_file(
        tmp_path / "login_log.parquet", [takeover_login] * 9, LOG_RECORD_SCHEMA
    )
    assert sorted(job(spark, data_dir, str(tmp_path / "job")).collect()) == [
        first_row,
        (1, *first_row[1:]),
    ]


def test_streak_alert_job_fails_on_out_of_order_batch(spark, tmp_path):
    job = StreakAlertJob(spark, str(tmp_path / "job"))
    run_job_on_messages(
        job, tmp_path, [at(offset, 0, login_successful=False) for offset in (1, 3, 4)]
    )
    with pytest.raises(StreamingQueryException, match="message 2 arrived after 4"):
        run_job_on_messages(job, tmp_path, [at(2, 0), at(5, 0)])
    assert job.read().isEmpty()


def test_duplicate_failures_do_not_grow_state_store(spark, tmp_path):
    duplicates = [at(offset, 0, login_successful=False) for offset in range(500)]
    job = FailureAlertJob(spark, str(tmp_path / "job"))
    query = job.start(
        FileTopic(spark, append_parquet_file(tmp_path / "topic", duplicates)).stream()
    )
    query.awaitTermination()
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 2
    assert job.read().select("n_failures", "n_users").collect() == [(500, 1)] * 2


def test_late_message_merges_two_sessions(spark, tmp_path):
    job = SessionizationJob(spark, str(tmp_path / "job"))

    def run_and_collect_sessions(*messages):
        rows = rows_of(
            run_job_on_messages(job, tmp_path, list(messages)).orderBy("session_start")
        )
        return [
            ((row["session_start"] - START_TIME).seconds // 60, row["n_attempts"])
            for row in rows
        ]

    assert run_and_collect_sessions(at(0, 40), at(1, 100), at(2, 130.001)) == [
        (40, 1),
        (100, 1),
        (130, 1),
    ]
    assert run_and_collect_sessions(at(3, 70)) == [(40, 3), (130, 1)]
    assert run_and_collect_sessions(at(4, 10), at(5, 100)) == [(10, 5), (130, 1)]


def test_late_failure_raises_alert_on_already_processed_message(spark, tmp_path):
    job = ProbingAlertJob(spark, str(tmp_path / "job"))

    def run_and_collect_alerts(*messages):
        alerts_df = run_job_on_messages(job, tmp_path, list(messages))
        return alerts_df.select("msg_offset", "n_failures", "n_other_users").collect()

    assert (
        run_and_collect_alerts(
            at(0, 65, user_id=1), at(1, 64, user_id=1, login_successful=False)
        )
        == []
    )
    assert run_and_collect_alerts(at(2, 35, user_id=2, login_successful=False)) == [
        (0, 1, 1)
    ]
    assert run_and_collect_alerts(message(3, None)) == [(0, 1, 1)]
    assert run_and_collect_alerts(at(4, 61, user_id=2, login_successful=False)) == [
        (0, 2, 1)
    ]
    assert run_and_collect_alerts(at(5, 95, user_id=3, login_successful=False)) == [
        (0, 2, 1)
    ]


def test_watermark_closes_expired_windows(spark, tmp_path):
    job = FailureAlertJob(
        spark, str(tmp_path / "job"), min_failures=1, max_lateness="1 hour"
    )
    run_job_on_messages(
        job,
        tmp_path,
        [at(0, 0, login_successful=False), at(1, 600, login_successful=False)],
    )
    late_messages = [
        at(2, 0, login_successful=False),
        at(3, 600, login_successful=False),
    ]
    alerts = rows_of(
        run_job_on_messages(job, tmp_path, late_messages).orderBy("window_start")
    )
    assert [row["n_failures"] for row in alerts] == [1, 1, 2, 2]


def test_heavy_hitters_are_detected_with_bounded_error_and_state(spark, tmp_path):
    rng, threshold_denominator = random.Random(2), 10
    addresses = ["192.0.2.1"] * 90 + ["192.0.2.2"] * 44 + ["::1"] * 200
    addresses += [f"10.0.{i % 3}.{i % 200}" for i in range(566)]
    rng.shuffle(addresses)
    messages = [
        message(offset, make_login(ip_text=address))
        for offset, address in enumerate(addresses)
    ]
    job = HeavyHitterAddressJob(spark, str(tmp_path / "job"), threshold_denominator)
    for batch in (
        messages[:300],
        [message(-1, None)],
        messages[300:700],
        messages[700:],
    ):
        heavy_hitters = rows_of(run_job_on_messages(job, tmp_path, batch))
        assert job.output.read().count() <= job.n_counters

    exact_counts = Counter(addresses)
    assert {row["ip_text"] for row in heavy_hitters} == {"192.0.2.1", "::1"}
    for row in heavy_hitters:
        assert row["n_total"] == 900
        assert (
            0
            <= row["approx_messages"] - exact_counts[row["ip_text"]]
            <= 900 / job.n_counters
        )
