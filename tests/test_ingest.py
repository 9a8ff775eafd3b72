"""Tests for the ingest job across failures and restarts. All malformed messages are synthetic."""

import shutil
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gatehouse.operators.cleaning import validate_messages, clean_records
from gatehouse.schemas import ERASURE_REQUEST_SCHEMA, MESSAGE_SCHEMA
from gatehouse.sinks.login_targets import (
    LoginTargets,
    PartitionedLoginTable,
    login_table,
)
from gatehouse.sources.topics import FileTopic
from gatehouse.streaming import ingest
from gatehouse.streaming.catch_up import IncrementalLoader
from gatehouse.streaming.erasure import AccountStores, IncompleteErasureError
from gatehouse.streaming.outcomes import OutcomeReports
from gatehouse.streaming.repair import repair_quarantine
from gatehouse.streaming.runner import AVAILABLE_NOW, every
from tests.comparing import collect_column
from tests.made_up import START_TIME, append_parquet_file, frame, make_login, message


class Deployment:
    """A source topic, login table, quarantine and checkpoints under one directory."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir
        self.topic = FileTopic(spark, str(base_dir / "topic"), files_per_batch=1)
        self.targets = LoginTargets.under(spark, str(base_dir))

    def send(self, *messages):
        append_parquet_file(self.folder / "topic", list(messages))

    def start(self, progress="progress", **options):
        progress = str(self.folder / progress)
        return ingest.start_ingest(
            self.topic.stream(), self.targets, progress, **options
        )

    def run(self, **options):
        self.start(**options).awaitTermination()

    def offsets(self):
        targets = (self.targets.table, self.targets.quarantine)
        return tuple(
            sorted(collect_column(target.read(), "msg_offset")) for target in targets
        )

    def batches(self):
        return (
            self.targets.table.folder.current()
            + self.targets.quarantine.folder.current()
        )


@pytest.fixture
def site(spark, tmp_path):
    return Deployment(spark, tmp_path)


def test_mid_batch_failure_does_not_lose_or_duplicate_rows(spark, site, tmp_path):
    reports = OutcomeReports(spark, str(tmp_path / "reports"))
    batch_offsets = []

    def fail_on_second_batch(routed_df, label):
        reports.record(routed_df, label)
        batch_offsets.append(sorted(collect_column(routed_df, "msg_offset")))
        if len(batch_offsets) == 2:
            raise InterruptedError("power cut")

    site.send(message(0, make_login(user_id=1)), message(1, make_login(user_id=2)))
    site.run(after_batch=fail_on_second_batch)
    site.send(message(2, make_login(user_id=1)), message(3, b"{"))
    with pytest.raises(StreamingQueryException, match="power cut"):
        site.run(after_batch=fail_on_second_batch)
    site.send(message(4, b"{"))
    site.run(after_batch=fail_on_second_batch)
    written_batches = site.batches()
    site.run(after_batch=fail_on_second_batch)

    assert batch_offsets == [[0, 1], [2, 3], [2, 3], [4]]
    assert site.offsets() == ([1, 2], [3, 4])
    assert site.batches() == written_batches
    assert sorted(reports.totals().collect()) == [
        ("accepted", 3, 0, 2),
        ("bad_ip", 0, None, None),
        ("bad_timestamp", 0, None, None),
        ("bad_user_id", 2, 3, 4),
        ("seen", 5, 0, 4),
    ]


def test_new_checkpoint_does_not_lose_or_duplicate_rows(spark, site, tmp_path):
    site.send(message(0, b"first topic"), message(1, make_login(user_id=1)))
    site.run()
    site.run(progress="fresh")
    assert site.offsets() == ([1], [0])

    other_messages = [message(0, b"second topic"), message(2, make_login(user_id=2))]
    site.topic = FileTopic(
        spark, append_parquet_file(tmp_path / "other", other_messages)
    )
    site.run(progress="other progress")
    assert site.offsets() == ([1, 2], [0, 0])


def test_running_query_processes_new_messages(site):
    site.send(message(0, make_login()))
    query = site.start(trigger=every("100 milliseconds"))
    try:
        query.processAllAvailable()
        site.send(
            message(
                1, make_login(login_timestamp="2020-01-01 09:00:00.0", device_type=None)
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert site.targets.table.read().select("msg_offset", "device_type").collect() == [
        (1, None)
    ]


def test_invalid_target_raises_before_stream_starts(spark, site, tmp_path):
    site.send(message(0, make_login()))
    (tmp_path / "logins").write_text("not a folder")
    with pytest.raises(NotADirectoryError):
        site.start()
    assert not spark.streams.active


def test_changes_to_an_adopted_table_are_classified(spark, site):
    initial_df = frame(
        spark,
        [message(0, make_login(user_id=user, asn=None)) for user in (1, 2, 3)],
        MESSAGE_SCHEMA,
    )
    baseline_df = clean_records(validate_messages(initial_df))
    site.targets.adopt(baseline_df)
    changes = {2: {"asn": None}, 3: {}, 4: {}}
    site.send(
        *(message(-user, make_login(user_id=user, **changes[user])) for user in changes)
    )
    site.run()
    classified_df = ingest.with_change_type(
        baseline_df, site.targets.table.read()
    ).orderBy("user_id")
    assert collect_column(classified_df, "change_type") == [
        "kept",
        "rewritten",
        "updated",
        "inserted",
    ]


def test_repaired_records_leave_quarantine_without_overwriting_newer_rows(site):
    site.send(
        message(0, make_login(user_id=1, ip_text="192.0.2.1:443")),
        message(1, make_login(user_id=1)),
        message(
            2,
            make_login(
                user_id=2, login_timestamp="\t2025-03-03T09:00:00 ", ip_text=" [::1]"
            ),
        ),
        message(
            3,
            make_login(
                user_id=3, login_timestamp="2025-03-03 09:00:00", ip_text="[::1]:80"
            ),
        ),
    )
    site.run()
    for _ in range(2):
        repair_quarantine(site.targets)
        assert site.offsets() == ([1, 2], [3])
    assert collect_column(site.targets.quarantine.read(), "reject_reason") == ["bad_ip"]


def test_json_archive_writes_each_message_exactly_once(spark, site, tmp_path):
    archive_path = str(tmp_path / "archive")

    def run_archive(progress="progress"):
        messages_df = site.topic.stream()
        progress = str(tmp_path / progress)
        ingest.start_json_archive(
            messages_df, archive_path, progress, AVAILABLE_NOW
        ).awaitTermination()
        return ingest.read_json_archive(spark, archive_path).count()

    site.send(message(0, make_login()), message(1, make_login()))
    assert [run_archive(), run_archive()] == [2, 2]
    site.send(message(2, None))
    (tmp_path / "empty").mkdir()
    site.run(progress="foreign")
    for progress in ("fresh", "empty", "foreign"):
        with pytest.raises(ValueError, match="other progress"):
            run_archive(progress)
    assert run_archive() == 3


def test_incremental_loads_maintain_daily_ledger(spark, site, tmp_path):
    def run_load():
        return IncrementalLoader(spark, str(tmp_path)).run(site.topic.stream())

    days = [
        START_TIME + timedelta(days=day_offset, minutes=1) for day_offset in range(3)
    ]
    site.send(message(5, make_login(user_id=1), days[0]), message(1, None, days[0]))
    run_load()
    run_load()
    site.send(
        message(2, make_login(user_id=1), days[1]),
        message(3, make_login(user_id=2), days[1]),
    )
    site.send(message(4, b"{", days[2]))
    assert sorted(run_load().collect()) == [
        (date(2025, 3, 3), 2, 1, 1, 5, 1, 1, 1),
        (date(2025, 3, 4), 2, 2, 0, 3, 1, 2, 2),
        (date(2025, 3, 5), 1, 0, 1, 4, 0, 2, 2),
    ]
    assert site.offsets() == ([3, 5], [1, 4])


def test_latest_record_can_revert_to_another_partition_after_compaction(
    spark, site, tmp_path
):
    table = PartitionedLoginTable.at(spark, str(tmp_path / "logins"))
    site.targets = LoginTargets.under(spark, str(tmp_path), table)

    def ingest_and_get_latest(partition, offset, seconds):
        messages = [
            message(offset, make_login(), START_TIME + timedelta(seconds=seconds)),
            message(0, b"{"),
        ]
        site.send(*(row | {"partition_no": partition} for row in messages))
        site.run()
        table.compact()
        return tuple(table.read().select("partition_no", "msg_offset").first())

    assert ingest_and_get_latest(1, 5, 10) == ingest_and_get_latest(0, 9, 10) == (1, 5)
    assert ingest_and_get_latest(1, 6, 9) == (0, 9)
    assert sorted(collect_column(site.targets.quarantine.read(), "partition_no")) == [
        0,
        1,
    ]


def test_repair_requires_original_target_table(spark, site, tmp_path):
    default_targets = site.targets
    site.targets = LoginTargets.under(
        spark, str(tmp_path), login_table(spark, f"{tmp_path}/other")
    )
    site.send(message(0, make_login(ip_text="192.0.2.1:443")))
    site.run()
    with pytest.raises(ValueError, match="another table"):
        repair_quarantine(default_targets)
    repair_quarantine(site.targets)
    assert site.offsets() == ([0], [])
    assert collect_column(site.targets.origins(), "origin") == ["repair"]


def test_erasure_is_incomplete_while_files_from_previous_application_remain(
    spark, site, tmp_path
):
    site.send(message(0, make_login(user_id=1)), message(1, make_login(user_id=2)))
    site.run()
    # Copy the table to simulate stores written by another application.
    shutil.copytree(tmp_path / "logins", tmp_path / "earlier" / "logins")
    requests_df = frame(
        spark, [{"request_id": 0, "user_id": 1}], ERASURE_REQUEST_SCHEMA
    )
    current_stores, previous_stores = (
        AccountStores(spark, LoginTargets.under(spark, base_dir), f"{base_dir}/archive")
        for base_dir in (str(tmp_path), f"{tmp_path}/earlier")
    )
    for stores in (current_stores, previous_stores):
        stores.erase(requests_df)
        assert collect_column(stores.targets.table.read(), "user_id") == [2]
    current_stores.verify()
    assert collect_column(spark.read.parquet(f"{tmp_path}/logins/*"), "user_id") == [2]
    with pytest.raises(IncompleteErasureError, match="earlier/logins/0000000000_add"):
        previous_stores.verify()
