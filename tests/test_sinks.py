"""Tests for idempotent sinks and scratch storage."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from gatehouse import scratch
from gatehouse.files import ScratchFolder
from gatehouse.operators.cleaning import accepted_messages, clean_records
from gatehouse.schemas import (
    CLEAN_COLUMNS,
    DATE,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    build_schema,
)
from gatehouse.sinks.batch_folder import BatchFolder, DailyTable
from gatehouse.sinks.cassandra import LOG_SPAN, CassandraLoginTable
from gatehouse.sinks.keyed_table import KeyedTable
from gatehouse.sinks.login_targets import LoginTargets
from tests.comparing import collect_column
from tests.made_up import frame, make_login, message

ENTRY_SCHEMA = build_schema(key=LONG, version=LONG, text=STRING)


@pytest.fixture
def folder(spark, tmp_path):
    return BatchFolder(spark, str(tmp_path / "out"), build_schema(id=LONG))


def make_entries_df(spark, *rows):
    return frame(
        spark, [dict(zip(ENTRY_SCHEMA.names, row)) for row in rows], ENTRY_SCHEMA
    )


def test_append_is_idempotent_per_label(spark, folder):
    for label in ("run-1", "run-1", "run-11"):
        folder.append(spark.range(2), label)
    assert sorted(collect_column(folder.read())) == [0, 0, 1, 1]


def test_failed_write_commits_nothing_and_can_be_retried(spark, folder):
    failing_df = spark.range(8).where(assert_true(col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        folder.append(failing_df, "batch")
    assert folder.read().isEmpty()
    folder.append(spark.range(8), "batch")
    assert folder.read().count() == 8


def test_replace_preserves_existing_snapshots_and_labels(spark, folder):
    folder.append(spark.range(3), "first")
    snapshot_df = folder.read()
    folder.replace(snapshot_df.where("id > 1"))
    folder.append(spark.range(3), "first")
    assert (snapshot_df.count(), collect_column(folder.read())) == (3, [2])
    assert [Path(path).name for path in folder.superseded()] == ["0000000000_add_first"]


def test_create_rejects_schema_mismatch_and_non_batch_content(spark, folder, tmp_path):
    folder.append(spark.range(1))
    with pytest.raises(ValueError, match="other columns"):
        replace(folder, schema=ENTRY_SCHEMA).create()
    with pytest.raises(ValueError, match="not a batch"):
        replace(folder, path=str(tmp_path)).create()


def test_upserts_keep_highest_version_across_compaction(spark, tmp_path):
    table = KeyedTable(
        BatchFolder(spark, str(tmp_path), ENTRY_SCHEMA), ("key",), ("version",), 2
    )
    table.upsert(
        make_entries_df(spark, (1, 5, "old"), (2, None, "adopted"), (3, None, "kept"))
    )
    table.upsert(
        make_entries_df(spark, (1, 7, None), (1, 6, "passed over"), (2, -1, "new"))
    )
    table.upsert(make_entries_df(spark))
    assert len(table.folder.current()) == 1
    table.upsert(make_entries_df(spark, (1, 2, "late")))
    assert sorted(table.read().collect()) == [
        (1, 7, None),
        (2, -1, "new"),
        (3, None, "kept"),
    ]
    assert table.read_matching(spark.range(2).toDF("key")).collect() == [(1, 7, None)]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path), ENTRY_SCHEMA)
    table = KeyedTable(
        folder, ("key",), ("version",), merge_every=2, small_bytes=10_000
    )
    table.upsert(
        spark.range(5000).selectExpr("id key", "0 version", "md5(string(id)) text")
    )
    for version in (1, 2):
        table.upsert(make_entries_df(spark, (1, version, "new")))
    assert [Path(path).name[:15] for path in folder.current()] == [
        "0000000000_add_",
        "0000000003_all1",
    ]
    assert table.read().where("key = 1").collect() == [(1, 2, "new")]


def test_date_partitions_are_overwritten_and_read_independently(spark, tmp_path):
    schema = build_schema(id=LONG, login_date=DATE)
    first_date = date(2025, 3, 3)
    second_date = date(2025, 3, 4)
    table = DailyTable(BatchFolder(spark, str(tmp_path), schema))
    for dates_by_id in (
        {1: first_date, 2: second_date, 3: second_date},
        {4: second_date},
    ):
        rows = [
            {"id": row_id, "login_date": login_date}
            for row_id, login_date in dates_by_id.items()
        ]
        table.replace_dates(frame(spark, rows, schema))
    assert sorted(table.read().collect()) == [(1, first_date), (4, second_date)]
    assert table.read([first_date]).collect() == [(1, first_date)]
    assert len(table.read([first_date]).inputFiles()) == 1


def test_table_directory_count_stays_bounded(spark, tmp_path):
    table = KeyedTable(
        BatchFolder(spark, str(tmp_path), ENTRY_SCHEMA), ("key",), ("version",), 8
    )
    for version in range(100):
        update_df = spark.range(1, numPartitions=1).selectExpr(
            f"{version % 7} key", f"{version} version"
        )
        table.upsert_unique(update_df.withColumn("text", lit(None)), f"run-{version}")
        assert len(list(tmp_path.iterdir())) <= 2 * 8 + 1 and table.folder.holds(
            f"run-{version}"
        )
    assert sorted(collect_column(table.read(), "version")) == list(range(93, 100))


def test_batches_from_previous_application_are_never_deleted(spark, folder):
    previous_batch_path = f"{folder.path}/0000000000_add_earlier"
    spark.range(1).write.parquet(previous_batch_path)
    for _ in range(3):
        folder.replace(spark.range(2))
    assert folder.expire() == folder.superseded() == [previous_batch_path]


def test_cassandra_rejects_write_times_older_than_existing_rows():
    class FakeSession:
        """Fake a Spark session connected to a Cassandra table with wall-clock write times."""

        description, newest = None, 1_700_000_000_000_000
        catalog = property(lambda self: SimpleNamespace(getTable=lambda name: self))

        def sql(self, statement):
            if statement.startswith("COMMENT"):
                self.description = statement.split("'")[1]
            return SimpleNamespace(collect=lambda: [(self.newest,)])

    table = CassandraLoginTable(FakeSession(), "cluster", "auth", "logins")
    with pytest.raises(ValueError, match="would lose"):
        table.create()
    table = replace(table, write_time_base=FakeSession.newest + LOG_SPAN + 1)
    table.create()
    table.spark.newest = table.write_time_base + 5
    table.create()


def test_cassandra_deduplicates_by_key_and_derives_write_time_from_source(
    spark, tmp_path
):
    table = CassandraLoginTable(
        spark, "cluster", "auth", "logins", write_time_base=LOG_SPAN + 1000
    )
    to_storable = LoginTargets.under(spark, str(tmp_path), table).storable
    messages_df = frame(
        spark,
        [message(5, make_login(country="SE")), message(3, make_login())],
        MESSAGE_SCHEMA,
    )
    output_df = table.rows_to_write(
        to_storable(clean_records(accepted_messages(messages_df), keep=["msg_offset"]))
    )
    assert output_df.columns == [*CLEAN_COLUMNS, "write_time"]
    assert output_df.select("country", "write_time").collect() == [
        ("SE", LOG_SPAN + 1005)
    ]
    log_df = to_storable(output_df.withColumn("row_index", lit(77)))
    assert collect_column(table.rows_to_write(log_df), "write_time") == [1077]
    assert table.create_statement().startswith(
        "CREATE TABLE IF NOT EXISTS `cluster`.`auth`.`logins` (user_id bigint, login_hour int,"
    )


def test_scratch_tables_persist_in_shared_folder_until_scope_exit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    outer_df = scratch.materialize(session.range(2))
    with scratch.scratch_scope():
        assert scratch.materialize(session.range(3)).count() == 3
        assert len(list(tmp_path.iterdir())) == 2
    assert (len(list(tmp_path.iterdir())), outer_df.count()) == (1, 2)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder_config(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ScratchFolder(spark, str(tmp_path))


def test_iteration_checkpoint_keeps_only_latest_table(spark):
    checkpoint = scratch.IterationCheckpoint()
    first_df = checkpoint.advance(spark.range(5))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert first_file.exists()
    assert checkpoint.advance(first_df.where("id > 1")).count() == 3
    assert not first_file.exists()
