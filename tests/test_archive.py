"""Idempotency tests for batch jobs that write tables."""

from datetime import date

from gatehouse.plans.archive import merge_export, write_history
from gatehouse.plans.login_table import backfill, build_row_versions, table_as_of
from gatehouse.schemas import LOG_RECORD_SCHEMA, MESSAGE_SCHEMA
from gatehouse.sinks.login_targets import LoginTargets
from gatehouse.sources.tables import read_log, read_table
from tests.comparing import assert_same_rows, collect_column, rows_of
from tests.made_up import frame, make_login, message


def test_backfill_is_idempotent(spark, tmp_path):
    log_df = frame(
        spark,
        [make_login(1), make_login(2, country=None), make_login(3, ip_text="")],
        LOG_RECORD_SCHEMA,
    )
    targets = LoginTargets.under(spark, str(tmp_path))
    for _ in range(2):
        backfill(log_df, targets)
        assert targets.table.read().select("row_index", "country").collect() == [
            (2, None)
        ]
        assert collect_column(targets.log_quarantine.read(), "row_index") == [3]


def test_merge_export_is_idempotent(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "login_csv_lines")
    first_run_df = merge_export(
        read_log(spark, odd_dir), lines_df, str(tmp_path / "once")
    ).drop("change_type")
    second_run_df = merge_export(first_run_df, lines_df, str(tmp_path / "twice"))
    assert set(collect_column(second_run_df, "change_type")) == {"kept", "rewritten"}
    assert_same_rows(rows_of(second_run_df.drop("change_type")), rows_of(first_run_df))
    assert (
        spark.read.parquet(str(tmp_path / "twice" / "log")).schema == LOG_RECORD_SCHEMA
    )
    assert (tmp_path / "once" / "csv" / "outcome=no_index").is_dir()


def test_overwriting_date_partition_preserves_other_partitions(spark, tmp_path):
    next_day = {
        "login_timestamp": "2025-03-04 00:00:00.0",
        "round_trip_ms": float("nan"),
    }
    rows = [
        make_login(1),
        make_login(2, **next_day),
        make_login(3, **next_day),
        make_login(4, user_id=None),
    ]
    history = write_history(frame(spark, rows, LOG_RECORD_SCHEMA), str(tmp_path))
    original_files = history.read([date(2025, 3, 3)]).inputFiles()
    write_history(frame(spark, rows[1:], LOG_RECORD_SCHEMA), str(tmp_path))
    assert sorted(history.read().select("row_index", "n_copies").collect()) == [
        (1, 1),
        (2, 2),
    ]
    assert history.read([date(2025, 3, 3)]).inputFiles() == original_files


def test_table_as_of_returns_snapshot_at_offset(spark):
    countries = ["FI", "FI", None, None, "FI"]
    messages = [
        message(10 * n, make_login(n, country=country))
        for n, country in enumerate(countries)
    ]
    versions_df = build_row_versions(frame(spark, messages, MESSAGE_SCHEMA))
    offset_ranges_df = versions_df.select(
        "version_no", "from_offset", "to_offset", "n_messages"
    )
    assert sorted(offset_ranges_df.collect()) == [
        (1, 0, 20, 2),
        (2, 20, 40, 2),
        (3, 40, None, 1),
    ]
    snapshots = [
        collect_column(table_as_of(versions_df, offset), "country")
        for offset in (-1, 19, 20, 99)
    ]
    assert snapshots == [[], ["FI"], [None], ["FI"]]
