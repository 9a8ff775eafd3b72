"""End-to-end tests that run CLI commands in sequence, as an operator would, on synthetic logins."""

import json

import pytest

from gatehouse.cli import main
from gatehouse.plans.paging import fetch_page
from gatehouse.schemas import (
    CLEAN_LOGIN_SCHEMA,
    CSV_HEADER,
    ERASURE_REQUEST_SCHEMA,
    FETCHED_PAGE_SCHEMA,
    LOG_RECORD_SCHEMA,
)
from gatehouse.sinks.login_targets import LoginTargets, login_table
from gatehouse.streaming.counters import HourlyCountJob
from gatehouse.streaming.ingest import read_json_archive
from tests.comparing import collect_column
from tests.made_up import append_parquet_file, csv_line, make_login, wire


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str) -> None:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)

    return run_command


@pytest.fixture
def users_in(spark, tmp_path):
    def read_user_ids(target: str) -> list[int]:
        table = login_table(spark, f"{tmp_path}/{target}/logins")
        return sorted(collect_column(table.read(), "user_id"))

    return read_user_ids


@pytest.fixture(autouse=True)
def export(tmp_path):
    (tmp_path / "export").mkdir()
    rows = [make_login(user_id=1), make_login(user_id=2, ip_text="192.0.2.1:443")]
    (tmp_path / "export" / "a.csv").write_text(
        "\n".join([CSV_HEADER, *map(csv_line, rows)])
    )


def test_published_messages_reach_all_consumers(spark, tmp_path, run, users_in, capsys):
    page = {"page_no": 0, "body": json.dumps([wire(make_login(user_id=3))])}
    append_parquet_file(tmp_path / "pages", [page], FETCHED_PAGE_SCHEMA)
    run(
        "publish-csv --source @export --topic-dir @topic --quarantine @broken --progress @p1"
    )
    run("publish-pages --source @pages --topic-dir @topic --progress @p2")

    run("ingest --topic-dir @topic --target @live --progress @p3")
    assert users_in("live") == [1, 3]
    run("repair --target @live")
    assert users_in("live") == [1, 2, 3]
    run("compact --target @live")
    assert "live/logins/0000000000_add" in capsys.readouterr().out
    assert users_in("live") == [1, 2, 3]
    run("enrich --table @live --topic-dir @topic --target @verdicts")
    verdicts_df = spark.read.parquet(f"{tmp_path}/verdicts/output/*")
    assert collect_column(verdicts_df, "verdict") == ["familiar"] * 2
    run("catch-up --topic-dir @topic --target @daily --batch-limit 5")
    assert users_in("daily") == [1, 3]
    run("archive --topic-dir @topic --target @archive --progress @p4")
    assert read_json_archive(spark, f"{tmp_path}/archive").count() == 3
    run("watch hourly-counts --topic-dir @topic --target @hours")
    assert collect_column(
        HourlyCountJob(spark, f"{tmp_path}/hours").read(), "n_attempts"
    ) == [2]


def test_batch_loads(spark, tmp_path, run, users_in):
    run("load-export --source @export --target @loaded --page-size 1")
    assert users_in("loaded") == [1]
    append_parquet_file(tmp_path / "log", [make_login(user_id=4)], LOG_RECORD_SCHEMA)
    run("backfill --source @log --target @rebuilt")
    assert users_in("rebuilt") == [4]
    run("pack-pages --source @export --target @served --page-size 1")
    assert (
        json.loads(fetch_page(spark, f"{tmp_path}/served/pages", 1))[0]["User ID"] == 2
    )
    run("merge-export --source @export --log @log --target @merged")
    assert collect_column(spark.read.parquet(f"{tmp_path}/merged/log"), "user_id") == [
        2
    ]


def test_ingest_and_adopt_preserve_backfilled_rows(spark, tmp_path, run, users_in):
    append_parquet_file(
        tmp_path / "log",
        [make_login(7, user_id=1), make_login(8, user_id=4)],
        LOG_RECORD_SCHEMA,
    )
    run(
        "publish-csv --source @export --topic-dir @topic --quarantine @broken --progress @p1"
    )
    run("backfill --source @log --target @live")
    run("ingest --topic-dir @topic --target @copy --progress @p2 --adopt @live/logins")
    run("ingest --topic-dir @topic --target @live --progress @p3")
    run("backfill --source @log --target @live")
    assert users_in("live") == users_in("copy") == [1, 4]
    origins_df = (
        LoginTargets.under(spark, f"{tmp_path}/live").origins().orderBy("user_id")
    )
    assert origins_df.select("origin", "source_position").collect() == [
        ("topic", 0),
        ("log", 8),
    ]

    run("repair --target @live")
    with pytest.raises(ValueError, match="already adopted"):
        run(
            "ingest --topic-dir @topic --target @copy --progress @p2 --adopt @live/logins"
        )
    append_parquet_file(tmp_path / "none", [], CLEAN_LOGIN_SCHEMA)
    with pytest.raises(ValueError, match="no rows"):
        run("ingest --topic-dir @topic --target @other --progress @p4 --adopt @none")


def test_multi_partition_ingest_and_account_erasure(tmp_path, run, users_in):
    append_parquet_file(
        tmp_path / "log",
        [make_login(user, user_id=user) for user in range(6)],
        LOG_RECORD_SCHEMA,
    )
    append_parquet_file(
        tmp_path / "requests", [{"request_id": 0, "user_id": 3}], ERASURE_REQUEST_SCHEMA
    )
    run("publish-log --source @log --topic-dir @topic --partitions 3")
    run("ingest --topic-dir @topic --target @live --progress @p1 --mixed-partitions")
    run("erase --source @requests --target @live --history @archive --mixed-partitions")
    assert users_in("live") == [0, 1, 2, 4, 5]


def test_jobs_are_listed_and_run_by_name(spark, tmp_path, run, odd_dir, capsys):
    run("list")
    assert "category_index_fit: The dictionaries" in capsys.readouterr().out
    run(f"run category_index_fit --source {odd_dir} --target @fitted")
    dictionaries_df = spark.read.parquet(f"{tmp_path}/fitted/dictionaries")
    result_df = spark.read.parquet(f"{tmp_path}/fitted/result")
    assert dictionaries_df.count() == result_df.count() > 0


@pytest.mark.parametrize(
    ("job", "saved", "offsets"),
    [
        ("category_index_fit", "dictionaries", [0, 1]),
        # The second message has an invalid IP address, and only accepted messages are scored.
        ("stream_takeover_scoring", "model", [0]),
    ],
)
def test_enriches_topic_with_saved_job_artifacts(
    spark, tmp_path, run, odd_dir, job, saved, offsets
):
    run(f"run {job} --source {odd_dir} --target @fitted")
    run(
        "publish-csv --source @export --topic-dir @topic --quarantine @broken --progress @p1"
    )
    run(f"enrich --{saved} @fitted/{saved} --topic-dir @topic --target @enriched")
    enriched_df = spark.read.parquet(f"{tmp_path}/enriched/output/*")
    assert sorted(collect_column(enriched_df, "msg_offset")) == offsets
