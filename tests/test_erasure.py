"""Tests that history loads and account erasure use as few shuffles as possible."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from gatehouse.plans.archive import write_history
from gatehouse.schemas import ERASURE_REQUEST_SCHEMA, LOG_RECORD_SCHEMA
from gatehouse.sinks.login_targets import LoginTargets
from gatehouse.streaming.erasure import AccountStores
from tests.made_up import frame, make_login


@pytest.fixture
def log(spark):
    """Build synthetic logins for ten accounts over three days. Two attempts have duplicates."""
    rows = [
        make_login(
            n, user_id=n % 10, login_timestamp=f"2025-03-0{3 + n // 10} 09:00:00.0"
        )
        for n in range(30)
    ]
    duplicates = [rows[0] | {"row_index": n} for n in range(30, 90)] + [
        rows[11] | {"row_index": 90}
    ]
    return frame(spark, duplicates + rows, LOG_RECORD_SCHEMA)


@pytest.fixture
def history_shuffles(monkeypatch, capsys):
    """Record the number of shuffles in the physical plan of each history write."""
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def count_shuffles_and_write(writer, path):
        if "/history/" in path:
            writer._df.explain("formatted")
            shuffle_counts.append(
                len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.M))
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    return shuffle_counts


def load_erase_and_replay(log_df, base_dir, user_id):
    """Yield the history's sorted (row_index, n_copies) pairs after load, erasure and replay."""
    spark = log_df.sparkSession
    stores = AccountStores(
        spark, LoginTargets.under(spark, f"{base_dir}/live"), f"{base_dir}/archive"
    )
    history = write_history(log_df, stores.history_folder)
    yield sorted(history.read().select("row_index", "n_copies").collect())
    stores.erase(
        frame(spark, [{"request_id": 0, "user_id": user_id}], ERASURE_REQUEST_SCHEMA)
    )
    yield sorted(history.read().select("row_index", "n_copies").collect())
    write_history(log_df, stores.history_folder)
    yield sorted(history.read().select("row_index", "n_copies").collect())
    stores.verify()


def test_history_is_shuffled_once_per_load_and_not_on_erasure(
    log, tmp_path, history_shuffles
):
    snapshots = load_erase_and_replay(log.where("row_index < 30"), tmp_path, user_id=4)
    assert list(map(len, snapshots)) == [30, 27, 27]
    assert history_shuffles == [1, 0, 1]


@pytest.mark.parametrize("limit", [0, 2**20])
def test_duplicate_counts_are_preserved_with_or_without_broadcast(
    log, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("gatehouse.sinks.erased._MAX_BROADCAST_BYTES", limit)
    before = [(n, {0: 61, 11: 2}.get(n, 1)) for n in range(30)]
    after = [(n, n_copies) for n, n_copies in before if n % 10 != 4]
    assert list(load_erase_and_replay(log, tmp_path, user_id=4)) == [
        before,
        after,
        after,
    ]
