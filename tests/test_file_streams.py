"""Tests for splitting file sources into micro-batches, using synthetic messages."""

import os

import pytest

from gatehouse import files
from gatehouse.sources import file_streams
from gatehouse.sources.topics import FileTopic, KafkaTopic
from gatehouse.streaming.runner import (
    AVAILABLE_NOW,
    start_foreach_batch,
    start_ordered_foreach_batch,
)
from tests.comparing import collect_column
from tests.made_up import append_parquet_file, message


@pytest.fixture
def topic_dir(tmp_path):
    for offset in range(3):
        append_parquet_file(tmp_path / "topic", [message(offset, b"{}")])
    return str(tmp_path / "topic")


@pytest.fixture
def batches_of(tmp_path):
    def collect_batches(stream_df) -> list[list[int]]:
        batches = []

        def record_batch(batch_df, label):
            batches.append(sorted(collect_column(batch_df, "msg_offset")))

        start_foreach_batch(
            stream_df, record_batch, str(tmp_path / "progress"), AVAILABLE_NOW
        ).awaitTermination()
        return sorted(batches)

    return collect_batches


def test_backlog_is_split_into_batches_by_default(
    spark, topic_dir, batches_of, monkeypatch
):
    monkeypatch.setattr(file_streams, "BATCH_BYTES_PER_CORE", 1)
    assert batches_of(FileTopic(spark, topic_dir).stream()) == [[0], [1], [2]]
    assert (
        int(
            KafkaTopic(spark, "kafka.example:9092").read_options()[
                "maxOffsetsPerTrigger"
            ]
        )
        > 0
    )


def test_ordered_batches_are_size_limited_by_default(
    spark, topic_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_streams, "BATCH_BYTES_PER_CORE", 1)
    source = FileTopic(spark, topic_dir).in_order()
    batches = []

    def record_batch(batch_df, label):
        batches.append(
            (collect_column(batch_df, "msg_offset"), len(batch_df.inputFiles()))
        )

    start_ordered_foreach_batch(
        source, record_batch, list, str(tmp_path / "progress"), AVAILABLE_NOW
    ).awaitTermination()
    assert batches == [([0], 1), ([1], 1), ([2], 1)]


def test_new_file_with_old_modification_time_is_not_skipped(
    spark, topic_dir, batches_of, tmp_path
):
    topic = FileTopic(spark, topic_dir)
    batches_of(topic.stream())
    append_parquet_file(tmp_path / "topic", [message(3, b"{}")])
    os.utime(max((tmp_path / "topic").iterdir()), (1, 1))
    assert batches_of(topic.stream()) == [[3]]


def test_missing_source_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FileTopic(spark, str(tmp_path / "absent")).stream()


def test_list_names_preserves_special_characters(spark, tmp_path):
    directory = tmp_path / "a, b"
    names = ["50%", "x,y", "{z}", "ø ø"]
    for name in (*names, "_hidden"):
        (directory / name).mkdir(parents=True)
    assert files.list_names(spark, str(directory)) == names
    assert files.list_names(spark, str(directory / "_hidden")) == []
