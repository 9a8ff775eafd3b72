"""Tests that results are unchanged when a task fails partway through and is retried."""

import json

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from gatehouse.operators.messages import to_messages
from gatehouse.operators.ordered import count_before, with_running
from gatehouse.sources.topics import FileTopic
from gatehouse.streaming.ingest import start_ingest
from tests.comparing import collect_column, rows_of


@pytest.fixture
def unreliable(tmp_path):
    """Yield an integer identity UDF that fails partway through each task's first attempt."""
    failure_marker_dir = tmp_path / "deaths"
    failure_marker_dir.mkdir()

    def fail_on_first_attempt(value):
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and value % 300 == 298:
            (failure_marker_dir / str(task_context.taskAttemptId())).touch()
            raise ConnectionError("executor lost")
        return value

    yield udf(fail_on_first_attempt, "long")
    assert any(failure_marker_dir.iterdir()), "no task failed"


def test_published_offsets_have_no_gaps_or_duplicates(spark, tmp_path, unreliable):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    df = spark.range(2400, numPartitions=2)
    assert topic.publish(to_messages(df, unreliable("id").cast("string"), "id")) == 2400
    published = rows_of(topic.read().orderBy("msg_offset"))
    assert [(m["msg_offset"], json.loads(m["msg_value"])) for m in published] == [
        (i, i) for i in range(2400)
    ]


def test_skewed_group_is_split_deterministically_on_retry(spark, unreliable):
    df = spark.range(2400, numPartitions=2).select(unreliable("id").alias("id"))
    running_counts_df = with_running(df, [], ["id"], n=count_before())
    assert collect_column(running_counts_df.orderBy("id"), "n") == list(range(2400))
