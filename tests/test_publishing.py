"""Tests for pagination, topics and producers. All malformed pages and lines are synthetic."""

import json
import logging
import math
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, spark_partition_id

from gatehouse.operators.messages import record_to_json, to_messages
from gatehouse.operators.pages import explode_pages
from gatehouse.plans.delivery import (
    ordered_partition_publish,
    publish_log,
    replay_log,
    republish,
)
from gatehouse.plans.paging import (
    csv_to_pages,
    fetch_page,
    fetched_records,
    log_to_pages,
)
from gatehouse.schemas import (
    CSV_HEADER,
    FETCHED_PAGE_SCHEMA,
    LOG_RECORD_SCHEMA,
    MESSAGE_SCHEMA,
)
from gatehouse.sinks.split import CountMismatchError
from gatehouse.sources.file_streams import OrderedFiles, stream_parquet
from gatehouse.sources.tables import read_table
from gatehouse.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka_rows,
    to_kafka_rows,
)
from gatehouse.sql import load_statement
from gatehouse.streaming.export_chain import load_export
from gatehouse.streaming.producers import (
    pages_to_topic,
    start_csv_producer,
    start_page_producer,
)
from tests.comparing import assert_same_rows, collect_column, rows_of, run_sql
from tests.made_up import (
    append_parquet_file,
    csv_line,
    make_csv_lines,
    frame,
    make_login,
    message,
    wire,
    write_tables,
)


def read_payloads(topic):
    return list(
        map(json.loads, collect_column(topic.read().orderBy("msg_offset"), "msg_value"))
    )


def extract_page_elements(pages):
    """Yield (page_no, element_no, element). An unquoted NaN is parsed as a string, as published."""
    for page in sorted(pages, key=lambda page: page["page_no"]):
        try:
            body = json.loads(page["body"] or "", parse_constant=str)
        except ValueError:
            continue
        for element_no, element in enumerate(body if isinstance(body, list) else []):
            yield page["page_no"], element_no, element


def expected_payloads(log_rows):
    for row in sorted(log_rows, key=lambda row: row["row_index"]):
        yield wire(
            row
            | ({"round_trip_ms": None} if math.isnan(row["round_trip_ms"] or 0) else {})
        )


def test_csv_pagination_preserves_line_order(spark, tmp_path):
    rows = [make_login(2001 - i, user_id=2**62 + i, city='a,"b"') for i in range(2001)]
    lines = [csv_line(row) for row in rows]
    lines[500:500] = ["", CSV_HEADER, '1,"cut']
    data_dir = write_tables(tmp_path, login_csv_lines=make_csv_lines(lines))
    pages_df = csv_to_pages(spark, data_dir, str(tmp_path)).orderBy("page_no")
    expected_metadata = [(0, 1000, 1, 1003), (1, 1000, 1004, 2003), (2, 1, 2004, 2004)]
    assert pages_df.drop("body").collect() == expected_metadata
    records = [
        record
        for body in collect_column(pages_df, "body")
        for record in json.loads(body)
    ]
    assert records == [wire(row) for row in rows]
    assert json.loads(fetch_page(spark, str(tmp_path / "pages"), 2)) == [wire(rows[-1])]
    assert fetch_page(spark, str(tmp_path / "pages"), 3) is None


def test_log_rows_round_trip_through_pages(spark, odd_dir, odd_tables):
    elements = explode_pages(log_to_pages(spark, odd_dir, page_size=7))
    elements = rows_of(elements.orderBy("page_no", "element_no"))
    assert [json.loads(e["msg_json"]) for e in elements] == list(
        expected_payloads(odd_tables["login_log"])
    )
    assert [e["page_no"] * 7 + e["element_no"] for e in elements] == list(
        range(len(elements))
    )


def test_page_size_must_be_positive(spark, odd_dir):
    with pytest.raises(ValueError, match="page_size"):
        log_to_pages(spark, odd_dir, page_size=0)


def test_explode_pages_preserves_json_values(spark):
    values = [
        None,
        "",
        "[x]",
        '{"a": 1}',
        'q"\\',
        "7",
        7,
        7.5,
        True,
        [1, ["a"]],
        {"a": 10**40},
    ]
    bodies = [json.dumps(values), "[1] x", "[1", "[1,]", '"[1]"', "{}", "", None]
    bodies += ['[{"index":1}],null]}<html>', "[1]]}}", '[1]],"x":[1', "[1.50]]"]
    pages_df = frame(
        spark,
        [{"page_no": n, "body": b} for n, b in enumerate(bodies)],
        FETCHED_PAGE_SCHEMA,
    )
    assert [
        json.loads(text) for text in collect_column(explode_pages(pages_df), "msg_json")
    ] == values


def test_explode_pages_preserves_decimal_literals(spark):
    literals = [
        "1234567890123456789.0",
        "1e400",
        '{"a":[0.10,-2E-3],"b":"1e400"}',
        '"1.50"',
    ]
    pages_df = frame(
        spark,
        [{"page_no": 0, "body": f"[{', '.join(literals)} ]"}],
        FETCHED_PAGE_SCHEMA,
    )
    assert collect_column(explode_pages(pages_df), "msg_json") == literals


def test_out_of_order_page_files_are_published_in_bounded_batches(spark, tmp_path):
    class FailingTopic(FileTopic):
        def publish(self, *args, **kwargs):
            if len(self.labels()) == 2:
                raise InterruptedError("power cut")
            return super().publish(*args, **kwargs)

    def run_producer(topic):
        pages = OrderedFiles(
            spark, pages_dir, FETCHED_PAGE_SCHEMA, "page_no", files_per_batch=1
        )
        start_page_producer(pages, topic, str(tmp_path / "progress")).awaitTermination()

    for page_numbers in ([30, 9, 21, 39], [0, 25, 12], [38, 3, 17], [5, 33]):
        rows = [{"page_no": n, "body": f"[{2 * n}, {2 * n + 1}]"} for n in page_numbers]
        pages_dir = append_parquet_file(
            tmp_path / "odd name", rows, FETCHED_PAGE_SCHEMA
        )
    topic = FileTopic(spark, str(tmp_path / "topic"))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_producer(FailingTopic(spark, topic.path))
    run_producer(topic)
    assert len(topic.labels()) == 4
    assert read_payloads(topic) == sorted(
        set(read_payloads(topic))
    ) and topic.end_offsets() == [24]


def test_pages_are_published_in_order_without_gaps(spark, odd_dir, odd_tables):
    published = rows_of(pages_to_topic(spark, odd_dir).orderBy("msg_offset"))
    expected = list(extract_page_elements(odd_tables["login_pages"]))
    expected_indexes = [
        e["index"] if isinstance(e, dict) else None for _, _, e in expected
    ]
    elements = [
        (m["page_no"], m["element_no"], json.loads(m["msg_json"])) for m in published
    ]
    assert elements == expected
    assert [m["msg_offset"] for m in published] == list(range(len(expected)))
    assert [m["row_index"] for m in published] == expected_indexes
    assert {m["topic"] for m in published} == {"users_created"}
    records_df = fetched_records(spark, odd_dir).orderBy("page_no", "element_no")
    assert collect_column(records_df, "row_index") == expected_indexes


def test_page_producer_resumes_from_checkpoint(spark, tmp_path, caplog):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    with caplog.at_level(logging.INFO, "gatehouse.streaming.producers"):
        for bodies in ({1: "[3]", 0: "[1, 2]"}, {2: None}, {3: "[4]"}):
            rows = [
                {"page_no": page_no, "body": body} for page_no, body in bodies.items()
            ]
            pages_dir = append_parquet_file(
                tmp_path / "pages", rows, FETCHED_PAGE_SCHEMA
            )
            pages_df = stream_parquet(spark, pages_dir, FETCHED_PAGE_SCHEMA)
            start_page_producer(
                pages_df, topic, str(tmp_path / "progress")
            ).awaitTermination()
    assert read_payloads(topic) == [1, 2, 3, 4]
    assert topic.end_offsets() == [4]
    assert [record.args[1] for record in caplog.records] == [3, 0, 1]


def test_csv_files_are_published_once(spark, tmp_path):
    export_dir = tmp_path / "export"
    topic = FileTopic(spark, str(tmp_path / "topic"))
    export_dir.mkdir()
    rows = [make_login(i, country="NA", city=None) for i in range(3)]

    def write_and_publish(*new_rows):
        for row in new_rows:
            path = export_dir / f"{row['row_index']}.csv"
            path.write_text(f'{CSV_HEADER}\n{csv_line(row)}\n1,"cut')
        producer_dirs = (str(tmp_path / "broken"), str(tmp_path / "progress"))
        query = start_csv_producer(
            spark, str(export_dir), topic, *producer_dirs, files_per_batch=1
        )
        query.awaitTermination()
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    assert [
        write_and_publish(*rows[:2]),
        write_and_publish(rows[2]),
        write_and_publish(),
    ] == [2, 1, 0]
    assert sorted(read_payloads(topic), key=lambda record: record["index"]) == list(
        map(wire, rows)
    )
    malformed_df = spark.read.parquet(str(tmp_path / "broken" / "*")).select(
        "file_name", "line_text"
    )
    assert sorted(malformed_df.collect()) == [(f"{i}.csv", '1,"cut') for i in range(3)]


def test_publish_is_idempotent_per_label(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    messages_df = to_messages(spark.range(5), col("id").cast("string"), "id")
    assert [topic.publish(messages_df, label) for label in ("a", "a", "b")] == [5, 0, 5]
    assert read_payloads(topic) == [0, 1, 2, 3, 4] * 2


def test_replayed_messages_match_source_log(spark, odd_dir, odd_tables):
    payloads = collect_column(
        replay_log(spark, odd_dir).orderBy("msg_offset"), "msg_json"
    )
    assert list(map(json.loads, payloads)) == list(
        expected_payloads(odd_tables["login_log"])
    )


def test_republish_sends_only_undelivered_rows_and_detects_data_loss(spark, tmp_path):
    class LossyTopic(FileTopic):
        def publish(self, messages, label=None):
            return super().publish(messages.limit(1), label)

    rows = [make_login(index) for index in (1, 2, 5, 6, 2**40)]
    log_df = frame(spark, rows, LOG_RECORD_SCHEMA)
    messages_df = frame(spark, [message(0, rows[3])], MESSAGE_SCHEMA)
    topic = FileTopic(spark, str(tmp_path / "whole"))
    assert sorted(republish(log_df, messages_df, topic).collect()) == [
        (1, 5, 3, 3),
        (2**40, 2**40, 1, 1),
    ]
    assert sorted(record["index"] for record in read_payloads(topic)) == [
        1,
        2,
        5,
        2**40,
    ]
    with pytest.raises(CountMismatchError):
        republish(log_df, messages_df, LossyTopic(spark, str(tmp_path / "lossy")))


def test_page_and_batch_sizes_do_not_affect_loaded_table(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "login_csv_lines")
    loaded_df = load_export(lines_df, str(tmp_path), page_size=7, files_per_batch=2)
    expected = run_sql(
        load_statement("gatehouse.streaming", "csv_to_login_table"), odd_dir
    )
    assert_same_rows(rows_of(loaded_df), expected)


def test_kafka_reads_from_earliest_offset_in_bounded_batches(spark):
    topic = KafkaTopic(
        spark, "kafka.example:9092", "logins", 500, {"minPartitions": "64"}
    )
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "kafka.example:9092",
        "subscribe": "logins",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.write_options()["topic"] == "logins"


def test_messages_round_trip_through_kafka_schema(spark):
    sent_df = to_kafka_rows(
        to_messages(spark.range(7, 8), lit("{}"), "id", headers=["id"])
    )
    received_df = sent_df.selectExpr(
        "CAST(NULL AS BINARY) AS key",
        "value",
        "'logins' AS topic",
        "2 AS partition",
        "9L AS offset",
        "now() AS timestamp",
        "0 AS timestampType",
        "explode(array(headers, concat(headers, headers), NULL)) AS headers",
    )
    messages_df = from_kafka_rows(received_df)
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert messages_df.select(
        "msg_offset", "partition_no", "msg_value", "headers"
    ).collect() == [
        (9, 2, b"{}", headers) for headers in ({"id": "7"}, {"id": "7"}, None)
    ]


def test_each_key_is_sent_to_kafka_by_one_task_in_source_order(spark):
    rows = [make_login(n, user_id=n % 40) for n in range(400)]
    log_df = frame(spark, rows[::-1], LOG_RECORD_SCHEMA).repartition(7)
    sent_df = to_kafka_rows(
        to_messages(log_df, record_to_json(), "row_index"), n_partitions=3
    )
    payloads_by_route = defaultdict(list)
    for row in sent_df.withColumn("task", spark_partition_id()).collect():
        payloads_by_route[
            json.loads(row.value)["User ID"], row.task, row.partition
        ].append(json.loads(row.value))
    assert sorted(payloads_by_route.values(), key=str) == sorted(
        ([wire(row) for row in rows[user_id::40]] for user_id in range(40)), key=str
    )
    assert {partition for *_, partition in payloads_by_route} == {0, 1, 2}


def test_key_partitioning_and_order_are_stable_across_runs(
    spark, odd_dir, odd_tables, tmp_path
):
    ordered_partition_publish(spark, odd_dir, str(tmp_path))
    topic = FileTopic(spark, str(tmp_path / "topic"), n_partitions=8)
    new_rows = [
        row | {"row_index": row["row_index"] + 2**40} for row in odd_tables["login_log"]
    ]
    publish_log(frame(spark, new_rows, LOG_RECORD_SCHEMA), topic)
    with pytest.raises(ValueError, match="keys would move"):
        publish_log(
            frame(spark, new_rows, LOG_RECORD_SCHEMA),
            FileTopic(spark, topic.path, n_partitions=3),
        )

    published = sorted(
        ordered_partition_publish(spark, odd_dir, str(tmp_path)).collect()
    )
    expected_indexes = sorted(
        row["row_index"] for row in odd_tables["login_log"] + new_rows
    )
    assert [row.row_index for row in published] == expected_indexes
    for partition in range(8):
        offsets = [row.msg_offset for row in published if row.partition_no == partition]
        assert offsets and offsets == list(range(len(offsets)))
    partition_assignments = {row[1:4] for row in published if None not in row[1:3]}
    assert len(partition_assignments) == len(
        {assignment[:2] for assignment in partition_assignments}
    )
