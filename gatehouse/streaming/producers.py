"""Jobs that publish login records to the topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.streaming import StreamingQuery

from gatehouse.functions.fields import user_id_to_long
from gatehouse.functions.json_text import array_length
from gatehouse.operators.cleaning import accepted, filter_rejected
from gatehouse.operators.csv_records import parse_lines
from gatehouse.operators.messages import decode, get_header, record_to_json, to_messages
from gatehouse.operators.ordered import sum_before, with_running
from gatehouse.operators.pages import explode_pages
from gatehouse.schemas import STRING, build_schema
from gatehouse.scratch import cached, materialize, create_scratch_folder
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sources.csv_export import stream_csv_lines
from gatehouse.sources.file_streams import OrderedFiles
from gatehouse.sources.tables import ordered_table
from gatehouse.sources.topics import FileTopic, Topic
from gatehouse.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    start_foreach_batch,
    start_ordered_foreach_batch,
)

logger = logging.getLogger(__name__)

MALFORMED_LINE_SCHEMA = build_schema(
    file_name=STRING, reject_reason=STRING, line_text=STRING
)
CSV_FILES_PER_BATCH = 1000


def publish_pages(pages: DataFrame, topic: Topic, label: str | None = None) -> int:
    """Publish each element of each page in order, and return the number of messages.

    Every message has ``page_no`` and ``element_no`` headers. Its position is the record count of
    earlier pages plus its ``element_no``, which avoids sorting or materializing payloads to number
    them. If ``pages`` has an ``n_records`` column, it is used instead of parsing to count records.
    """
    n_records = (
        col("n_records") if "n_records" in pages.columns else array_length(col("body"))
    )
    page_sizes = materialize(pages.select("page_no", n_records.alias("n_records")))
    page_offsets = with_running(
        page_sizes, [], ["page_no"], n_before=sum_before(col("n_records"))
    )
    elements = explode_pages(pages.join(page_offsets, "page_no"), "n_before")
    indexed = elements.withColumn("place", col("n_before") + col("element_no"))
    messages = to_messages(indexed, col("msg_json"), "place", ["page_no", "element_no"])
    return topic.publish(messages, label, gapless=True)


def start_page_producer(
    pages: DataFrame | OrderedFiles,
    topic: Topic,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish a stream of fetched pages, skipping responses with no records."""
    topic.create()

    def publish_batch(batch: DataFrame, label: str) -> None:
        logger.info(
            "batch %s: published %d messages", label, publish_pages(batch, topic, label)
        )

    return start_ordered_foreach_batch(
        pages, publish_batch, topic.labels, checkpoint_dir, trigger
    )


def pages_to_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fetched pages, one message per element, and return the topic's contents.

    Offsets follow page number order. A page that was served twice is published twice, and failed
    or malformed responses are skipped.
    """
    folder = output_dir or create_scratch_folder(spark)
    topic = FileTopic(spark, f"{folder}/topic")
    pages = ordered_table(spark, data_dir, "login_pages")
    start_page_producer(pages, topic, f"{folder}/progress").awaitTermination()
    return decode(topic.read(), ["row_index"]).select(
        get_header("page_no", "long"),
        get_header("element_no", "int"),
        "topic",
        "msg_offset",
        "row_index",
        col("msg_value").cast("string").alias("msg_json"),
    )


def start_csv_producer(
    spark: SparkSession,
    export_dir: str,
    topic: Topic,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = CSV_FILES_PER_BATCH,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish records from CSV files as they arrive, and quarantine malformed lines.

    The checkpoint tracks processed files, so a restart does not republish them.
    """
    quarantine = BatchFolder(spark, quarantine_dir, MALFORMED_LINE_SCHEMA)
    topic.create()
    quarantine.create()

    def publish_batch(batch: DataFrame, label: str) -> None:
        sort_key = struct(
            "file_name", "file_block_start", monotonically_increasing_id()
        )
        with cached(batch.withColumn("line", sort_key)) as lines:
            quarantine.append(filter_rejected(lines), label)
            n_messages = topic.publish(
                to_messages(accepted(lines), record_to_json(), "line"), label
            )
        logger.info("batch %s: published %d messages", label, n_messages)

    lines = stream_csv_lines(spark, export_dir, files_per_batch)
    return start_foreach_batch(
        parse_lines(lines), publish_batch, checkpoint_dir, trigger
    )


def published_records(topic: Topic) -> DataFrame:
    """Return each payload in a topic alongside the fields most prone to serialization errors."""
    fields = ["row_index", "user_id", "login_timestamp", "country", "user_agent_string"]
    records = decode(topic.read(), fields).withColumn(
        "user_id", user_id_to_long(col("user_id"))
    )
    return records.select(
        "topic", *fields, col("msg_value").cast("string").alias("msg_json")
    )
