"""Streaming jobs that mirror a topic or deduplicate producer retries and replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, sha2, struct, unhex

from gatehouse.functions.times import hour_of_day
from gatehouse.operators.cleaning import validate_messages
from gatehouse.schemas import (
    BINARY,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    MESSAGE_ID_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from gatehouse.streaming.job import KeyedStreamJob, StreamJob


class TopicMirrorJob(StreamJob):
    """Appends every message unchanged to archive the topic beyond the broker's retention period."""

    schema = MESSAGE_SCHEMA

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages


def mirror_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mirror the topic to Parquet from its earliest offset and return the mirrored messages."""
    return TopicMirrorJob.over_table(spark, data_dir, output_dir).drop("headers")


class DeduplicationJob(KeyedStreamJob):
    """Deduplicates messages by payload with no time limit, keeping the first occurrence.

    The state store holds a SHA-256 digest per payload. ``dropDuplicates`` would keep an arbitrary
    duplicate within a batch, so an aggregation selects the lowest offset instead. If a lower
    offset arrives in a later batch, it is also written and supersedes the stored row.
    """

    schema = build_schema(
        MESSAGE_ID_SCHEMA,
        sent_at=TIMESTAMP,
        row_index=INT,
        user_id=LONG,
        login_hour=INT,
        digest=BINARY,
    )
    keys = ("digest",)
    order = ("~msg_offset", "~partition_no")
    output_mode = "update"

    def transform(self, messages: DataFrame) -> DataFrame:
        validated_df = validate_messages(
            messages.where("msg_value IS NOT NULL"), ["row_index"]
        )
        digest = unhex(sha2("msg_value", 256)).alias("digest")
        login_hour = hour_of_day(col("login_time")).alias("login_hour")
        # The timestamp is only a batch ID. A collision harmlessly rewrites a first occurrence.
        deduped_df = (
            validated_df.withColumn("batch", current_timestamp())
            .groupBy(digest, "row_index", "user_id", login_hour)
            .agg(
                F.min(struct("msg_offset", "partition_no", "sent_at", "batch")).alias(
                    "first"
                )
            )
        )
        return deduped_df.select("*", "first.*").where(
            col("batch") == current_timestamp()
        )

    def read(self) -> DataFrame:
        return super().read().drop("digest")


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the topic by payload, keeping the message with the lowest offset.

    Only byte-identical payloads count as duplicates. Messages with a null payload are dropped.
    """
    return DeduplicationJob.over_table(spark, data_dir, output_dir).drop("partition_no")
