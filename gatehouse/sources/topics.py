"""Message topics backed by Apache Kafka or by a directory of Parquet files.

Both return ``MESSAGE_SCHEMA`` rows and publish the output of ``to_messages``. Messages with the
same login table key always go to the same partition, ordered by ``position``. The table therefore
keeps the last source record for each key, regardless of the partition count.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    current_timestamp,
    lit,
    map_entries,
    map_from_arrays,
    pmod,
    transform,
    when,
    xxhash64,
)

from gatehouse import files
from gatehouse.functions.times import hour_of_day
from gatehouse.operators.cleaning import validate_messages
from gatehouse.operators.columns import conform_schema
from gatehouse.operators.ordered import count_before, with_running
from gatehouse.schemas import MESSAGE_SCHEMA
from gatehouse.scratch import cached, materialize, scratch_scope
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sources.file_streams import OrderedFiles, stream_parquet

# The topic that carries login attempts.
LOGIN_TOPIC = "users_created"

# Default Kafka batch size per core, so a large backlog is split across micro-batches.
BATCH_MESSAGES_PER_CORE = 2_000_000


@dataclass(frozen=True)
class FileTopic:
    """A file-backed topic with contiguous, zero-based offsets in each partition."""

    spark: SparkSession
    path: str
    name: str = LOGIN_TOPIC
    files_per_batch: int | None = None
    n_partitions: int = 1

    @property
    def _folder(self) -> BatchFolder:
        return BatchFolder(self.spark, self.path, MESSAGE_SCHEMA)

    def create(self) -> None:
        self._folder.create()

    def stream(self) -> DataFrame:
        """Stream messages from the beginning. Batches may arrive out of offset order."""
        return stream_parquet(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )

    def in_order(self) -> OrderedFiles:
        return OrderedFiles(
            self.spark, self.path, MESSAGE_SCHEMA, "msg_offset", self.files_per_batch
        )

    def read(self) -> DataFrame:
        return self._folder.read()

    def labels(self) -> list[str]:
        return self._folder.labels()

    def end_offsets(self) -> list[int]:
        """Return the next offset to be assigned in each partition."""
        last_offsets = {}
        for batch in reversed(self._folder.current()):
            max_offsets_df = (
                self._folder.read([batch]).groupBy("partition_no").max("msg_offset")
            )
            last_offsets = dict(max_offsets_df.collect()) | last_offsets
            if len(last_offsets) == self.n_partitions:
                break
        return [
            last_offsets.get(partition, -1) + 1
            for partition in range(self.n_partitions)
        ]

    def publish(
        self, messages: DataFrame, label: str | None = None, gapless: bool = False
    ) -> int:
        """Append messages, idempotently per label, and return the number written.

        Set ``gapless`` if positions are contiguous from 0, so a single-partition topic can
        avoid a shuffle.
        """
        if label is not None and self._folder.holds(label):
            return 0
        if not files.claim_folder(
            self.spark, f"{self.path}/_partitions", str(self.n_partitions)
        ):
            raise ValueError(
                f"{self.path} has another number of partitions, so keys would move"
            )
        start_offsets = self.end_offsets()
        metadata = {
            "msg_offset": lit(start_offsets)[col("partition_no")] + col("place"),
            "msg_key": lit(None),
            "topic": lit(self.name),
            "sent_at": current_timestamp(),
            "timestamp_type": lit(0),
        }
        with scratch_scope():
            self._folder.append(
                self._placed(messages, gapless).withColumns(metadata), label
            )
        return sum(self.end_offsets()) - sum(start_offsets)

    def _placed(self, messages: DataFrame, gapless: bool) -> DataFrame:
        """Add ``partition_no`` and ``place``, the message's relative offset in that partition."""
        if self.n_partitions > 1:
            messages = materialize(_assign_partitions(messages, self.n_partitions))
        else:
            messages = messages.withColumn("partition_no", lit(0))
            if gapless:
                return messages.withColumn("place", col("position"))
        return with_running(
            messages, ["partition_no"], ["position"], place=count_before()
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str = LOGIN_TOPIC
    messages_per_batch: int | None = None
    options: dict[str, str] = field(default_factory=dict)
    n_partitions: int = 1

    def create(self) -> None:
        """No-op: Kafka topics are auto-created by the broker or provisioned by an admin."""

    def read_options(self) -> dict[str, str]:
        n_cores = self.spark.sparkContext.defaultParallelism
        batch_size = self.messages_per_batch or BATCH_MESSAGES_PER_CORE * n_cores
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Split each partition into offset ranges so it is not decoded by a single task.
            "minPartitions": str(n_cores),
            "maxOffsetsPerTrigger": str(batch_size),
        } | self.options

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        } | self.options

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset. Kafka batches are always in offset order."""
        return from_kafka_rows(
            self.spark.readStream.load(format="kafka", **self.read_options())
        )

    in_order = stream

    def labels(self) -> list[str]:
        """Return an empty list. Kafka does not track labels, so replayed batches are resent."""
        return []

    def read(self) -> DataFrame:
        return from_kafka_rows(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def publish(
        self, messages: DataFrame, label: str | None = None, gapless: bool = False
    ) -> int:
        """Publish messages with at-least-once delivery and return the message count."""
        with cached(to_kafka_rows(messages, self.n_partitions)) as kafka_df:
            kafka_df.write.save(format="kafka", **self.write_options())
            return kafka_df.count()


Topic = FileTopic | KafkaTopic


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages, keeping the first value of a duplicate header."""
    keys = col("headers.key")
    values = col("headers.value")
    unique_keys = array_distinct(keys)
    first_values = transform(
        unique_keys, lambda key: values[array_position(keys, key) - 1]
    )
    renamed_df = kafka_df.withColumn(
        "headers", map_from_arrays(unique_keys, first_values)
    ).withColumnsRenamed(
        {
            "offset": "msg_offset",
            "key": "msg_key",
            "value": "msg_value",
            "partition": "partition_no",
            "timestamp": "sent_at",
            "timestampType": "timestamp_type",
        }
    )
    return conform_schema(renamed_df, MESSAGE_SCHEMA)


def _assign_partitions(messages: DataFrame, n_partitions: int) -> DataFrame:
    """Add ``key_hash`` and ``partition_no``, hashing ``position`` if the table key is missing."""
    user_id = col("user_id")
    hour = hour_of_day(col("login_time"))
    key_hash = when(user_id.isNotNull() & hour.isNotNull(), xxhash64(user_id, hour))
    hashed_df = validate_messages(messages, columns=()).select(
        *messages.columns, key_hash.otherwise(xxhash64("position")).alias("key_hash")
    )
    return hashed_df.withColumn(
        "partition_no", pmod("key_hash", lit(n_partitions)).cast("int")
    )


def to_kafka_rows(messages: DataFrame, n_partitions: int = 1) -> DataFrame:
    """Convert messages to keyless rows for Spark's Kafka sink.

    Tasks write concurrently, so messages are repartitioned by key and sorted within partitions
    to preserve per-key ordering.
    """
    partitioned_df = _assign_partitions(messages, n_partitions).repartition("key_hash")
    return partitioned_df.sortWithinPartitions("position").select(
        col("msg_value").alias("value"),
        map_entries(col("headers").cast("map<string,binary>")).alias("headers"),
        col("partition_no").alias("partition"),
    )
