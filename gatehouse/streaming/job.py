"""Base classes for jobs that maintain a single output from the message stream."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gatehouse.scratch import create_scratch_folder
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sinks.keyed_table import KeyedTable
from gatehouse.sources.tables import stream_messages
from gatehouse.streaming.runner import AVAILABLE_NOW, Trigger, start_foreach_batch


class StreamJob:
    """A streaming job that appends rows and keeps its output, checkpoint and state in one folder.

    Subclasses declare the output ``schema`` and override ``transform`` for streaming
    transformations and ``finish`` for operations that are only supported on a batch.
    """

    schema: ClassVar[StructType]
    output_mode: ClassVar[str] = "append"
    # Optional date column to partition the output by.
    by_day: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.output = BatchFolder(spark, f"{folder}/output", self.schema, self.by_day)

    def transform(self, messages: DataFrame) -> DataFrame:
        raise NotImplementedError

    def finish(self, batch: DataFrame, label: str) -> None:
        self.output.append(batch, label)

    def is_done(self, label: str) -> bool:
        """Return whether the batch's final write has completed."""
        return self.output.holds(label)

    def read(self) -> DataFrame:
        """Read the output as of the last completed batch."""
        return self.output.read()

    def start(
        self, messages: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start processing a message stream, resuming from the checkpoint if there is one."""
        self.output.create()
        checkpoint_dir = f"{self.folder}/progress"
        stream = self.transform(messages)
        return start_foreach_batch(
            stream, self._handle, checkpoint_dir, trigger, self.output_mode
        )

    def _handle(self, batch: DataFrame, label: str) -> None:
        if not self.is_done(label):
            self.finish(batch, label)
        elif self.output_mode == "update":
            # A replayed batch is not rewritten, but it must still run to update the state store.
            batch.write.format("noop").mode("append").save()

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all available messages, then stop and return the output."""
        self.start(messages).awaitTermination()
        return self.read()

    @classmethod
    def over_table(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        **job_kwargs,
    ) -> DataFrame:
        """Run the job to completion on the ``login_messages`` table in ``data_dir``."""
        job = cls(spark, output_dir or create_scratch_folder(spark), **job_kwargs)
        return job.catch_up(stream_messages(spark, data_dir))


class KeyedStreamJob(StreamJob):
    """A streaming job that upserts into a ``KeyedTable`` with the given ``keys`` and ``order``."""

    keys: ClassVar[tuple[str, ...]]
    order: ClassVar[tuple[str, ...]]

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.output, self.keys, self.order)

    def finish(self, batch: DataFrame, label: str) -> None:
        self.table.upsert_unique(batch, label)

    def read(self) -> DataFrame:
        return self.table.read()
