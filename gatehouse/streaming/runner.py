"""Helpers for starting streaming queries with exactly-once batch writes."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gatehouse import files
from gatehouse.scratch import scratch_scope
from gatehouse.sources.file_streams import OrderedFiles

Trigger = Mapping[str, object]
BatchHandler = Callable[[DataFrame, str], None]

# Process all available data, in as many batches as the source's rate limits require, then stop.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})


def every(interval: str) -> Trigger:
    """Return a processing-time trigger with the given interval, such as ``"10 seconds"``."""
    return {"processingTime": interval}


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch, label)`` for every micro-batch, checkpointing to ``checkpoint_dir``.

    A batch replayed after a restart keeps its label, so sinks can skip it. Queries with different
    checkpoints never share a label, so they cannot overwrite each other's rows. Scratch tables
    created for a batch are deleted when it ends.
    """
    stream_id: Future[str] = Future()

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, f"{stream_id.result()}-{batch_id}")

    writer = stream.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    stream_id.set_result(str(query.id))
    return query


def start_ordered_foreach_batch(
    source: DataFrame | OrderedFiles,
    handler: BatchHandler,
    get_committed_labels: Callable[[], list[str]],
    checkpoint_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Like ``start_foreach_batch``, for an already ordered stream or files that need ordering.

    Files are processed in ascending steps. Each step's label ends with its upper bound, so a
    restart can resume from the labels that the sink has committed.
    """
    if isinstance(source, DataFrame):
        return start_foreach_batch(source, handler, checkpoint_dir, trigger)

    def handle_steps(arrivals: DataFrame, label: str) -> None:
        label_parts = (
            committed.partition("-to") for committed in get_committed_labels()
        )
        last_committed = max(
            (int(bound) for prefix, _, bound in label_parts if prefix == label),
            default=None,
        )
        for upper_bound, step_df in source.steps(arrivals, last_committed):
            with scratch_scope():
                handler(step_df, f"{label}-to{upper_bound}")

    return start_foreach_batch(source.arrivals(), handle_steps, checkpoint_dir, trigger)


def get_checkpoint_stream_id(spark: SparkSession, checkpoint_dir: str) -> str | None:
    """Return the query ID stored in ``checkpoint_dir``, or None if it has no recorded batches."""
    if not files.list_names(spark, f"{checkpoint_dir}/offsets"):
        return None
    return spark.read.json(f"{checkpoint_dir}/metadata", "id string").first().id
