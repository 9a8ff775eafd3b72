"""The main ingest job: streams the login topic to the keyed table or a JSON archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from gatehouse import files
from gatehouse.operators.cleaning import (
    validate_messages,
    clean_records,
    select_sink_columns,
)
from gatehouse.schemas import CLEAN_COLUMNS, CLEAN_LOGIN_SCHEMA, LOGIN_KEY
from gatehouse.scratch import cached, create_scratch_folder
from gatehouse.sinks.login_targets import LoginTargets, PartitionedLoginTable
from gatehouse.sources.tables import read_table, stream_messages, stream_table
from gatehouse.streaming.runner import (
    AVAILABLE_NOW,
    BatchHandler,
    Trigger,
    every,
    get_checkpoint_stream_id,
    start_foreach_batch,
)

ARCHIVE_TRIGGER = every("10 seconds")


def start_ingest(
    messages: DataFrame,
    targets: LoginTargets,
    progress: str,
    trigger: Trigger = AVAILABLE_NOW,
    after_batch: BatchHandler | None = None,
) -> StreamingQuery:
    """Upsert a stream of messages into the keyed table and quarantine the invalid ones.

    Missing targets are created before the stream starts, so configuration errors are raised
    here. ``progress`` is the checkpoint location; restarting with it resumes the previous run.
    ``after_batch`` receives each batch's validated messages after they are written and before
    the batch is committed.
    """
    targets.create()

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch) as validated:
            targets.store(validated, label)
            if after_batch is not None:
                after_batch(validated, label)

    return start_foreach_batch(
        select_sink_columns(validate_messages(messages)), write_batch, progress, trigger
    )


def topic_to_login_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the topic and return the last login received per user and hour of day.

    The key excludes the date, so logins from different days overwrite each other in arrival order.
    The entire row with the highest offset is kept, even if its login time is older.
    """
    folder = output_dir or create_scratch_folder(spark)
    targets = LoginTargets.under(spark, folder)
    start_ingest(
        stream_messages(spark, data_dir), targets, f"{folder}/progress"
    ).awaitTermination()
    return targets.table.read().select(*CLEAN_COLUMNS, "msg_offset")


def partitioned_topic_to_login_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the keyed table from a partitioned topic, where offsets are ordered only per partition.

    For each key, the highest offset in each partition is a candidate. The last one sent is kept,
    with ties going to the highest partition, regardless of how the partitions were interleaved.
    """
    folder = output_dir or create_scratch_folder(spark)
    targets = LoginTargets.under(
        spark, folder, PartitionedLoginTable.at(spark, f"{folder}/logins")
    )
    messages = stream_table(spark, data_dir, "partitioned_messages")
    start_ingest(messages, targets, f"{folder}/progress").awaitTermination()
    return targets.table.read().select(
        *CLEAN_COLUMNS, "partition_no", "msg_offset", "sent_at"
    )


def with_change_type(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add a ``change_type`` column to the keyed table ``after`` by comparing it with ``before``."""
    values = struct(*CLEAN_COLUMNS)
    change_type = (
        when(isnull("msg_offset"), "kept")
        .when(isnull("old_values"), "inserted")
        .when(values == col("old_values"), "rewritten")
        .otherwise("updated")
    )
    previous = before.select(*LOGIN_KEY, values.alias("old_values"))
    joined = after.join(previous, list(LOGIN_KEY), "left")
    return joined.select(*after.columns, change_type.alias("change_type"))


def topic_upsert_existing_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the topic on top of ``stored_logins`` and report each key's change type.

    A key is ``inserted``, ``updated`` (new values), ``rewritten`` (same values) or ``kept``.
    """
    folder = output_dir or create_scratch_folder(spark)
    stored = read_table(spark, data_dir, "stored_logins")
    LoginTargets.under(spark, folder).adopt(stored)
    return with_change_type(stored, topic_to_login_table(spark, data_dir, folder))


def start_json_archive(
    messages: DataFrame, folder: str, progress: str, trigger: Trigger = ARCHIVE_TRIGGER
) -> StreamingQuery:
    """Append the cleaned columns of all messages, including malformed ones, to JSON Lines files.

    An archive is tied to one query. Spark's file sink would skip another query's first batches as
    replays, so an existing archive rejects a ``progress`` checkpoint that is empty or not its own.
    """
    spark = messages.sparkSession
    writers_dir = f"{folder}/_written_by"
    archive_exists = bool(files.list_names(spark, f"{folder}/_spark_metadata"))
    if archive_exists and get_checkpoint_stream_id(
        spark, progress
    ) not in files.list_names(spark, writers_dir):
        raise ValueError(f"{folder} was written with other progress than {progress}")
    writer = clean_records(validate_messages(messages)).writeStream.format("json")
    query = (
        writer.option("checkpointLocation", progress).trigger(**trigger).start(folder)
    )
    files.make_folder(spark, f"{writers_dir}/{query.id}")
    return query


def read_json_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all committed batches of an archive."""
    return spark.read.schema(CLEAN_LOGIN_SCHEMA).json(folder)


def topic_to_json_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every cleaned message as JSON, without rejecting, merging or overwriting rows.

    The archive retains the logins that the keyed table overwrites, in a portable format.
    """
    folder = output_dir or create_scratch_folder(spark)
    archive_dir = f"{folder}/archive"
    messages = stream_messages(spark, data_dir)
    start_json_archive(
        messages, archive_dir, f"{folder}/progress", AVAILABLE_NOW
    ).awaitTermination()
    return read_json_archive(spark, archive_dir)
