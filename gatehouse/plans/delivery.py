"""Publishing the archived log to the topic, reconciling the two, and republishing missing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from gatehouse.functions.fields import user_id_to_long
from gatehouse.functions.json_text import decode_json
from gatehouse.functions.times import hour_of_day
from gatehouse.operators.cleaning import validate_messages
from gatehouse.operators.messages import decode, get_header, record_to_json, to_messages
from gatehouse.operators.ordered import sum_before, with_running
from gatehouse.schemas import LONG, build_schema
from gatehouse.scratch import materialize, create_scratch_folder
from gatehouse.sinks.split import CountMismatchError, require_equal_counts
from gatehouse.sources.tables import read_log, read_messages
from gatehouse.sources.topics import LOGIN_TOPIC, FileTopic, Topic

REPAIR_TOPIC = f"{LOGIN_TOPIC}_repair"


def publish_log(log: DataFrame, topic: Topic, label: str | None = None) -> None:
    """Publish every log row, idempotently per label. Raise if message and row counts differ."""
    topic.create()
    if label not in topic.labels():
        n_published = topic.publish(
            to_messages(log, record_to_json(), "row_index"), label
        )
        require_equal_counts(read=log.count(), published=n_published)


def replay_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the whole archived log to a new topic in arrival order, and read it back."""
    topic = FileTopic(spark, f"{output_dir or create_scratch_folder(spark)}/topic")
    publish_log(read_log(spark, data_dir), topic, label="replayed")
    payload = col("msg_value").cast("string").alias("msg_json")
    return topic.read().select("topic", "partition_no", "msg_offset", payload)


def ordered_partition_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_partitions: int = 8,
) -> DataFrame:
    """Publish the log to a partitioned topic, and return each row's partition and offset.

    Messages with the same key go to the same partition in log order, so consumers can run in
    parallel and the keyed table still ends up with the latest row per key.
    """
    folder = output_dir or create_scratch_folder(spark)
    topic = FileTopic(spark, f"{folder}/topic", n_partitions=n_partitions)
    publish_log(read_log(spark, data_dir), topic, label="replayed")
    # Producer indexes are 32-bit, but log indexes may exceed that range.
    index = decode_json(col("msg_value"), build_schema(index=LONG))["index"].alias(
        "row_index"
    )
    hour = hour_of_day(col("login_time")).alias("login_hour")
    messages = validate_messages(topic.read(), columns=())
    return messages.select(index, "user_id", hour, "partition_no", "msg_offset")


def reconcile(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per index that was not delivered exactly once and unchanged.

    Messages are joined to log rows on their row index, whether or not they pass validation.
    """
    sent = (
        decode(messages, ["row_index", "user_id"])
        .where("row_index IS NOT NULL")
        # Wrap the id in a struct so that min and max do not skip null ids.
        .withColumn("user", struct(user_id_to_long(col("user_id")).alias("user_id")))
        .groupBy("row_index")
        .agg(
            count("*").alias("n_messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("user").alias("lowest_user"),
            F.max("user").alias("highest_user"),
        )
    )
    logged = log.select("row_index", struct("user_id").alias("logged_user"))
    user = col("logged_user")
    status = (
        when(user.isNull(), "unknown")
        .when(isnull("n_messages"), "missing")
        .when((col("lowest_user") != user) | (col("highest_user") != user), "altered")
        .when(col("n_messages") > 1, "repeated")
    )
    return (
        logged.join(sent, "row_index", "full")
        .select(
            "row_index",
            status.alias("status"),
            "n_messages",
            "first_offset",
            "last_offset",
        )
        .where("status IS NOT NULL")
        .fillna({"n_messages": 0})
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that were lost, duplicated or altered in transit, or never logged.

    Producers do not wait for broker acknowledgements, so only this comparison detects data loss.
    ``status`` is the first match among ``unknown`` (not in the log), ``missing``, ``altered``
    (sent with a different user id) and ``repeated``.
    """
    return reconcile(read_log(spark, data_dir), read_messages(spark, data_dir))


def find_undelivered(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``row_index`` and ``gap_no`` of each log row with no matching message.

    Consecutive undelivered rows share a gap number.
    """
    indexes = (
        decode(messages, ["row_index"]).select(col("row_index").cast("long")).distinct()
    )
    delivered = indexes.withColumn("is_delivered", lit(1))
    flagged = materialize(log.select("row_index").join(delivered, "row_index", "left"))
    numbered = with_running(
        flagged, [], ["row_index"], gap_no=sum_before(col("is_delivered"))
    )
    return numbered.where("is_delivered IS NULL").select("row_index", "gap_no")


def republish(log: DataFrame, messages: DataFrame, repair_topic: Topic) -> DataFrame:
    """Publish the undelivered log rows to an empty topic, and verify the message count per gap."""
    undelivered = materialize(find_undelivered(log, messages))
    repair_topic.create()
    repair_topic.publish(
        to_messages(
            log.join(undelivered, "row_index"),
            record_to_json(),
            "row_index",
            ["gap_no"],
        ),
        label="republished",
    )
    gaps = undelivered.groupBy("gap_no").agg(
        F.min("row_index").alias("first_index"),
        F.max("row_index").alias("last_index"),
        count("*").alias("n_rows"),
    )
    published = repair_topic.read().groupBy(get_header("gap_no", "long"))
    published = published.agg(count("*").alias("n_published"))
    report = materialize(gaps.join(published, "gap_no", "full").drop("gap_no"))
    mismatch = report.where("n_rows IS DISTINCT FROM n_published").first()
    if mismatch is not None:
        raise CountMismatchError(
            f"the repair topic does not match the gaps: {mismatch}"
        )
    return report


def republish_missing_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the log rows that never reached the topic, and return their index ranges.

    They go to a separate repair topic, since on the main topic they would overwrite later logins.
    """
    topic = FileTopic(
        spark,
        f"{output_dir or create_scratch_folder(spark)}/repair_topic",
        REPAIR_TOPIC,
    )
    return republish(read_log(spark, data_dir), read_messages(spark, data_dir), topic)
