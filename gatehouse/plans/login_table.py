"""Batch maintenance of the keyed login table: backfill and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gatehouse.functions.times import hour_of_day
from gatehouse.operators.cleaning import (
    accepted,
    accepted_messages,
    validate_records,
    clean_records,
    filter_rejected,
)
from gatehouse.operators.latest import latest_per_key
from gatehouse.operators.ordered import (
    OrderedGroups,
    count_before,
    max_before,
    min_after,
    sum_after,
)
from gatehouse.schemas import CLEAN_COLUMNS, LOGIN_KEY, VALUE_COLUMNS
from gatehouse.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_and_read,
)
from gatehouse.sinks.login_targets import LoginTargets
from gatehouse.sources.tables import read_log, read_messages


def latest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyed table's expected contents from the topic in one query, without writing."""
    logins = clean_records(
        accepted_messages(read_messages(spark, data_dir)), keep=["msg_offset"]
    )
    return latest_per_key(logins, LOGIN_KEY, ["msg_offset"])


def backfill(log: DataFrame, targets: LoginTargets) -> None:
    """Upsert valid log rows into the keyed table, and quarantine the invalid ones.

    The highest ``row_index`` per key is kept, but never overwrites a row from a message. The
    backfill is therefore idempotent, and safe to run before or after the table goes live.
    """
    targets.create()
    # Give each reject a unique key, so one pass deduplicates valid rows and retains all rejects.
    keyed = validate_records(log).withColumns(
        {
            "login_hour": hour_of_day(col("login_time")),
            "reject_no": when(isnotnull("reject_reason"), col("row_index")),
        }
    )
    with scratch_scope():
        deduped = materialize(
            latest_per_key(keyed, [*LOGIN_KEY, "reject_no"], ["row_index"])
        )
        targets.table.upsert_unique(
            targets.storable(clean_records(accepted(deduped), keep=["row_index"]))
        )
        targets.log_quarantine.upsert_unique(
            targets.erased.without(filter_rejected(deduped))
        )


def log_backfill_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the keyed table from the archived log without replaying it through the topic.

    Use it to bootstrap a new table, for example after a cleaning rule changes. Ingestion can then
    continue into the same table.
    """
    targets = LoginTargets.under(spark, output_dir or create_scratch_folder(spark))
    backfill(read_log(spark, data_dir), targets)
    return targets.table.read().select(*CLEAN_COLUMNS, "row_index")


def compare_latest_records(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the keys whose latest record differs between the log and the topic."""

    def get_latest_records(
        valid_rows: DataFrame, order_col: str, struct_name: str
    ) -> DataFrame:
        latest = latest_per_key(
            clean_records(valid_rows, keep=[order_col]), LOGIN_KEY, [order_col]
        )
        return latest.select(
            *LOGIN_KEY, order_col, struct(*VALUE_COLUMNS).alias(struct_name)
        )

    logged = get_latest_records(accepted(validate_records(log)), "row_index", "logged")
    sent = get_latest_records(accepted_messages(messages), "msg_offset", "sent")
    mismatched_cols = (
        when(~col("logged")[name].eqNullSafe(col("sent")[name]), name)
        for name in VALUE_COLUMNS
    )
    is_different = col("logged") != col("sent")
    status = (
        when(isnull("sent"), "only_in_log")
        .when(isnull("logged"), "only_in_topic")
        .when(is_different, "different")
    )
    compared = logged.join(sent, list(LOGIN_KEY), "full").select(
        *LOGIN_KEY,
        status.alias("status"),
        when(is_different, concat_ws(",", *mismatched_cols)).alias("different_columns"),
        "row_index",
        "msg_offset",
    )
    return compared.where("status IS NOT NULL")


def backfill_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what would change if a backfill replaced the table built from the topic.

    Run it before the cutover. Each key that would be added, removed or updated is listed with its
    latest row index and message offset. Updated keys also list the columns that differ.
    """
    return compare_latest_records(
        read_log(spark, data_dir), read_messages(spark, data_dir)
    )


def build_row_versions(messages: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per run of a key's messages with the same clean values."""
    logins = materialize(
        clean_records(accepted_messages(messages), keep=["msg_offset"])
    )
    values = struct(*VALUE_COLUMNS)
    ordered = OrderedGroups.of(logins, LOGIN_KEY, ["msg_offset"])
    changes = ordered.with_running(
        previous=max_before(struct("msg_offset", values.alias("values"))),
        n_later=sum_after(lit(1)),
    ).where(~values.eqNullSafe(col("previous.values")))
    versions = changes.with_running(
        n_earlier=count_before(), following=min_after(struct("msg_offset", "n_later"))
    )
    n_later = col("n_later")
    return versions.rows.select(
        *CLEAN_COLUMNS,
        (col("n_earlier") + 1).alias("version_no"),
        col("msg_offset").alias("from_offset"),
        col("following.msg_offset").alias("to_offset"),
        coalesce(n_later - col("following.n_later"), n_later + 1).alias("n_messages"),
    )


def table_as_of(versions: DataFrame, offset: int) -> DataFrame:
    """Return a snapshot of the keyed table just after the message at ``offset`` was applied."""
    not_superseded = isnull("to_offset") | (col("to_offset") > offset)
    current = versions.where((col("from_offset") <= offset) & not_superseded)
    return current.select(*CLEAN_COLUMNS)


def login_table_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each keyed row, with the offset range it was valid for.

    The keyed table keeps no history. ``table_as_of`` uses these rows to rebuild it at any offset.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/versions"
    return write_and_read(build_row_versions(read_messages(spark, data_dir)), path)
