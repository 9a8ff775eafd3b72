"""Log archive maintenance: merging new exports and writing the date-partitioned login history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from gatehouse.functions.fields import FLAG_DEFAULTS
from gatehouse.operators.cleaning import accepted, first_reason, filter_rejected
from gatehouse.operators.columns import conform_schema
from gatehouse.operators.csv_records import parse_lines
from gatehouse.operators.latest import latest_per_key
from gatehouse.operators.log_rows import with_login_time
from gatehouse.operators.skew import HotKeys
from gatehouse.schemas import DATE, FIELD_COLUMNS, LOG_RECORD_SCHEMA, LONG, build_schema
from gatehouse.scratch import materialize, create_scratch_folder, write_and_read
from gatehouse.sinks.batch_folder import BatchFolder, DailyTable
from gatehouse.sinks.erased import ErasedAccounts
from gatehouse.sinks.keyed_table import KeyedTable
from gatehouse.sinks.login_targets import log_quarantine
from gatehouse.sinks.split import write_by_outcome
from gatehouse.sources.tables import read_log, read_table

_ATTEMPT_ORDER = ("login_timestamp", "user_id", "ip_text")


def merge_export(log: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Upsert the export's records into the log by ``row_index`` and write it to ``folder/log``.

    For duplicate indexes, the last line is kept. Malformed lines and records without an index
    are quarantined in ``folder/csv``. The merged log is returned with a ``change_type`` column,
    which is not persisted so that merging the same export is idempotent.
    """
    reject_reason = coalesce(
        "reject_reason", first_reason(no_index=isnull("row_index"))
    )
    records = write_by_outcome(
        parse_lines(lines).withColumn("reject_reason", reject_reason), f"{folder}/csv"
    )
    records = accepted(records).select("line_id", *FIELD_COLUMNS)
    upserts = latest_per_key(records, ["row_index"], ["line_id"])
    upserts = materialize(conform_schema(upserts, LOG_RECORD_SCHEMA))
    unchanged = log.join(upserts.select("row_index"), "row_index", "left_anti")
    merged = write_and_read(unchanged.unionByName(upserts), f"{folder}/log")

    flags = struct(*FLAG_DEFAULTS)
    change_type = (
        when(isnull("old_flags"), "inserted")
        .when(flags == col("old_flags"), "rewritten")
        .otherwise("relabelled")
    )
    # Semi-join to the replaced rows first to avoid shuffling the log when the export is small.
    replaced = log.join(upserts.select("row_index"), "row_index", "left_semi")
    old_flags = replaced.select("row_index", flags.alias("old_flags"))
    with_old_flags = upserts.join(old_flags, "row_index", "left")
    changes = with_old_flags.select("row_index", change_type.alias("change_type"))
    return merged.join(changes, "row_index", "left").fillna({"change_type": "kept"})


def csv_merge_into_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the CSV export and its corrected labels into the log.

    Labels are often corrected after the fact, and models should train on the corrected ones. Each
    row is marked ``inserted``, ``relabelled``, ``rewritten`` (with the same flags) or ``kept``.
    """
    lines = read_table(spark, data_dir, "login_csv_lines")
    merged = merge_export(
        read_log(spark, data_dir), lines, output_dir or create_scratch_folder(spark)
    )
    return merged.select(
        "row_index", "user_id", "login_timestamp", *FLAG_DEFAULTS, "change_type"
    )


def login_history(spark: SparkSession, folder: str) -> DailyTable:
    """Return the table of deduplicated attempts; ``n_copies`` counts occurrences in the log."""
    schema = build_schema(LOG_RECORD_SCHEMA, n_copies=LONG, login_date=DATE)
    return DailyTable(BatchFolder(spark, f"{folder}/history", schema))


def history_quarantine(spark: SparkSession, folder: str) -> KeyedTable:
    return log_quarantine(spark, f"{folder}/quarantine")


def _merge_duplicates(df: DataFrame) -> DataFrame:
    dedup_cols = [name for name in FIELD_COLUMNS if name != "row_index"]
    return df.groupBy("login_date", *dedup_cols).agg(
        F.min("row_index").alias("row_index"), F.sum("n_copies").alias("n_copies")
    )


def _deduplicate_and_partition_by_date(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate attempts and cluster each date into a small number of partitions.

    A single range repartition on time co-locates duplicates, clusters dates and splits large ones.
    Hot keys are pre-aggregated map-side so that their duplicates do not skew a partition.
    """
    df = df.select("login_date", *FIELD_COLUMNS, lit(1).alias("n_copies"))
    if hot_keys.n_hot_rows:
        df = df.where(~hot_keys.is_hot()).unionByName(
            _merge_duplicates(df.where(hot_keys.is_hot()))
        )
    return _merge_duplicates(
        df.repartitionByRange(*hot_keys.width, "login_date", *_ATTEMPT_ORDER)
    )


def write_history(log: DataFrame, folder: str) -> DailyTable:
    """Overwrite only the history partitions whose login dates occur in ``log``.

    Rows that differ only in ``row_index`` are deduplicated, keeping the lowest index. Rows without
    an account or a valid timestamp are quarantined, and erased accounts are excluded.
    """
    spark = log.sparkSession
    reject_reason = first_reason(
        bad_user_id=isnull("user_id"), bad_timestamp=isnull("login_time")
    )
    log = ErasedAccounts(spark, folder).without(log)
    hot_keys = HotKeys.find(log, *_ATTEMPT_ORDER, bounded=True)
    validated = with_login_time(log).withColumn("reject_reason", reject_reason)
    history_quarantine(spark, folder).upsert_unique(filter_rejected(validated))

    history = login_history(spark, folder)
    history.replace_dates(
        _deduplicate_and_partition_by_date(accepted(validated), hot_keys), gathered=True
    )
    return history


def login_history_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the full history, which the keyed table does not retain, and summarise it by date.

    Late-arriving rows are assigned to their login date, and duplicate attempts are stored once.
    """
    history = write_history(
        read_log(spark, data_dir), output_dir or create_scratch_folder(spark)
    ).read()
    return history.groupBy("login_date").agg(
        count("*").alias("n_attempts"),
        count_distinct("user_id").alias("n_users"),
        F.min("row_index").alias("first_index"),
        F.max("row_index").alias("last_index"),
        F.sum(col("n_copies") - 1).alias("n_repeats_dropped"),
    )
