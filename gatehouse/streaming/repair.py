"""Repair of quarantined messages with fixable timestamp or IP address formatting errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, isnull, lit, regexp_replace, when

from gatehouse.operators.cleaning import (
    CLEANED_FIELDS,
    accepted,
    validate_records,
    filter_rejected,
    select_sink_columns,
)
from gatehouse.operators.messages import decode
from gatehouse.schemas import LOGIN_KEY
from gatehouse.scratch import materialize, create_scratch_folder
from gatehouse.sinks.login_targets import LoginTargets
from gatehouse.streaming.ingest import topic_to_login_table


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(" \t\n\x0b\f\r"))


def normalize_timestamp(text: Column) -> Column:
    """Trim whitespace, replace a ``T`` separator with a space, and ensure 1-3 fractional digits."""
    space_separated = regexp_replace(
        _trim_whitespace(text), r"\A(\d{4}-\d\d-\d\d)T", "$1 "
    )
    with_fraction = regexp_replace(space_separated, r" \d\d:\d\d:\d\d\z", "$0.000")
    return regexp_replace(with_fraction, r"(\.\d{3})\d+\z", "$1")


def normalize_address(text: Column) -> Column:
    """Trim whitespace, then strip either enclosing brackets or the port after a single colon."""
    return regexp_replace(
        _trim_whitespace(text), r"(?s)\A(?:\[(.*)\]|([^:]*):\d+)\z", "$1$2"
    )


def repair_quarantine(targets: LoginTargets) -> DataFrame:
    """Move rejects with fixable formatting into the table, and report each reject's outcome.

    Repaired rows keep their offset, so they never overwrite a later message. They are upserted
    before being removed from the quarantine, so a partially failed run is safe to retry. The
    ingest job must be stopped while this runs.
    """
    targets.create()
    quarantined = targets.quarantine.read().withColumnRenamed(
        "reject_reason", "first_reason"
    )
    normalized = decode(quarantined, CLEANED_FIELDS).withColumns(
        {
            "login_timestamp": normalize_timestamp(col("login_timestamp")),
            "ip_text": normalize_address(col("ip_text")),
        }
    )
    validated = materialize(
        select_sink_columns(validate_records(normalized), keep=["first_reason"])
    )
    targets.table.upsert(
        targets.storable(accepted(validated).withColumn("is_repaired", lit(True)))
    )
    targets.quarantine.folder.replace(filter_rejected(validated))
    repaired_columns = (
        when(isnull("reject_reason"), col(name)).alias(name)
        for name in (*LOGIN_KEY, "ip_address")
    )
    remaining_reason = col("reject_reason").alias("remaining_reason")
    return validated.select(
        "msg_offset", "first_reason", remaining_reason, *repaired_columns
    )


def repair_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the topic, then repair the timestamps and IP addresses of quarantined messages.

    Only formatting is fixed; values are never inferred. Messages that are still invalid stay
    quarantined with their ``remaining_reason``.
    """
    folder = output_dir or create_scratch_folder(spark)
    topic_to_login_table(spark, data_dir, folder)
    return repair_quarantine(LoginTargets.under(spark, folder))
