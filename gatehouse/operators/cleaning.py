"""Validation of login records and their conversion to the twelve clean columns.

Every step is row-wise, so batch and streaming runs produce the same rows.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from gatehouse.functions import fields
from gatehouse.functions.addresses import ip_to_long, ip_version, to_int32
from gatehouse.functions.times import hour_of_day, parse_login_time
from gatehouse.operators.columns import with_columns_evaluated_once
from gatehouse.operators.messages import decode
from gatehouse.schemas import CLEAN_COLUMNS, FIELD_COLUMNS, STRING

REJECT_REASONS = ("bad_user_id", "bad_timestamp", "bad_ip")
CHECKED_FIELDS = ("user_id", "login_timestamp", "ip_text")
UNUSED_FIELDS = ("row_index", "round_trip_ms", "region_name", "city")
CLEANED_FIELDS = tuple(name for name in FIELD_COLUMNS if name not in UNUSED_FIELDS)


def first_reason(**rules: Column) -> Column:
    """Return the name of the first rule that a row matches, or null if it matches none."""
    return coalesce(*(when(condition, reason) for reason, condition in rules.items()))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the validated rows that have no ``reject_reason``."""
    return validated_df.where("reject_reason IS NULL")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the validated rows that have a ``reject_reason``."""
    return validated_df.where("reject_reason IS NOT NULL")


def validate_records(records: DataFrame) -> DataFrame:
    """Parse the required fields and tag invalid records with a reject reason.

    Converts ``user_id`` to a number and adds ``login_time``, ``ip_version`` and
    ``reject_reason``, which is null for valid records.
    """
    parsed_cols = {
        "login_time": parse_login_time(col("login_timestamp")),
        "ip_version": ip_version(col("ip_text")),
    }
    if records.schema["user_id"].dataType == STRING:
        parsed_cols["user_id"] = fields.user_id_to_long(col("user_id"))
    reason = first_reason(
        bad_user_id=isnull("user_id"),
        bad_timestamp=isnull("login_time"),
        bad_ip=isnull("ip_version"),
    )
    return with_columns_evaluated_once(records, **parsed_cols).withColumn(
        "reject_reason", reason
    )


def validate_messages(
    messages: DataFrame, columns: Collection[str] = CLEANED_FIELDS
) -> DataFrame:
    """Decode ``columns`` and the required fields, then apply ``validate_records``."""
    return validate_records(decode(messages, {*CHECKED_FIELDS, *columns}))


def accepted_messages(
    messages: DataFrame, columns: Collection[str] = CLEANED_FIELDS
) -> DataFrame:
    """Return the valid messages, with ``columns`` decoded and no defaults applied yet."""
    return accepted(validate_messages(messages, columns))


def clean_records(
    validated_df: DataFrame,
    keep: Collection[str | Column] = (),
    flag_defaults: Mapping[str, bool] = fields.FLAG_DEFAULTS,
) -> DataFrame:
    """Project validated records to the twelve clean columns, then ``keep``. No rows are dropped."""
    derived_cols = {
        name: fields.flag_or_default(name, flag_defaults.get(name))
        for name in fields.FLAG_DEFAULTS
    }
    derived_cols |= {
        "login_hour": hour_of_day(col("login_time")),
        "ip_address": to_int32(ip_to_long(col("ip_text"), col("ip_version"))),
        "is_account_takeover": fields.flag_to_int(derived_cols["is_account_takeover"]),
        "browser_name": fields.browser_name(),
        "os_name": fields.os_name(),
    }
    columns = (
        derived_cols[name].alias(name) if name in derived_cols else name
        for name in CLEAN_COLUMNS
    )
    return validated_df.select(*columns, *keep)


def select_sink_columns(
    validated_df: DataFrame, keep: Collection[str] = ()
) -> DataFrame:
    """Project validated messages to the columns stored in the keyed table and the quarantine.

    Only rejected messages keep their payload, so the result is small enough to cache.
    """
    payload = when(isnotnull("reject_reason"), col("msg_value")).alias("msg_value")
    envelope_cols = ("msg_offset", "partition_no", "sent_at", "reject_reason", payload)
    return clean_records(validated_df, keep=(*envelope_cols, *keep))
