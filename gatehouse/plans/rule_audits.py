"""Audits of the cleaning rules, listing each distinct raw value in the topic with its result.

Run one before changing a rule, or to trace an unexpected stored value back to its raw input.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gatehouse.functions import fields
from gatehouse.functions.addresses import ip_to_long, to_int32
from gatehouse.functions.times import hour_of_day, parse_login_time
from gatehouse.operators.messages import decode
from gatehouse.sources.tables import read_messages


def audit_rules(
    messages: DataFrame, raw_fields: Collection[str], **results: Column
) -> DataFrame:
    """Return each combination of ``raw_fields`` with its ``results``, count and first offset."""
    value_counts = (
        decode(messages, raw_fields)
        .groupBy(*raw_fields)
        .agg(count("*").alias("n_messages"), F.min("msg_offset").alias("first_offset"))
    )
    return value_counts.withColumns(results).select(
        *raw_fields, *results, "n_messages", "first_offset"
    )


def audit_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw user id with its 64-bit integer value, or null if it cannot be parsed."""
    parsed_id = fields.user_id_to_long(col("user_id"))
    return audit_rules(
        read_messages(spark, data_dir), ["user_id"], user_number=parsed_id
    )


def audit_login_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp with its hour of the day, or null if it is invalid."""
    hour = hour_of_day(parse_login_time(col("login_timestamp")))
    return audit_rules(
        read_messages(spark, data_dir), ["login_timestamp"], login_hour=hour
    )


def audit_address_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw IP address with its integer value, or null if it is invalid or too large."""
    ip_number = ip_to_long(col("ip_text"))
    return audit_rules(read_messages(spark, data_dir), ["ip_text"], ip_number=ip_number)


def audit_stored_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw IP address with the signed 32-bit value stored in the keyed table."""
    stored_ip = to_int32(ip_to_long(col("ip_text")))
    return audit_rules(
        read_messages(spark, data_dir), ["ip_text"], ip_address=stored_ip
    )


def audit_browser_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw browser string with the single-word name extracted from it."""
    messages = read_messages(spark, data_dir)
    return audit_rules(
        messages, ["browser_and_version"], browser_name=fields.browser_name()
    )


def audit_os_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw operating system string with the single-word name extracted from it."""
    return audit_rules(
        read_messages(spark, data_dir), ["os_and_version"], os_name=fields.os_name()
    )


def audit_flag_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of the three flags as 1, 0 or null, before defaults are applied."""
    int_flags = {
        f"{name}_number": fields.flag_to_int(col(name)) for name in fields.FLAG_DEFAULTS
    }
    return audit_rules(
        read_messages(spark, data_dir), fields.FLAG_DEFAULTS, **int_flags
    )


def audit_flag_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of the three flags with its values after defaults replace nulls."""
    filled = {
        f"{name}_filled": fields.flag_or_default(name) for name in fields.FLAG_DEFAULTS
    }
    return audit_rules(read_messages(spark, data_dir), fields.FLAG_DEFAULTS, **filled)
