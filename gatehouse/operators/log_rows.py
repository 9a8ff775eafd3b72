"""Common filters on the archived log, used as inputs to reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from gatehouse.functions.addresses import ip_version
from gatehouse.functions.fields import is_successful_login
from gatehouse.functions.times import date_of, parse_login_time
from gatehouse.operators.columns import with_columns_evaluated_once


def with_login_time(log: DataFrame) -> DataFrame:
    """Add ``login_time`` and ``login_date``, null where the timestamp is invalid."""
    parsed_df = with_columns_evaluated_once(
        log, login_time=parse_login_time(col("login_timestamp"))
    )
    return parsed_df.withColumn("login_date", date_of(col("login_time")))


def filter_valid_login_times(log: DataFrame) -> DataFrame:
    """Return the rows with a valid login time."""
    return with_login_time(log).where("login_time IS NOT NULL")


def account_attempts(log: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``user_id`` and a valid login time."""
    return filter_valid_login_times(log.where("user_id IS NOT NULL"))


def successful_logins(log: DataFrame) -> DataFrame:
    """Return the account attempts that succeeded or have a missing outcome."""
    return account_attempts(log.where(is_successful_login()))


def addressed_attempts(log: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``user_id`` and a valid IP, regardless of timestamp."""
    return log.where(isnotnull("user_id") & ip_version(col("ip_text")).isNotNull())
