"""Login timestamp parsing and date parts, always in UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    weekday,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_WEEK = 168

# yyyy-MM-dd HH:mm:ss.SSS with one to three fractional digits; year 0000 is invalid.
_LOGIN_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,3}\z"


def to_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def parse_login_time(text: Column) -> Column:
    """Parse a timezone-naive login timestamp as UTC; null if the format or date is invalid."""
    return when(text.rlike(_LOGIN_TIME), concat(text, lit("Z")).try_cast("timestamp"))


def start_of_day(day: date) -> Column:
    """Return midnight UTC on the given date as a timestamp literal."""
    return lit(datetime.combine(day, time(), UTC))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counting from the Unix epoch."""
    return floor(unix_millis(timestamp) / to_millis(width))


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    return timestamp_millis(bucket * to_millis(width))


def hour_of_day(timestamp: Column) -> Column:
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")


def date_of(timestamp: Column) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def start_of_week(day: Column) -> Column:
    return date_sub(day, weekday(day))
