"""Forecast hourly login traffic for topic and cluster capacity planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    median,
    pmod,
    sequence,
    when,
)

from gatehouse.functions.times import (
    HOUR,
    HOURS_PER_WEEK,
    date_of,
    start_of_day,
    time_bucket,
    time_bucket_start,
)
from gatehouse.models.training import HELD_OUT_FROM
from gatehouse.operators.log_rows import filter_valid_login_times
from gatehouse.scratch import materialize
from gatehouse.sources.tables import read_log


def forecast_traffic(
    log: DataFrame, start: date = HELD_OUT_FROM, weeks_ahead: int = 2
) -> DataFrame:
    """Forecast hourly logins from ``start`` using earlier data, alongside the actual counts.

    Each forecast averages two historical medians: one for the same hour of the week, and a more
    stable one for the same hour across all weekdays or all weekend days. Medians make the
    forecast robust to past attack spikes. The full history is used, except for weeks with no
    logins, which are treated as gaps in the log.
    """
    origin = time_bucket(start_of_day(start), HOUR)
    hour = col("hour")
    count = col("count")
    hours_since_start = (time_bucket(col("login_time"), HOUR) - origin).alias("hour")
    counts = materialize(
        filter_valid_login_times(log).groupBy(hours_since_start).count()
    )
    first_hour = counts.agg(F.min(hour)).first()[0]
    logged_weeks = counts.select(floor(hour / HOURS_PER_WEEK)).where(hour < 0)
    weeks = log.sparkSession.range(-1, weeks_ahead).union(logged_weeks).distinct()
    week_start = col("id") * HOURS_PER_WEEK
    calendar = weeks.select(
        explode(sequence(week_start, week_start + HOURS_PER_WEEK - 1))
    )
    series = calendar.toDF("hour").join(counts, "hour", "left").fillna(0)
    series = series.withColumn("hour_start", time_bucket_start(origin + hour, HOUR))

    hour_of_day = pmod(hour, lit(24))
    weekday = F.weekday(date_of(col("hour_start")))
    weekday_window = Window.partitionBy(hour_of_day, weekday)
    day_type_window = Window.partitionBy(hour_of_day, weekday >= 5)
    # Treat hours before the start of the log as missing rather than zero.
    history = when(hour.between(lit(first_hour), -1), count)
    last_week = when(hour.between(-HOURS_PER_WEEK, -1), count)
    forecast = (
        median(history).over(weekday_window) + median(history).over(day_type_window)
    ) / 2
    return series.select(
        "hour_start",
        count.alias("n_actual"),
        F.max(last_week).over(weekday_window).alias("n_last_week"),
        coalesce(forecast, lit(0.0)).alias("forecast"),
    ).where(col("hour_start") >= start_of_day(start))


def login_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of hourly forecasts, with actuals and the last training week's counts."""
    return forecast_traffic(read_log(spark, data_dir))
