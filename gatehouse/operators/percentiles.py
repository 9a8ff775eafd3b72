"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, least, when

from gatehouse.operators.ordered import sum_after, sum_before, with_running
from gatehouse.scratch import materialize


def _percentile(percent: int) -> Column:
    """Linearly interpolate a percentile from a histogram with cumulative counts."""
    n_below = col("n_below")
    n_in_bin = col("n_measured")
    position = (n_below + n_in_bin + col("n_above") - 1) * percent / 100

    def value_at(rank: Column) -> Column:
        return F.max(
            when((n_below <= rank) & (rank < n_below + n_in_bin), col("delay"))
        )

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return least(lower + (upper - lower) * F.max(position % 1), upper)


def delay_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    delay_ms: Column,
    percents: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute ``n_attempts``, ``n_measured``, each ``p<percent>_ms`` and ``max_ms`` per group.

    Rows with a null delay count only toward ``n_attempts``. Uses a distributed histogram because
    Spark's exact ``percentile`` would hold all of a group's values in one task's memory.
    """
    histogram = materialize(
        df.withColumn("delay", delay_ms.cast("double"))
        .groupBy(*group_cols, "delay")
        .agg(count("*").alias("n_attempts"), count("delay").alias("n_measured"))
    )
    n_measured = col("n_measured")
    cumulative = with_running(
        histogram,
        group_cols,
        ["delay"],
        n_below=sum_before(n_measured),
        n_above=sum_after(n_measured),
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("n_attempts").alias("n_attempts"),
        F.sum(n_measured).alias("n_measured"),
        *(_percentile(percent).alias(f"p{percent}_ms") for percent in percents),
        F.max("delay").alias("max_ms"),
    )
