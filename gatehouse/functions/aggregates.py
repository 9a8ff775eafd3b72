"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def most_frequent(value: Column, n_rows: Column) -> Column:
    """Return the non-null mode from per-value row counts, breaking ties by lowest value."""
    candidate = struct((-n_rows).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull() & (n_rows > 0), candidate))["value"]


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching the condition, returning 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0))
