"""Deduplication of a change history to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the entire latest row for each key by ``order``, preserving its null values.

    Nulls in ``order`` sort first. Partial aggregation runs before the shuffle, so hot keys do
    not cause skew.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(max_by(values, struct(*order)).alias("winner"))
    return latest_df.select(*keys, "winner.*").select(*df.columns)
