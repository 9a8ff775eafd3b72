"""Frequency counts and lookups for the string labels of categorical features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length

from gatehouse.operators.columns import explode_alternatives
from gatehouse.operators.skew import HotKeys

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 64
_LABEL_COL = "_label"


def count_labels(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Compute ``n_rows`` for each ``feature`` and non-null string ``label`` in a single pass."""
    labels = (
        {"feature": lit(name), "label": label} for name, label in features.items()
    )
    labelled = df.select(explode_alternatives(*labels)).where("label IS NOT NULL")
    return labelled.groupBy("feature", "label").agg(F.count("*").alias("n_rows"))


class LabelLookup:
    """A materialized lookup table with one ``value`` per ``feature`` and string ``label``.

    The size of each feature's entries is estimated. Those within ``broadcast_threshold_bytes``
    use a broadcast join; larger ones use a shuffle join with the hot labels salted.
    """

    def __init__(
        self,
        entries: DataFrame,
        value: str,
        broadcast_threshold_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self._entries = entries
        self._value = value
        sizes = entries.groupBy("feature").agg(
            F.count("*"), F.sum(octet_length("label") + _BYTES_PER_ENTRY)
        )
        self._sizes = {
            feature: (count, size) for feature, count, size in sizes.collect()
        }
        self._broadcast_bytes = broadcast_threshold_bytes

    def n_labels(self, feature: str) -> int:
        return self._sizes.get(feature, (0, 0))[0]

    def attach(
        self, df: DataFrame, features: Mapping[str, Column], spread_by: Sequence[str]
    ) -> DataFrame:
        """Add ``<feature>_<value>`` for each feature; null where a row's label has no entry."""
        result = df
        for feature, label in features.items():
            lookup_df = self._entries.where(col("feature") == feature).select(
                col("label").alias(_LABEL_COL),
                col(self._value).alias(f"{feature}_{self._value}"),
            )
            result = result.withColumn(_LABEL_COL, label)
            if self._sizes.get(feature, (0, 0))[1] <= self._broadcast_bytes:
                result = result.join(broadcast(lookup_df), _LABEL_COL, "left")
            else:
                hot_keys = HotKeys.find(df.select(label.alias(_LABEL_COL)), _LABEL_COL)
                result = hot_keys.join(result, lookup_df, spread_by, "left")
        return result.drop(_LABEL_COL)
