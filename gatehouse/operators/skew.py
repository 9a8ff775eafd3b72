"""Hot key detection and salted joins for skewed data.

One account or address can hold a third of all logins. Adaptive query execution (AQE) splits such
a key in some joins, but not in one that feeds or follows an aggregation, and never in a window.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

# A task can sort or group this many rows in memory, with headroom for several times as many.
ROWS_PER_TASK = 2**18

# Enough hash buckets per task that few ordinary keys collide with a hot key.
_BUCKETS_PER_TASK = 32
# Splits are hash-partitioned across tasks, so several small ones balance better than one large one.
_PARTS_PER_TASK = 8
# When the task count depends on the row count, allocate buckets for at least this many tasks.
_MIN_TASKS_MEASURED = 512
_SALT_COL = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def _hash_bucket(keys: Sequence[str], n_buckets: int) -> Column:
    return pmod(xxhash64(struct(*keys)), lit(n_buckets))


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets of the key columns ``on`` that exceed the average row count per task.

    Which keys count as hot affects only how work is distributed, never the result.
    """

    on: tuple[str, ...]
    n_rows: int
    n_tasks: int
    n_buckets: int
    bucket_sizes: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, *on: str, bounded: bool = False) -> HotKeys:
        """Detect hot buckets in one pass, collecting only the largest row counts to the driver.

        With ``bounded``, ``n_tasks`` is raised above the session's shuffle partition count as
        needed to average at most ``ROWS_PER_TASK`` rows per task.
        """
        n_tasks = get_shuffle_partitions(df.sparkSession)
        n_assumed_tasks = max(n_tasks, _MIN_TASKS_MEASURED) if bounded else n_tasks
        n_buckets = n_assumed_tasks * _BUCKETS_PER_TASK
        counts = (
            df.select(_hash_bucket(on, n_buckets).alias("bucket"))
            .rollup("bucket")
            .count()
        )
        sizes = dict(counts.orderBy(desc("count")).take(n_assumed_tasks + 1))
        n_rows = sizes.pop(None, 0)
        if bounded:
            n_tasks = max(n_tasks, math.ceil(n_rows / ROWS_PER_TASK))
        hot_buckets = {
            bucket: size
            for bucket, size in sizes.items()
            if size > max(n_rows / n_tasks, 1)
        }
        return cls(on, n_rows, n_tasks, n_buckets, hot_buckets)

    def renamed(self, *on: str) -> HotKeys:
        """Return a copy with different key column names."""
        return replace(self, on=on)

    @property
    def n_hot_rows(self) -> int:
        return sum(self.bucket_sizes.values())

    @property
    def width(self) -> tuple[int, ...]:
        """The partition count argument for a repartition, or ``()`` if all rows fit in one task.

        Without an explicit count, AQE coalesces partitions based on their compressed size.
        """
        return (self.n_tasks,) if self.n_rows > ROWS_PER_TASK else ()

    def is_hot(self) -> Column:
        """Return whether a row's key hashes to a hot bucket."""
        return _hash_bucket(self.on, self.n_buckets).isin(*self.bucket_sizes)

    def n_parts(self, n_rows: int) -> int:
        """Return the number of splits to use for ``n_rows`` rows."""
        return min(
            math.ceil(n_rows * self.n_tasks * _PARTS_PER_TASK / self.n_rows), n_rows
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner or left join, salting the hot keys of ``left`` to spread them across tasks.

        The salt is a hash of ``spread_by``, so a retried task sees the same rows. Only rows of
        ``right`` with a hot key are replicated. Falls back to a plain join without hot keys.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be of kind {how!r}")
        if not self.bucket_sizes:
            return left.join(right, list(self.on), how)
        salt_counts = {
            bucket: self.n_parts(size) for bucket, size in self.bucket_sizes.items()
        }
        lookup = map_from_arrays(
            lit(list(salt_counts)), lit(list(salt_counts.values()))
        )
        n_salts = when(
            self.is_hot(), lookup[_hash_bucket(self.on, self.n_buckets)]
        ).otherwise(1)
        salted = left.withColumn(_SALT_COL, pmod(F.hash(*spread_by), n_salts))
        replicated = right.withColumn(_SALT_COL, explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [*self.on, _SALT_COL], how).drop(_SALT_COL)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Detect hot keys in ``left`` and run a salted join. ``left`` should be cheap to read twice."""
    return HotKeys.find(left, *on).join(left, right, spread_by, how)
