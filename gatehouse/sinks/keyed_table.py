"""Merge-on-read upserts on plain Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse import files
from gatehouse.operators.columns import conform_schema
from gatehouse.operators.latest import latest_per_key
from gatehouse.sinks.batch_folder import BatchFolder


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the latest upserted row per key, as ranked by ``order``.

    ``order`` is a tuple of SQL expressions. Precedence depends only on row values, so duplicate
    and out-of-order batches are safe: an incoming row takes effect only if it ranks above the
    stored row.

    An upsert writes only its own keys, and readers deduplicate across batches. Compaction runs
    once there are more than ``merge_every`` batches. A batch larger than ``small_bytes`` is skipped
    until later batches add up to its size, so small upserts never rewrite a large table.
    """

    folder: BatchFolder
    keys: tuple[str, ...]
    order: tuple[str, ...]
    merge_every: int = 24
    small_bytes: int = 2**27

    def create(self) -> None:
        self.folder.create()

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Deduplicate ``df`` by key and upsert the result."""
        self.upsert_unique(self.winners(conform_schema(df, self.folder.schema)), label)

    def upsert_unique(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows whose keys are known to be unique, skipping the deduplication shuffle."""
        batches = self.folder.append(df, label)
        if len(batches) > self.merge_every:
            sizes = [
                files.get_size_bytes(self.folder.spark, batch) for batch in batches
            ]
            while len(sizes) > 2 and sizes[0] > max(self.small_bytes, sum(sizes[1:])):
                del sizes[0], batches[0]
            self.folder.replace(
                self.winners(self.folder.read(batches)), since=batches[0]
            )

    def winners(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key from any DataFrame with this table's columns."""
        return latest_per_key(df, self.keys, [F.expr(expr) for expr in self.order])

    def read(self) -> DataFrame:
        """Read the table, deduplicating the large base batch only for keys in later batches."""
        batches = self.folder.current()
        base_df = self.folder.read(batches[:1])
        updates_df = self.folder.read(batches[1:])
        if len(batches) < 2:
            return base_df
        join_condition = [
            base_df[name].eqNullSafe(updates_df[name]) for name in self.keys
        ]
        candidates_df = base_df.join(updates_df, join_condition, "left_semi").union(
            updates_df
        )
        return base_df.join(updates_df, join_condition, "left_anti").union(
            self.winners(candidates_df)
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching ``keys_df``, which contains a subset of the key columns.

        If the folder is partitioned by day, ``keys_df`` must include the date column for pruning.
        """
        keys_df = keys_df.distinct()
        day_col = self.folder.by_day
        if day_col is None:
            df = self.folder.read()
        else:
            day_rows = keys_df.select(day_col).distinct().collect()
            df = self.folder.read_days([row[day_col] for row in day_rows])
        return self.winners(df.join(keys_df, keys_df.columns, "left_semi"))

    def compact(self) -> None:
        """Compact all batches into one, which can be read without a shuffle."""
        if len(self.folder.current()) > 1:
            self.folder.replace(self.winners(self.folder.read()))
