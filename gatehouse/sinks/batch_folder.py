"""Parquet sinks with atomic batch commits.

Each batch is written to a hidden path and then renamed, so readers never see a partial batch.
This requires a single writer and atomic renames, which streaming checkpoints already rely on.
A published batch is immutable and can only be removed by the application that wrote it.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatehouse import files
from gatehouse.operators.columns import conform_schema, empty_dataframe

_BATCH_NAME_PATTERN = re.compile(
    r"(?P<sequence>\d+)_(?:add|all(?P<since>\d*))_(?P<label>.*)"
)
_DAY_COL = "day"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_DAYS = 32


def is_batch(name: str) -> bool:
    return _BATCH_NAME_PATTERN.fullmatch(name) is not None


def _parse_batch_name(batch: str) -> re.Match:
    match = _BATCH_NAME_PATTERN.fullmatch(batch.rpartition("/")[2])
    if match is None:
        raise ValueError(f"{batch} is not a batch")
    return match


def _active_batches(batches: Sequence[str]) -> list[str]:
    active = []
    for batch in batches:
        if (since := _parse_batch_name(batch)["since"]) is not None:
            active = [
                path
                for path in active
                if int(_parse_batch_name(path)["sequence"]) < int(since or 0)
            ]
        active.append(batch)
    return active


def _write_with_concurrent_writers(df: DataFrame, path: str) -> None:
    """Write each task's few date partitions with concurrent writers to avoid a sort and spill."""
    conf = df.sparkSession.conf
    previous_max_writers = conf.get(_MAX_WRITERS_SETTING)
    conf.set(_MAX_WRITERS_SETTING, _MAX_OPEN_DAYS)
    try:
        df.write.partitionBy(_DAY_COL).parquet(path)
    finally:
        conf.set(_MAX_WRITERS_SETTING, previous_max_writers)


@dataclass(frozen=True)
class BatchFolder:
    """A folder with one subfolder per batch, named ``<sequence>_<add|all[since]>_<label>``.

    An ``all`` batch supersedes all earlier batches, or those from a given sequence number onward.
    A batch whose label already exists is skipped, which makes replays idempotent. If ``by_day`` is
    set, batches are partitioned by that date column to allow partition pruning. This requires a
    shuffle unless ``gathered`` indicates that the input is already clustered by date.
    """

    spark: SparkSession
    path: str
    schema: StructType
    by_day: str | None = None

    def create(self) -> None:
        """Create the folder if needed, and fail fast if existing data has a different schema."""
        files.make_folder(self.spark, self.path)
        for batch in self.current()[-1:]:
            for name in files.list_names(self.spark, batch)[:1]:
                actual_schema = self.spark.read.parquet(f"{batch}/{name}").schema
                if actual_schema.simpleString() != self.schema.simpleString():
                    raise ValueError(
                        f"{self.path} holds other columns: {actual_schema.simpleString()}"
                    )

    def labels(self) -> list[str]:
        return [_parse_batch_name(batch)["label"] for batch in self._batches()]

    def holds(self, label: str) -> bool:
        return label in self.labels()

    def append(
        self, df: DataFrame, label: str | None = None, gathered: bool = False
    ) -> list[str]:
        """Append ``df`` as a new batch and return the paths of the active batches."""
        return _active_batches(self._publish(df, "add", label, gathered))

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        since: str | None = None,
        gathered: bool = False,
    ) -> None:
        """Replace all batches, or those from batch ``since`` onward, with ``df``.

        ``df`` may be derived from the batches it replaces. Only previously superseded batches are
        expired, so in-flight readers and replays have until the next replacement to finish.
        """
        superseded_batches = self.superseded()
        batch_type = f"all{int(_parse_batch_name(since)['sequence']) if since else ''}"
        self._publish(df, batch_type, label, gathered)
        files.remove_owned_folders(self.spark, superseded_batches)

    def current(self) -> list[str]:
        """Return the paths of the active batches, oldest first."""
        return _active_batches(self._batches())

    def superseded(self) -> list[str]:
        """Return the paths of batches that have been replaced and are no longer read."""
        batches = self._batches()
        return sorted(set(batches) - set(_active_batches(batches)))

    def expire(self) -> list[str]:
        """Remove this application's superseded batches and return those of earlier applications."""
        return files.remove_owned_folders(self.spark, self.superseded())

    def days(self, batch: str) -> dict[str, str]:
        """Map each date in a batch to its partition path."""
        names = files.list_names(self.spark, batch)
        return {name.removeprefix(f"{_DAY_COL}="): f"{batch}/{name}" for name in names}

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read all active batches, or only the given batch or partition paths."""
        paths = self.current() if paths is None else paths
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        requested_days = set(map(str, days))
        partitions = (
            item for batch in self.current() for item in self.days(batch).items()
        )
        return self.read([path for day, path in partitions if day in requested_days])

    def _batches(self) -> list[str]:
        return [
            f"{self.path}/{name}" for name in files.list_names(self.spark, self.path)
        ]

    def _publish(
        self, df: DataFrame, batch_type: str, label: str | None, gathered: bool
    ) -> list[str]:
        batches = self._batches()
        if any(_parse_batch_name(batch)["label"] == label for batch in batches):
            return batches
        df = conform_schema(df, self.schema)

        def write_batch(path: str) -> None:
            if self.by_day and gathered:
                _write_with_concurrent_writers(
                    df.withColumn(_DAY_COL, df[self.by_day]), path
                )
            elif self.by_day:
                # Rebalance to produce few files per date while still splitting skewed dates.
                rebalanced_df = df.withColumn(_DAY_COL, df[self.by_day]).hint(
                    "rebalance", _DAY_COL
                )
                rebalanced_df.write.partitionBy(_DAY_COL).parquet(path)
            else:
                df.write.parquet(path)
            if batch_type != "add" and self._batches()[-1:] != batches[-1:]:
                raise RuntimeError(f"another job wrote to {self.path} at the same time")

        sequence = int(_parse_batch_name(batches[-1])["sequence"]) + 1 if batches else 0
        batch = f"{self.path}/{sequence:010d}_{batch_type}_{label or uuid.uuid4().hex}"
        files.write_atomically(self.spark, batch, write_batch)
        return [*batches, batch]


class DailyTable:
    """A table partitioned by ``login_date``. Each write overwrites only the dates it contains."""

    def __init__(self, folder: BatchFolder):
        self.folder = replace(folder, by_day="login_date")

    def replace_dates(self, df: DataFrame, gathered: bool = False) -> None:
        self.folder.append(df, gathered=gathered)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the latest version of each date partition, pruned to ``dates`` if given."""
        latest_paths = {}
        for batch in self.folder.current():
            latest_paths |= self.folder.days(batch)
        requested_days = latest_paths if dates is None else set(map(str, dates))
        return self.folder.read(
            [path for day, path in latest_paths.items() if day in requested_days]
        )
