"""Streaming file sources with bounded micro-batch sizes."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gatehouse import files

# Input bytes per core in a batch: enough to use every core, small enough to cache and retry.
BATCH_BYTES_PER_CORE = 512 * 2**20

# By default, Spark silently skips files over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_MARKS_PER_FILE = 8


def _batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def file_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return an oldest-first reader, limited by ``files_per_batch`` or else by bytes per core."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _batch_bytes(spark))


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def _stream(reader: DataStreamReader, spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # The file source only accepts a directory or a glob, so wrap a single file name in a glob.
    parent, separator, name = path.rpartition("/")
    pattern = f"{parent}{separator}{{{name}}}" if files.is_file(spark, path) else path
    return reader.parquet(pattern, recursiveFileLookup=True)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory tree, failing fast if the path does not exist."""
    return _stream(file_reader(spark, files_per_batch).schema(schema), spark, path)


@dataclass(frozen=True)
class OrderedFiles:
    """A Parquet source whose rows must be processed by ascending sequence column ``order``.

    Files written together have no defined order, so ``arrivals`` discovers all pending files and
    ``steps`` splits their rows into sequence ranges of roughly one batch each.
    """

    spark: SparkSession
    path: str
    schema: StructType
    order: str
    files_per_batch: int | None = None

    def arrivals(self) -> DataFrame:
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE).schema(
            self.schema
        )
        stream_df = _stream(reader, self.spark, self.path)
        return stream_df.select(
            "_metadata.file_path", "_metadata.file_size", self.order
        )

    def steps(
        self, pending_df: DataFrame, last_processed: int | None
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield (upper bound, rows) per range after ``last_processed``, pruning unneeded files."""
        bounds = F.min(self.order).alias("first"), F.max(self.order).alias("last")
        file_stats = sorted(
            pending_df.groupBy("file_path", "file_size").agg(*bounds).collect()
        )
        start = (
            min((file.first for file in file_stats), default=0)
            if last_processed is None
            else last_processed + 1
        )
        for end in self._cuts(file_stats):
            overlapping_files = [
                file
                for file in file_stats
                if max(file.first, start) <= min(file.last, end)
            ]
            if overlapping_files:
                paths = (
                    _escape_glob_path(file.file_path) for file in overlapping_files
                )
                df = self.spark.read.schema(self.schema).parquet(*paths)
                yield end, df.where(col(self.order).between(start, end))
                start = end + 1

    def _cuts(self, file_stats: list[Row]) -> Iterator[int]:
        """Yield range upper bounds, assuming values are uniformly distributed within each file."""
        batch_limit = self.files_per_batch or _batch_bytes(self.spark)
        samples = []
        for file_no, file in enumerate(file_stats, start=1):
            n_samples = _MARKS_PER_FILE * len(file_stats)
            for sample_no in range(file_no, n_samples + 1, len(file_stats)):
                boundary = (
                    file.first + (file.last - file.first) * sample_no // n_samples
                )
                samples.append(
                    (boundary, 1 if self.files_per_batch else file.file_size)
                )
        batch_weight = 0
        for boundary, weight in sorted(samples)[:-1]:
            batch_weight += weight
            if batch_weight >= batch_limit * _MARKS_PER_FILE:
                batch_weight = 0
                yield boundary
        if file_stats:
            yield max(file.last for file in file_stats)
