"""Shared utilities for the corpus operators: input tables, word patterns and scratch tables."""

import os
from collections.abc import Callable, Iterator
from inspect import ismethod
from typing import Any
from weakref import WeakMethod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gatehouse.scratch import create_scratch_folder, write_and_read

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the file or folder ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def utf8_bytes(column_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column_name).cast("string"), lit("")).cast("binary")


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a shared scratch table and clean up its upstream shuffle files.

    Spark would otherwise keep them until a later garbage collection, and each shuffle can be as
    large as the corpus.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_and_read(
            df, f"{folder or create_scratch_folder(df.sparkSession)}/rows"
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_values(
    column: Column, func_factory: Callable[[], Callable[[Any], Any]], ddl: str
) -> Column:
    """Apply a function to each value in an Arrow UDF. ``func_factory`` creates it once per task."""
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_type)

    return arrow_udf(map_batches, result_type)(column)


class MemoCache(dict):
    """A memoization cache for short text keys that is cleared when full.

    Bound methods are held by weak reference. An object that memoizes its own methods is then freed
    when its task ends, instead of staying in the reused worker until cyclic garbage collection.
    """

    def __init__(
        self, func: Callable, max_entries: int = 2**18, max_key_length: int = 64
    ):
        super().__init__()
        self._get_function = WeakMethod(func) if ismethod(func) else lambda: func
        self._max_entries = max_entries
        self._max_key_length = max_key_length

    def __missing__(self, key):
        value = self._get_function()(key)
        if len(self) >= self._max_entries:
            self.clear()
        if len(key) <= self._max_key_length:
            self[key] = value
        return value
