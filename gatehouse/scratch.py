"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gatehouse.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folders_in_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def _create_folder(spark: SparkSession) -> ScratchFolder:
    folder = ScratchFolder(
        spark, f"{get_shared_folder(spark)}/gatehouse-{uuid.uuid4().hex}"
    )
    scoped_folders = _folders_in_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is removed when the enclosing scope or the application ends."""
    return _create_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove any scratch folders created inside the block on exit."""
    created_folders: list[ScratchFolder] = []
    token = _folders_in_scope.set(created_folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in created_folders:
            folder.remove()


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table to avoid recomputation and truncate lineage."""
    return write_and_read(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


class IterationCheckpoint:
    """Checkpoint for a loop in which each iteration depends only on the previous one."""

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, _create_folder(rows.sparkSession)
        checkpoint_df = write_and_read(rows, f"{self._folder.path}/rows")
        if previous_folder is not None:
            previous_folder.remove()
        return checkpoint_df


class AppendOnlyScratchTable:
    """Scratch table that accumulates rows across iterations. Its plan is always a single scan."""

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._path = create_scratch_folder(self._spark)
        self._n_parts = 0
        self.add(rows)

    def add(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a new part, assign it to ``newest`` and return it."""
        self._n_parts += 1
        self.newest = write_and_read(rows, f"{self._path}/{self._n_parts}")
        return self.newest

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._path, recursiveFileLookup=True
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
