"""File and folder utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

# Folders committed by this application. Folders written by other applications are never removed.
_written_paths: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves identically in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, excluding those hidden to Spark. Empty for a missing folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not paths:
        return []
    # Fetch a single "{path,path}" string to avoid a JVM call for each of thousands of batches.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    parent = paths[0].toString().rpartition("/")[0]
    names = f",{listing}".split(f",{parent}/")[1:]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    if is_file(spark, path):
        raise NotADirectoryError(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if the target already exists."""
    if exists(spark, target):
        raise FileExistsError(target)
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def write_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Call ``write_fn`` on a hidden staging folder, then rename it to ``path`` on success."""
    staging_path = f"{path.rpartition('/')[0]}/_writing_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    try:
        write_fn(f"{staging_path}/content")
        rename(spark, f"{staging_path}/content", path)
    finally:
        fs.delete(hadoop_path, True)
    _written_paths.add(path)


def write_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Call ``write_atomically`` unless an earlier run has already committed the folder."""
    if not exists(spark, path):
        write_atomically(spark, path, write_fn)


def remove_owned_folders(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Remove the paths that ``write_atomically`` created in this application; return the rest."""
    unowned_paths = [path for path in paths if path not in _written_paths]
    for path in _written_paths.intersection(paths):
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        _written_paths.remove(path)
    return unowned_paths


def claim_folder(spark: SparkSession, folder: str, name: str) -> bool:
    """Create the marker ``name`` as a folder's only entry. Return False if another one exists."""
    if list_names(spark, folder) not in ([], [name]):
        return False
    make_folder(spark, f"{folder}/{name}")
    return True


class ScratchFolder:
    """A temporary folder created by this application.

    It is deleted when the application exits, or earlier by calling ``remove``.
    """

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        make_folder(spark, path)
        self.path = path
        self._system, self._location = _get_filesystem_and_path(spark, path)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
