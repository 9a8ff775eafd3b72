"""Readers for the Parquet tables in a data directory, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from gatehouse.schemas import (
    CLEAN_LOGIN_SCHEMA,
    CSV_LINE_SCHEMA,
    ERASURE_REQUEST_SCHEMA,
    FETCHED_PAGE_SCHEMA,
    LOG_RECORD_SCHEMA,
    MESSAGE_SCHEMA,
)
from gatehouse.sources.file_streams import OrderedFiles, stream_parquet
from gatehouse.sources.topics import FileTopic

TABLES = {
    "login_log": LOG_RECORD_SCHEMA,
    "login_messages": MESSAGE_SCHEMA,
    "login_csv_lines": CSV_LINE_SCHEMA,
    "login_pages": FETCHED_PAGE_SCHEMA,
    "stored_logins": CLEAN_LOGIN_SCHEMA,
    "partitioned_messages": MESSAGE_SCHEMA,
    "erasure_requests": ERASURE_REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in ``TABLES`` from the file or directory ``<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in ``TABLES`` from the beginning."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])


def ordered_table(spark: SparkSession, data_dir: str, name: str) -> OrderedFiles:
    """Return a table in ``TABLES`` as a source whose batches are ordered by its first column."""
    return OrderedFiles(
        spark, table_path(data_dir, name), TABLES[name], TABLES[name].names[0]
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_log")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_messages")


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileTopic(spark, table_path(data_dir, "login_messages")).stream()
