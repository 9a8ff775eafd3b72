"""Read CSV exports as raw text lines so that malformed lines can be quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from gatehouse.operators.ordered import with_row_number
from gatehouse.schemas import CSV_LINE_SCHEMA
from gatehouse.sources.file_streams import file_reader


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines and assign a ``line_id``, ordered by file path and position in the file."""
    lines_df = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("line_text"),
    )
    sorted_df = lines_df.orderBy("file_path", "file_block_start", "place_in_block")
    return with_row_number(sorted_df, "line_id").select(*CSV_LINE_SCHEMA.names)


def stream_csv_lines(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from files as they arrive, at most ``files_per_batch`` files per micro-batch."""
    lines_df = file_reader(spark, files_per_batch).text(folder)
    return lines_df.selectExpr(
        "_metadata.file_name", "_metadata.file_block_start", "value AS line_text"
    )
