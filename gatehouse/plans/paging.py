"""Serving records as JSON pages, and auditing the fetched pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, map_contains_key, sha2, when

from gatehouse.functions.aggregates import sum_where
from gatehouse.functions.json_text import array_length, object_fields
from gatehouse.functions.times import date_of
from gatehouse.operators.columns import with_columns_evaluated_once
from gatehouse.operators.messages import decode
from gatehouse.operators.pages import PAGE_SIZE, explode_pages, pack_pages
from gatehouse.plans.records import load_csv_records
from gatehouse.scratch import create_scratch_folder, write_and_read
from gatehouse.sources.tables import read_log, read_table

# The key of the object that the paging service sends when the export is exhausted.
END_MARKER_KEY = "message"


def write_pages(records: DataFrame, path: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Write records as a new table of pages, laid out for ``fetch_page``."""
    return write_and_read(pack_pages(records, page_size), path)


def fetch_page(spark: SparkSession, path: str, page_no: int) -> str | None:
    """Return a page's JSON, or None if out of range. Files are sorted, so one row group is read."""
    page = (
        spark.read.parquet(path).where(col("page_no") == page_no).select("body").first()
    )
    return page.body if page else None


def csv_to_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write the CSV export's records as JSON pages, in file order.

    A service can then answer each request with one ``fetch_page``, without reading the export.
    Headers, empty lines and malformed lines are skipped and do not count towards the page size.
    """
    folder = output_dir or create_scratch_folder(spark)
    records = load_csv_records(
        read_table(spark, data_dir, "login_csv_lines"), f"{folder}/csv"
    )
    return write_pages(records, f"{folder}/pages", page_size)


def log_to_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write the archived log as JSON pages, in arrival order."""
    records = read_log(spark, data_dir).withColumn("line_id", col("row_index"))
    pages = write_pages(
        records, f"{output_dir or create_scratch_folder(spark)}/pages", page_size
    )
    return pages.withColumnsRenamed(
        {"first_line_id": "first_index", "last_line_id": "last_index"}
    )


def fetched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sixteen raw fields of every element in the fetched pages, without publishing."""
    elements = explode_pages(read_table(spark, data_dir, "login_pages"))
    return decode(elements.withColumnRenamed("msg_json", "msg_value")).drop("msg_value")


def audit_fetches(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return page and element counts per fetch date and response kind."""
    body, length = col("body"), col("length")
    kind = (
        when(body.isNull(), "failed")
        .when(length > 0, "records")
        .when(length == 0, "empty")
        .when(map_contains_key(object_fields(body), END_MARKER_KEY), "end_marker")
        .otherwise("unreadable")
    )
    # Compare bodies by SHA-256 digest to avoid shuffling them.
    per_body_and_day = (
        with_columns_evaluated_once(pages, length=array_length(body))
        .groupBy(
            date_of(col("fetched_at")).alias("fetch_date"),
            kind.alias("kind"),
            when(length > 0, sha2(body, 256)).alias("digest"),
        )
        .agg(
            count("*").alias("n_pages"),
            F.max(length).alias("length"),
            F.min("page_no").alias("first_page"),
        )
    )
    has_first_occurrence = col("first_page") == F.min("first_page").over(
        Window.partitionBy("digest")
    )
    n_pages = col("n_pages")
    return (
        per_body_and_day.withColumn(
            "n_repeats", n_pages - has_first_occurrence.cast("int")
        )
        .groupBy("fetch_date", "kind")
        .agg(
            F.sum(n_pages).alias("n_pages"),
            sum_where(length > 0, n_pages * length).alias("n_elements"),
            sum_where(length == page_size, n_pages).alias("n_full_pages"),
            sum_where(length > 0, "n_repeats").alias("n_repeated_pages"),
        )
    )


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily page requests by response kind, along with duplicates of earlier pages.

    The producer silently skips bad responses, so this audit surfaces them. A response is
    ``records``, ``empty``, ``end_marker``, ``failed`` (no body) or ``unreadable``.
    """
    return audit_fetches(read_table(spark, data_dir, "login_pages"))
