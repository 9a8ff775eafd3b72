"""End-to-end pipeline from the CSV export through pages and the topic to the keyed table."""

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators.pages import PAGE_SIZE
from gatehouse.plans.paging import write_pages
from gatehouse.plans.records import load_csv_records
from gatehouse.schemas import CLEAN_COLUMNS
from gatehouse.scratch import create_scratch_folder
from gatehouse.sinks.login_targets import LoginTargets
from gatehouse.sinks.split import require_equal_counts
from gatehouse.sources.tables import read_table
from gatehouse.sources.topics import FileTopic
from gatehouse.streaming.ingest import start_ingest
from gatehouse.streaming.outcomes import SEEN, OutcomeReports
from gatehouse.streaming.producers import publish_pages


def load_export(
    lines: DataFrame,
    folder: str,
    page_size: int = PAGE_SIZE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run CSV lines through every stage under a new ``folder`` and return the keyed table.

    Offsets follow line order, so the last line for each key is kept. The run fails if record
    counts differ between stages.
    """
    spark = lines.sparkSession
    records = load_csv_records(lines, f"{folder}/csv")
    topic = FileTopic(spark, f"{folder}/topic", files_per_batch=files_per_batch)
    topic.create()
    n_published = publish_pages(
        write_pages(records, f"{folder}/pages", page_size), topic
    )

    targets = LoginTargets.under(spark, folder)
    reports = OutcomeReports(spark, f"{folder}/reports")
    query = start_ingest(
        topic.stream(), targets, f"{folder}/progress", after_batch=reports.record
    )
    query.awaitTermination()

    totals = dict(reports.totals().select("outcome", "n_rows").collect())
    require_equal_counts(
        read=records.count(), published=n_published, consumed=totals[SEEN]
    )
    return targets.table.read().select(*CLEAN_COLUMNS)


def csv_to_login_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export into the keyed table through the same pipeline as live traffic.

    Every stage runs as it does in production, so this also serves as an end-to-end check.
    """
    lines = read_table(spark, data_dir, "login_csv_lines")
    return load_export(lines, output_dir or create_scratch_folder(spark))
