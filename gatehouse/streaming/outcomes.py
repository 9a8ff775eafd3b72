"""Per-batch counts of seen, accepted and rejected messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from gatehouse.operators.cleaning import REJECT_REASONS, validate_messages
from gatehouse.schemas import LONG, STRING, build_schema
from gatehouse.scratch import create_scratch_folder
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sources.tables import stream_messages
from gatehouse.streaming.runner import AVAILABLE_NOW, Trigger, start_foreach_batch

logger = logging.getLogger(__name__)

SEEN, ACCEPTED = "seen", "accepted"
OUTCOMES = (SEEN, ACCEPTED, *REJECT_REASONS)
BATCH_REPORT_SCHEMA = build_schema(
    batch=STRING, outcome=STRING, n_rows=LONG, first_offset=LONG, last_offset=LONG
)


class OutcomeReports:
    """Stores one report per batch, with a row for each outcome in that batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = BatchFolder(spark, path, BATCH_REPORT_SCHEMA)

    def record(self, validated: DataFrame, label: str) -> None:
        """Save a validated batch's outcome counts. Usable as the ingest job's ``after_batch`` hook."""
        outcome = coalesce("reject_reason", lit(ACCEPTED)).alias("outcome")
        counts = validated.groupBy(outcome).agg(
            count("*").alias("n_rows"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        self.folder.append(counts.withColumn("batch", lit(label)), label)
        if logger.isEnabledFor(logging.INFO):
            report = self.folder.read(self.folder.current()[-1:]).select(
                "outcome", "n_rows"
            )
            logger.info("batch %s: %s", label, dict(report.collect()))

    def totals(self) -> DataFrame:
        """Return totals per outcome, including zero counts, plus a ``seen`` row for all messages."""
        outcome_and_seen = explode(array("outcome", lit(SEEN)))
        outcome_col = explode(lit(list(OUTCOMES))).alias("outcome")
        all_outcomes = self.folder.spark.range(1).select(outcome_col)
        return (
            self.folder.read()
            .withColumn("outcome", outcome_and_seen)
            .unionByName(
                all_outcomes.withColumn("n_rows", lit(0)), allowMissingColumns=True
            )
            .groupBy("outcome")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
            )
        )


def start_outcome_counts(
    messages: DataFrame,
    reports: OutcomeReports,
    checkpoint_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Record outcome counts for each micro-batch without storing its messages."""
    reports.folder.create()
    validated = validate_messages(messages, ()).select("msg_offset", "reject_reason")
    return start_foreach_batch(validated, reports.record, checkpoint_dir, trigger)


def ingest_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the topic's accepted messages, and its rejected messages by reason.

    A rise in one reason is an early sign that a producer has changed its format. Totals are
    aggregated from the saved batch reports, so a replayed batch is counted only once.
    """
    folder = output_dir or create_scratch_folder(spark)
    reports = OutcomeReports(spark, f"{folder}/reports")
    messages = stream_messages(spark, data_dir)
    start_outcome_counts(messages, reports, f"{folder}/progress").awaitTermination()
    return reports.totals()
