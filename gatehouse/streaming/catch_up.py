"""Scheduled incremental ingestion: each run loads the available backlog and stops."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from gatehouse.functions.times import date_of
from gatehouse.operators.cleaning import accepted
from gatehouse.schemas import DATE, INT, LOGIN_KEY, LONG, build_schema
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sinks.keyed_table import KeyedTable
from gatehouse.sinks.login_targets import LoginTargets
from gatehouse.streaming.ingest import start_ingest
from gatehouse.streaming.runner import AVAILABLE_NOW

_COUNTS_SCHEMA = build_schema(
    sent_date=DATE, n_messages=LONG, n_accepted=LONG, n_rejected=LONG, last_offset=LONG
)
_FIRST_SEEN_SCHEMA = build_schema(user_id=LONG, login_hour=INT, sent_date=DATE)
LEDGER_SCHEMA = build_schema(
    _COUNTS_SCHEMA, n_new_keys=LONG, table_rows=LONG, run_no=INT
)


class IncrementalLoader:
    """Loads messages incrementally, storing its checkpoint and daily ledger in one directory.

    Targets default to the same directory. Any scheduler can call ``run``. If a run is missed or
    fails, the next one catches up.
    """

    def __init__(
        self, spark: SparkSession, folder: str, targets: LoginTargets | None = None
    ):
        self.targets = targets or LoginTargets.under(spark, folder)
        self.ledger = BatchFolder(spark, f"{folder}/ledger", LEDGER_SCHEMA)
        self._progress = f"{folder}/progress"
        self._loads = BatchFolder(
            spark, f"{folder}/loads", build_schema(_COUNTS_SCHEMA, run_no=INT)
        )
        first_seen_folder = BatchFolder(
            spark, f"{folder}/first_seen", _FIRST_SEEN_SCHEMA
        )
        self._first_seen = KeyedTable(
            first_seen_folder, LOGIN_KEY, order=("-unix_date(sent_date)",)
        )

    def run(self, messages: DataFrame) -> DataFrame:
        """Load all available messages and return the ledger, with one row per ``sent_date``.

        Topic streams limit the batch size, so a large backlog is loaded in several micro-batches
        and a failed run keeps the ones it committed.
        """
        run_no = (self.ledger.read().agg(F.max("run_no")).first()[0] or 0) + 1

        def record_batch_stats(routed_df: DataFrame, label: str) -> None:
            dated_df = routed_df.withColumn("sent_date", date_of(col("sent_at")))
            self._first_seen.upsert(accepted(dated_df), label)
            self._loads.append(
                _daily_counts(dated_df).withColumn("run_no", lit(run_no)), label
            )

        query = start_ingest(
            messages, self.targets, self._progress, AVAILABLE_NOW, record_batch_stats
        )
        query.awaitTermination()
        self.ledger.replace(self._days())
        return self.ledger.read()

    def _days(self) -> DataFrame:
        new_keys_df = self._first_seen.read().select(
            "sent_date", lit(True).alias("is_new_key")
        )
        daily_df = (
            self._loads.read()
            .unionByName(new_keys_df, allowMissingColumns=True)
            .groupBy("sent_date")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_messages", "n_accepted", "n_rejected")
                ),
                *(F.max(name).alias(name) for name in ("last_offset", "run_no")),
                count("is_new_key").alias("n_new_keys"),
            )
        )
        # An unpartitioned window is safe here: there is only one row per calendar day.
        return daily_df.withColumn(
            "table_rows", F.sum("n_new_keys").over(Window.orderBy("sent_date"))
        )


def _daily_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("sent_date").agg(
        count("*").alias("n_messages"),
        count_if(isnull("reject_reason")).alias("n_accepted"),
        count("reject_reason").alias("n_rejected"),
        F.max("msg_offset").alias("last_offset"),
    )
