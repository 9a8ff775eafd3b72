"""Daily feature drift of live traffic relative to the models' training data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    try_divide,
)

from gatehouse import files
from gatehouse.functions.aggregates import sum_where
from gatehouse.functions.times import date_of
from gatehouse.models.training import HELD_OUT_FROM, is_held_out
from gatehouse.operators.cleaning import (
    accepted,
    accepted_messages,
    validate_records,
    clean_records,
)
from gatehouse.operators.columns import explode_alternatives
from gatehouse.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from gatehouse.scratch import materialize, create_scratch_folder
from gatehouse.sinks.batch_folder import BatchFolder
from gatehouse.sinks.keyed_table import KeyedTable
from gatehouse.sources.tables import read_log
from gatehouse.streaming.job import KeyedStreamJob

FEATURES = (
    "login_hour",
    "country",
    "asn",
    "user_agent_string",
    "device_type",
    "browser_name",
    "os_name",
)

_COUNTS_SCHEMA = build_schema(login_date=DATE, feature=STRING, value=STRING, count=LONG)


def _feature_values(logins: DataFrame) -> DataFrame:
    """Unpivot to one row per login and feature, prefixing values to distinguish null from any string."""
    values = explode_alternatives(
        *(
            {"feature": lit(name), "value": concat_ws("=", lit(""), col(name))}
            for name in FEATURES
        )
    )
    cleaned = clean_records(
        logins, keep=[date_of(col("login_time")).alias("login_date")]
    )
    return cleaned.select("login_date", values)


def save_baseline(log: DataFrame, path: str, cutoff_date: date = HELD_OUT_FROM) -> None:
    """Save per-feature value counts for the valid log rows before ``cutoff_date``."""
    training_rows = accepted(validate_records(log)).where(~is_held_out(cutoff_date))
    counts = (
        _feature_values(training_rows)
        .groupBy("feature", "value")
        .agg(count("*").alias("n_known"))
    )
    counts.write.parquet(path)


class FeatureDriftJob(KeyedStreamJob):
    """Tracks the total variation distance from a saved baseline per date and feature.

    Each micro-batch recomputes only the dates it contains.
    """

    schema = build_schema(
        login_date=DATE, feature=STRING, n_messages=LONG, n_unseen=LONG, distance=DOUBLE
    )
    keys = ("login_date", "feature")
    order = ("n_messages",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, baseline: str):
        super().__init__(spark, folder)
        self._baseline = spark.read.parquet(baseline)
        self._n_known = (self._baseline.agg(F.sum("n_known")).first()[0] or 0) // len(
            FEATURES
        )
        counts = BatchFolder(
            spark, f"{folder}/counts", _COUNTS_SCHEMA, by_day="login_date"
        )
        self._counts = KeyedTable(counts, (*self.keys, "value"), order=("count",))

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            _feature_values(accepted_messages(messages))
            .groupBy(*self._counts.keys)
            .count()
        )

    def finish(self, batch: DataFrame, label: str) -> None:
        updated_counts = materialize(batch)
        self._counts.upsert_unique(updated_counts, label)
        counts = self._counts.read_matching(updated_counts.select("login_date"))
        first_feature_counts = counts.where(col("feature") == FEATURES[0])
        totals = first_feature_counts.groupBy("login_date").agg(
            F.sum("count").alias("n_messages")
        )
        # Both distributions sum to 1, so half their L1 distance is the sum of the positive differences.
        baseline_share = try_divide(coalesce("n_known", lit(0)), lit(self._n_known))
        share_diff = col("count") / col("n_messages") - baseline_share
        report = (
            # The totals have one row per date, so they are safe to broadcast.
            counts.join(broadcast(totals), "login_date")
            .join(self._baseline, ["feature", "value"], "left")
            .groupBy(*self.keys, "n_messages")
            .agg(
                sum_where(isnull("n_known"), "count").alias("n_unseen"),
                F.round(F.sum((share_diff + F.abs(share_diff)) / 2), 14).alias(
                    "distance"
                ),
            )
        )
        self.table.upsert_unique(report, label)


def stream_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_date: date = HELD_OUT_FROM,
) -> DataFrame:
    """Compute daily drift per feature, from 0 to 1, against the log before ``cutoff_date``.

    A sustained rise in ``distance`` or ``n_unseen`` means the models need retraining. The baseline
    is saved once and reused after a restart.
    """
    folder = output_dir or create_scratch_folder(spark)
    log = read_log(spark, data_dir)
    baseline = f"{folder}/baseline"
    files.write_if_absent(
        spark, baseline, lambda path: save_baseline(log, path, cutoff_date)
    )
    return FeatureDriftJob.over_table(spark, data_dir, folder, baseline=baseline)
