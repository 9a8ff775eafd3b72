"""Predict login round-trip times, so that relayed logins can be detected by their high latency."""

import math
from datetime import date
from sys import float_info

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    isnotnull,
    median,
    percentile_approx,
    trim,
    upper,
)

from gatehouse.functions.fields import measured_round_trip
from gatehouse.models.training import (
    HELD_OUT_FROM,
    to_category,
    feature_columns,
    fit_linear,
    is_held_out,
    report_metrics,
    with_features,
)
from gatehouse.operators.log_rows import filter_valid_login_times
from gatehouse.scratch import create_scratch_folder, write_and_read
from gatehouse.sources.tables import read_log

# Default prediction when the training set has no measurements.
FALLBACK_MS = 100.0


def _build_features() -> dict[str, Column]:
    return {
        "country": to_category(upper(trim("country"))),
        "network": to_category("asn"),
        "device": to_category("device_type"),
    }


def _fit_model(training: DataFrame, median_ms: float, path: str) -> PipelineModel:
    """Fit a regression on the log ratio to the global median. The model outputs ``expected_ms``.

    Each feature combination is aggregated to its median, which is robust to timeouts. Rounding
    the log ratios bounds the number of distinct values the median has to track.
    """
    featurized = with_features(training, _build_features())
    log_ratio = F.round(F.log("measured_ms") - math.log(median_ms), 2)
    examples = featurized.groupBy(*feature_columns(_build_features())).agg(
        median(log_ratio).alias("label"), count("*").alias("weight")
    )
    # Add one example with null features at the median, so the fit is defined on empty input.
    prior = training.sparkSession.range(1).selectExpr("0D AS label", "1 AS weight")
    examples = examples.unionByName(prior, allowMissingColumns=True)
    # Clamp predictions only to the positive, finite range of a double.
    capped_ms = f"least({float_info.max}D, {median_ms}D * exp(prediction))"
    expected_ms = f"greatest({float_info.min}D, {capped_ms})"
    to_ms = SQLTransformer(
        statement=f"SELECT *, {expected_ms} AS expected_ms FROM __THIS__"
    )
    return fit_linear(LinearRegression(), examples, path, then=[to_ms])


def with_predictions(log: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply a fitted or loaded model, returning measured and expected times and their ratio."""
    featurized = with_features(
        log.withColumn("measured_ms", measured_round_trip()), _build_features()
    )
    return model.transform(featurized).selectExpr(
        "row_index",
        "measured_ms",
        "expected_ms",
        "measured_ms / expected_ms AS slowdown",
    )


def predict_round_trips(
    log: DataFrame, folder: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Fit one factor per country, network and device using ridge regression in log space.

    Saves the model, the holdout predictions, and the error compared with a median baseline.
    """
    attempts = filter_valid_login_times(log).withColumn(
        "measured_ms", measured_round_trip()
    )
    in_holdout = is_held_out(held_out_from)
    training = attempts.where(~in_holdout & isnotnull("measured_ms"))
    median_ms = (
        training.agg(percentile_approx("measured_ms", 0.5)).first()[0] or FALLBACK_MS
    )
    model = _fit_model(training, median_ms, f"{folder}/model")

    scored = with_predictions(attempts.where(in_holdout), model)
    scored = write_and_read(scored, f"{folder}/expectations")
    baseline_error = F.abs(F.log("measured_ms") - math.log(median_ms))
    metrics = scored.agg(
        count("measured_ms").alias("n_measured"),
        avg(F.abs(F.log("slowdown"))).alias("mean_log_error"),
        avg(baseline_error).alias("mean_log_error_of_median"),
    )
    report_metrics(metrics, folder)
    return scored


def round_trip_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each holdout login's expected round-trip time and its measured-to-expected ratio."""
    return predict_round_trips(
        read_log(spark, data_dir), output_dir or create_scratch_folder(spark)
    )
