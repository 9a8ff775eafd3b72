"""Shared utilities for supervised models: time-based splits, feature hashing and evaluation."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    log2,
    struct,
    try_divide,
)

from gatehouse.functions.times import start_of_day
from gatehouse.scratch import materialize, write_and_read

logger = logging.getLogger(__name__)

# By default, models are trained on logins before this date and evaluated on the rest.
HELD_OUT_FROM = date(2025, 4, 14)

N_HASHED_FEATURES = 2**15
MAX_ITERATIONS = 25

# Regularization keeps a feature value's coefficient near 0 until about this many logins support it.
PRIOR_WEIGHT = 1.0

_SCORE_BINS = 100_000


def is_held_out(held_out_from: date) -> Column:
    return col("login_time") >= start_of_day(held_out_from)


def to_category(*cols: Column | str) -> Column:
    """Combine columns into one categorical string, treating null as a distinct value."""
    return struct(*cols).cast("string")


def log2_bucket(value: Column) -> Column:
    """Bucket a non-negative value on a log2 scale: 0, 1 to 2, 3 to 6, and so on."""
    return floor(log2(value + 1))


def feature_columns(features: Mapping[str, Column]) -> list[str]:
    return [f"feature_{name}" for name in features]


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add a model input column for each feature."""
    return df.withColumns(dict(zip(feature_columns(features), features.values())))


def fit_linear(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    path: str,
    then: Sequence[Transformer] = (),
) -> PipelineModel:
    """Fit on ``label``, ``weight`` and feature columns, and save the model at a new path.

    Features are hashed, so the model size is fixed regardless of cardinality, and unseen
    values need no special handling. The saved pipeline contains the hasher, the fitted model and
    the stages in ``then``.
    """
    train_df = materialize(train_df)
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    input_cols = [name for name in train_df.columns if name not in ("label", "weight")]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=N_HASHED_FEATURES
    )
    estimator.setParams(
        weightCol="weight",
        standardization=False,
        regParam=PRIOR_WEIGHT / total_weight,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, estimator, *then]).fit(train_df)
    model.save(path)
    return model


def fit_classifier(
    df: DataFrame, label_col: str, features: Mapping[str, Column], path: str
) -> PipelineModel:
    """Fit and save a logistic regression on rows where the boolean ``label_col`` is not null."""
    labelled = with_features(df.where(isnotnull(label_col)), features)
    input_cols = feature_columns(features)
    # Collapse duplicate examples into weighted rows so each iteration scans far fewer rows.
    train_df = labelled.groupBy(
        col(label_col).cast("double").alias("label"), *input_cols
    ).agg(count("*").alias("weight"))
    # Laplace smoothing: one all-null example per class keeps the fit defined if a class is absent.
    prior = (
        df.sparkSession.range(2, numPartitions=1)
        .toDF("label")
        .withColumn("weight", lit(1))
    )
    train_df = train_df.unionByName(prior, allowMissingColumns=True)
    return fit_linear(LogisticRegression(family="binomial"), train_df, path)


def with_score(
    df: DataFrame, model: PipelineModel, features: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Add the positive-class probability to a batch or streaming DataFrame."""
    scored = model.transform(with_features(df, features))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_ranking(
    scored: DataFrame, label_col: str, score_col: str, subset: Column
) -> DataFrame:
    """Compute class counts and ROC AUC for each ``subset`` of labelled rows.

    Scores from 0 to 1 are aggregated into narrow bins to bound the number of rows to sort.
    """
    bins = (
        scored.where(isnotnull(label_col))
        .withColumn("subset", subset)
        .groupBy("subset", floor(col(score_col) * _SCORE_BINS).alias("bin"))
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("subset").orderBy("bin")
    )
    concordant_pairs = col("positives") * (cumulative_negatives - col("negatives") / 2)
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        bins.withColumn("wins", concordant_pairs)
        .groupBy("subset")
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            try_divide(F.sum("wins"), n_pairs).alias("roc_area"),
        )
    )


def report_metrics(metrics: DataFrame, folder: str) -> None:
    """Save a small DataFrame of model metrics under ``folder/quality`` and log each row."""
    for row in write_and_read(metrics, f"{folder}/quality").collect():
        logger.info("quality of the model in %s: %s", folder, row.asDict())
