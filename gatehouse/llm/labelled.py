"""Labelled training samples, the holdout split and shared utilities for the classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from gatehouse.llm.corpus import read_table, materialize

_N_FOLDS = 5
_NEWTON_STEPS = 30


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set. Null ids are always held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _N_FOLDS
    return coalesce(fold == 0, lit(True))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from ``labels``, excluding held-out rows."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def verdicts(scored: DataFrame, min_score: float) -> DataFrame:
    predicted = (col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    inputs: np.ndarray,
    targets: np.ndarray | float,
    sample_weights: np.ndarray,
    l2_penalty: float,
    offsets: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit logistic regression by Newton's method, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights + offsets
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l2_penalty * weights @ weights / 2

    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ weights + offsets)
        gradient = (
            inputs.T @ (sample_weights * (probs - targets)) + l2_penalty * weights
        )
        hessian = (inputs.T * (sample_weights * probs * (1 - probs))) @ inputs
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class LabelledSample:
    """A bounded sample of ``doc_id`` and ``label``, with pre-sampling counts of labels 0 and 1."""

    docs: DataFrame
    chosen: DataFrame
    totals: tuple[int, int]

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, max_per_label: int
    ) -> "LabelledSample":
        """Sample each class by hash, excluding non-binary, conflicting and orphaned labels."""
        valid = materialize(
            labels.where(col("label").isin(0, 1))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(
                F.min("label").cast("int").alias("label"),
                F.max("label").alias("highest"),
            )
            .where("label = highest")
            .drop("highest")
        )
        totals = dict(valid.groupBy("label").count().collect())
        negatives, positives = (
            valid.where(col("label") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(max_per_label)
            for label in (0, 1)
        )
        return cls(
            docs, negatives.union(positives), (totals.get(0, 0), totals.get(1, 0))
        )

    def gather(self, value: Column) -> pa.Table:
        """Collect ``label`` and a text-derived ``value`` per ``doc_id``, in deterministic order."""
        return (
            self.docs.select("doc_id", "text")
            .join(broadcast(self.chosen), "doc_id")
            .select("doc_id", "label", value.alias("value"))
            .groupBy("doc_id", "label")
            .agg(F.min("value").alias("value"), xxhash64("doc_id").alias("place"))
            .toArrow()
            .sort_by("place")
        )
