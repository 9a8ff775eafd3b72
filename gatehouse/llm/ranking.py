"""Quality classifier that ranks documents by Bradley-Terry strength and thresholds at a quantile.

A document's strength is linear in its text features, and the probability that one document is
preferred to another is the logistic function of their strength difference (Bradley and Terry,
1952). Pairwise preferences define no decision boundary, so the threshold is a quantile of the
strengths across the corpus.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, floor, lit, struct

from gatehouse.llm.corpus import map_values, read_table, materialize, utf8_bytes
from gatehouse.llm.labelled import (
    LabelledSample,
    fit_logistic,
    read_training_labels,
    verdicts,
)
from gatehouse.llm.text_counts import byte_counts, compute_text_counts

MIN_SCORE = 0.3
MAX_PER_LABEL = 10_000

_CUT_LOGIT = math.log(MIN_SCORE / (1 - MIN_SCORE))
_N_PAIRS = 60_000
_PENALTY = 1e-3
_QUANTILE_LEVELS = np.linspace(0, 1, 10_001)
# Bin resolution and maximum absolute strength, which together bound the histogram size.
_BINS_PER_UNIT, _MAX_STRENGTH = 64, 128

_BYTE_CLASSES = [
    *(
        list(chars.encode())
        for chars in (string.ascii_lowercase, string.ascii_uppercase)
    ),
    *(list(chars.encode()) for chars in (string.digits, " ", "\n", string.punctuation)),
    *([byte] for byte in string.punctuation.encode()),
    [*range(9), *range(14, 32), 127],
    list(range(128, 256)),
]
_IN_CLASS = np.array(
    [np.isin(np.arange(256), members) for members in _BYTE_CLASSES], float
)


def text_features(text: bytes) -> np.ndarray:
    """Extract byte-class frequencies, word statistics and repetition features."""
    words, n_by_byte = text.split(), byte_counts(text)
    counts = compute_text_counts(text, words, n_by_byte)
    n_words = max(len(words), 1)
    frequencies = Counter(words)
    lengths = np.fromiter(map(len, words), np.int32)
    log_length = math.log1p(len(words)) / 10
    repeat_ratio = counts.n_repeat_words / n_words
    word_features = [
        log_length,
        n_words**-0.5,
        math.log1p(counts.word_chars / n_words) / 3,
        math.sqrt(np.count_nonzero((lengths > 1) & (lengths < 4)) / n_words),
        math.sqrt(min(counts.n_symbols / n_words, 1)),
        len(frequencies) / n_words,
        (max(frequencies.values(), default=1) - 1) / n_words,
        repeat_ratio,
        repeat_ratio**2,
        counts.n_dup_lines / (n_by_byte[ord("\n")] + 1),
    ]
    return np.concatenate(
        [np.sqrt(_IN_CLASS @ n_by_byte / max(len(text), 1)), word_features]
    )


def fit_strengths(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Fit Bradley-Terry feature weights from the paired row indices ``winners`` and ``losers``."""
    sample_weights = np.full(len(winners), 1 / len(winners))
    return fit_logistic(
        features[winners] - features[losers], 1.0, sample_weights, _PENALTY
    )


def _build_preference_pairs(is_good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a fixed number of (positive, negative) row pairs, cycling through each class."""
    winners, losers = (
        np.resize(np.flatnonzero(mask), _N_PAIRS) for mask in (is_good, ~is_good)
    )
    return winners, np.random.default_rng(0).permutation(losers)


@dataclass(frozen=True)
class Ranker:
    """Linear model of strength as log odds, with the sorted training strengths of each class."""

    weights: np.ndarray
    offset: float
    bad: np.ndarray
    good: np.ndarray
    good_share: float

    @classmethod
    def fit(cls, sample: LabelledSample) -> "Ranker":
        rows = sample.gather(
            map_values(utf8_bytes("text"), lambda: text_features, "array<double>")
        )
        features = (
            rows["value"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        is_good = rows["label"].to_numpy() == 1
        weights = fit_strengths(features, *_build_preference_pairs(is_good))

        # Platt scaling calibrates the scores as probabilities without changing the ranking.
        good_share = sample.totals[1] / sum(sample.totals)
        n_good = is_good.sum()
        class_sizes = np.where(is_good, n_good, len(rows) - n_good)
        targets = np.abs(is_good - 1 / (class_sizes + 2))
        sample_weights = np.where(is_good, good_share, 1 - good_share) / class_sizes
        inputs = np.stack([features @ weights, np.ones(len(rows))], axis=1)
        scale, offset = fit_logistic(inputs, targets, sample_weights, 1e-9)
        strengths = inputs @ [scale, offset]
        bad = np.sort(strengths[~is_good])
        good = np.sort(strengths[is_good])
        return cls(weights * scale, offset, bad, good, good_share)

    def strength(self, text: str) -> Column:
        weights, offset = self.weights, self.offset

        def compute_strength(value: bytes) -> float:
            return min(
                max(text_features(value) @ weights + offset, -_MAX_STRENGTH),
                _MAX_STRENGTH,
            )

        return map_values(utf8_bytes(text), lambda: compute_strength, "double")

    def best_cut(self, cutoffs: np.ndarray) -> float:
        """Return the cutoff with the lowest training error cost, breaking ties by calibration."""
        false_neg = (
            np.searchsorted(self.good, cutoffs) / len(self.good) * self.good_share
        )
        false_pos = (1 - np.searchsorted(self.bad, cutoffs) / len(self.bad)) * (
            1 - self.good_share
        )
        cost = (1 - MIN_SCORE) * false_neg + MIN_SCORE * false_pos
        return float(cutoffs[np.lexsort((np.abs(cutoffs - _CUT_LOGIT), cost))[0]])


def _compute_quantiles(strengths: DataFrame, levels: np.ndarray) -> np.ndarray:
    """Return a cutoff between strengths for each level, with at most that fraction below it."""
    bins = strengths.groupBy(floor(col("strength") * _BINS_PER_UNIT)).count()
    edges, counts = np.array(sorted(bins.collect())).T
    cutoffs = (
        np.r_[edges[0] - 1, (edges[:-1] + 1 + edges[1:]) / 2, edges[-1] + 2]
        / _BINS_PER_UNIT
    )
    n_below = np.r_[0, np.cumsum(counts)]
    return cutoffs[
        np.searchsorted(n_below, np.round(levels * n_below[-1]), "right") - 1
    ]


def _score_rows(
    docs: DataFrame,
    labels: DataFrame,
    columns: Sequence[str],
    reject_share: float | None,
    max_per_label: int,
) -> DataFrame:
    row = struct(*columns).alias("row")
    sample = LabelledSample.draw(docs, labels, max_per_label)
    if not all(sample.totals):
        return docs.select(row, lit(0.5).alias("score"))
    ranker = Ranker.fit(sample)
    strengths = materialize(docs.select(row, ranker.strength("text").alias("strength")))
    levels = _QUANTILE_LEVELS if reject_share is None else np.array([reject_share])
    cutoff = ranker.best_cut(_compute_quantiles(strengths, levels))
    logit = col("strength") - cutoff + _CUT_LOGIT
    return strengths.select("row", (1 / (1 + exp(-logit))).alias("score"))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_per_label: int = MAX_PER_LABEL,
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` in [0, 1], equal to ``MIN_SCORE`` at the cutoff.

    ``labels`` has ``doc_id`` and ``label``, where 1 is preferred to 0. The ranker is trained on at
    most ``max_per_label`` documents per class. The cutoff is the corpus's ``reject_share``
    quantile, defaulting to the one that best fits the labels. Ties fall on the same side of it.

    Features use only the full text. Null text is treated as empty, and duplicate rows are each
    scored. If either class has no labels, no ranker is trained and every score is 0.5.
    """
    scored = _score_rows(docs, labels, ["doc_id"], reject_share, max_per_label)
    return scored.select("row.doc_id", "score")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_per_label: int = MAX_PER_LABEL,
) -> DataFrame:
    """Keep rows that ``score_quality`` scores at or above the cutoff, preserving all columns."""
    scored = _score_rows(docs, labels, ["*"], reject_share, max_per_label)
    return scored.where(col("score") >= MIN_SCORE).select("row.*")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, training without the held-out labels."""
    labels = read_training_labels(spark, data_dir, "quality")
    return verdicts(
        score_quality(read_table(spark, data_dir, "documents"), labels), MIN_SCORE
    )
