"""Tests for quality ranking on held-out labels and edge-case rows."""

import numpy as np
import pytest

from gatehouse.llm.ranking import (
    MIN_SCORE,
    drop_low_quality,
    fit_strengths,
    quality_classifier,
    score_quality,
)
from tests.comparing import collect_column
from tests.llm.judging import flip_held_out_labels, held_out_confusion_counts
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def labelled(spark):
    # Corrupt every fourth text to simulate low-quality documents.
    texts = [
        generate_text(i, 30 + i).replace(" ", " " if i % 4 else "$$$ ")
        for i in range(80)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(40)] + [
        (1, 1),
        (2, 0),
        (None, 1),
        (3, None),
    ]
    return texts, table(spark, labels, LABEL_SCHEMA)


def test_recovers_weights_from_noisy_pairwise_preferences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(500, 3))
    true_weights = np.array([1.0, -0.5, 0.0])
    a, b = rng.integers(500, size=(2, 20_000))
    a_wins = rng.logistic(size=len(a)) < (features[a] - features[b]) @ true_weights
    fitted_weights = fit_strengths(
        features, np.where(a_wins, a, b), np.where(a_wins, b, a)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_edge_case_rows_are_scored_by_text_only(spark, labelled):
    texts, labels_df = labelled
    texts = texts + EDGE_CASE_TEXTS + [generate_text(0, 50_000), texts[41], texts[41]]
    ids = [*range(len(texts) - 2), 41, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "score", "label", "row", "strength"
    )
    actual = score_quality(docs_df, labels_df).collect()
    scores = dict(actual)
    assert len(actual) == len(texts) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[i] >= MIN_SCORE for i in range(80)] == [i % 4 > 0 for i in range(80)]
    assert scores[None] == scores[41] and scores[80] == scores[81]


def test_drops_requested_fraction_and_preserves_schema(spark, labelled):
    docs_df = with_conflicting_columns(documents(spark, labelled[0]), "score", "row")
    filtered_df = drop_low_quality(docs_df, labelled[1], reject_share=0.5)
    assert filtered_df.dtypes == docs_df.dtypes
    assert 40 <= filtered_df.count() <= 46


def test_scores_are_neutral_without_preference_pairs(spark, labelled):
    positive_labels_df = labelled[1].where("doc_id = 1")
    assert set(
        collect_column(
            score_quality(documents(spark, EDGE_CASE_TEXTS), positive_labels_df),
            "score",
        )
    ) == {0.5}
    assert score_quality(documents(spark, []), labelled[1]).count() == 0


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    predictions = sorted(quality_classifier(spark, medium_dir).collect())
    confusion_counts = held_out_confusion_counts(predictions, medium_dir, "quality")
    assert confusion_counts[1, 1] >= 0.97 * (
        confusion_counts[1, 1] + confusion_counts[1, 0]
    )
    assert confusion_counts[0, 0] >= 0.9 * (
        confusion_counts[0, 0] + confusion_counts[0, 1]
    )
    flipped_dir = flip_held_out_labels(medium_dir, tmp_path, "quality")
    assert sorted(quality_classifier(spark, flipped_dir).collect()) == predictions
