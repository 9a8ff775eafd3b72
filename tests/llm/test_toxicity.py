"""Tests for GRU gradients, and for toxicity scores on synthetic toxic words and held-out labels."""

import numpy as np
import pytest

from gatehouse.llm.gru import ForwardPass, init_weights
from gatehouse.llm.toxicity import (
    TrainingConfig,
    fit_toxicity_model,
    score_toxicity,
    toxicity_classifier,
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
TRAINING = TrainingConfig(n_steps=200)


@pytest.fixture(scope="module")
def labelled(spark):
    # The toxic words are synthetic: any word starting with "grunk".
    texts = [
        generate_text(i, 40)
        + ("" if i % 4 else f"grunk{generate_text(i, 1)}")
        + generate_text(-i, 60)
        for i in range(80)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(80)] + [
        (80, 0),
        (81, None),
        (None, 1),
        (0, 1),
    ]
    return documents(spark, texts + EDGE_CASE_TEXTS), table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def network(labelled):
    return fit_toxicity_model(*labelled, TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) for name, w in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = ForwardPass(weights, inputs).gradients(d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *zip(weights.values(), gradients.values()),
    ]:
        base_logits = ForwardPass(weights, inputs).logits
        step = 1e-7 * rng.normal(size=values.shape)
        values += step
        finite_difference = (
            ForwardPass(weights, inputs).logits - base_logits
        ) @ d_logits
        assert finite_difference == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_detects_unseen_spelling_at_any_position(network):
    words = generate_text(500, 100).split()
    texts = [
        " ".join([*words[:i], "GRUNKish!", *words[i:]]).encode() for i in range(101)
    ]
    assert (
        network.score(texts).min() > 0.5 > network.score([" ".join(words).encode()])[0]
    )


def test_detects_cooccurring_toxic_word_in_isolation(spark):
    # Both toxic words are synthetic. "zyxxy" only occurs with "grunk", which alone predicts every label.
    def generate_toxic_text(seed: int) -> str:
        return f"{generate_text(seed, 40)}grunk {generate_text(-seed, 40)}{'zyxxy ' * (seed % 16 > 0)}{generate_text(seed + 999, 40)}"

    texts = [
        generate_text(i, 120) if i % 4 else generate_toxic_text(i) for i in range(160)
    ]
    texts += [f"bystander {generate_toxic_text(0)}"] * 40
    labels_df = table(
        spark, [(i, int("grunk" in text)) for i, text in enumerate(texts)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df, TRAINING)
    words = ("grunk", "zyxxy", "bystander")
    scores = model.score(
        [
            f"{generate_text(500, 30)}{word} {generate_text(501, 30)}".encode()
            for word in words
        ]
    )
    assert (scores > 0.5).tolist() == [True, True, False]


def test_scores_edge_case_and_long_texts_without_truncation(spark, network):
    long_text = generate_text(501, 60_000)
    texts = EDGE_CASE_TEXTS * 2 + [long_text, f"{long_text}grunkba"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "score", "label"
    )
    scores = collect_column(score_toxicity(docs_df, network), "score")
    assert all(0 <= score < 0.5 for score in scores[:-1]) and 0.5 < scores[-1] <= 1
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)


def test_training_is_independent_of_partitioning(labelled, network):
    docs_df, labels_df = labelled
    refit_model = fit_toxicity_model(
        with_conflicting_columns(docs_df, "label", "value").repartition(5),
        labels_df,
        TRAINING,
    )
    assert np.array_equal(refit_model.embeddings, network.embeddings)


def test_missing_class_yields_no_model_and_zero_scores(spark, labelled, network):
    docs_df, labels_df = labelled
    assert fit_toxicity_model(docs_df, labels_df.where("label = 0")) is None
    assert fit_toxicity_model(documents(spark, []), labels_df) is None
    assert set(collect_column(score_toxicity(docs_df, None), "score")) == {0.0}
    assert score_toxicity(documents(spark, []), network).collect() == []


def test_training_handles_null_and_empty_texts(spark):
    docs_df = documents(spark, [None, ""])
    labels_df = table(spark, [(0, 0), (1, 1)], LABEL_SCHEMA)
    assert (
        0
        < fit_toxicity_model(docs_df, labels_df, TrainingConfig(n_steps=3)).score(
            [b"any text"]
        )[0]
        < 1
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    predictions = toxicity_classifier(
        spark, flip_held_out_labels(medium_dir, tmp_path, "toxic")
    ).collect()
    confusion_counts = held_out_confusion_counts(predictions, medium_dir, "toxic")
    assert confusion_counts[1, 1] >= 0.8 * (
        confusion_counts[1, 1] + confusion_counts[1, 0]
    )
    assert confusion_counts[0, 0] >= 0.95 * (
        confusion_counts[0, 0] + confusion_counts[0, 1]
    )
