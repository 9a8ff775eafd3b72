"""Toxicity scoring with a recurrent network applied to sliding windows over each text.

The network (``gru``) represents a word as its whole-word embedding concatenated with the sum of
its character n-gram embeddings, so it recognises unseen spellings of a stem. A document's score is
the maximum over its windows, regardless of position. To the extent the labels support it, the
score is calibrated for whether that window is an isolated hit in a long text.

Labels are document-level, and most windows in a document are harmless. Training therefore first
finds the cue words that best explain each toxic label, then samples toxic windows around them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length, lit

from gatehouse.llm.corpus import read_table, utf8_bytes
from gatehouse.llm.gru import Adam, ForwardPass, Weights, init_weights
from gatehouse.llm.labelled import (
    LabelledSample,
    fit_logistic,
    sigmoid,
    read_training_labels,
    verdicts,
)
from gatehouse.llm.word_inputs import BLANK, TokenizedTexts

MIN_SCORE = 0.5
WINDOW_WORDS, STRIDE_WORDS = 32, 26

_EMBEDDING_SIZE, _N_HIDDEN = 8, 12
_MAX_EMBEDDINGS, _MIN_OCCURRENCES = 2**18, 3
_WINDOW_BATCH_SIZE = 384
_BATCH_BYTES = 2**22

# Pseudocount added to a cue's occurrences in clean texts. The cue must still be more likely in
# toxic texts after smoothing.
_CUE_SMOOTHING = 4
_CUE_SIGNIFICANCE_LEVEL = 0.05
_HALF_BATCH = 64
_NETWORK_RATE, _EMBEDDING_RATE = 0.01, 2.0
_CORRECTION_PENALTY = 0.3
_MINE_EVERY, _N_HARD_WORDS = 50, 512


@dataclass(frozen=True)
class TrainingConfig:
    """Labelled sample size limits, step count and seed for single-process training."""

    max_per_label: int = 3000
    max_bytes_per_label: int = 12 * 2**20
    n_steps: int = 400
    seed: int = 0


def _pooled(logits: np.ndarray, n_windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum window logit and calibration features.

    The features are the top window's probability, the highest probability among the other windows
    not adjacent to it, and the top probability divided by the square root of the window count.
    """
    starts = np.cumsum(n_windows) - n_windows
    positions = np.arange(len(logits))
    max_logit = np.maximum.reduceat(logits, starts)
    max_position = np.maximum.reduceat(
        positions * (logits == max_logit.repeat(n_windows)), starts
    )
    is_nonadjacent = np.abs(positions - max_position.repeat(n_windows)) > 1
    second_logit = np.maximum.reduceat(
        np.where(is_nonadjacent, logits, -np.inf), starts
    )
    prob = sigmoid(max_logit)
    return max_logit, np.stack(
        [prob, sigmoid(second_logit), prob / np.sqrt(n_windows)], axis=1
    )


def _is_significant(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Test toxic rates against ``base_rate`` by likelihood ratio, correcting for multiple tests."""

    def log_likelihood(rate: np.ndarray | float) -> np.ndarray:
        return n_toxic * np.log(rate) + n_clean * np.log1p(-rate)

    llr = log_likelihood((n_toxic + 0.5) / (n_toxic + n_clean + 1)) - log_likelihood(
        base_rate
    )
    return llr > np.log(len(llr) / _CUE_SIGNIFICANCE_LEVEL)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``embeddings`` has a zero row followed by one row per ``known`` hash."""

    known: np.ndarray
    embeddings: np.ndarray
    weights: Weights
    correction: np.ndarray

    def rows(self, tokens: TokenizedTexts) -> np.ndarray:
        """Look up the embedding row index of each token hash. Unknown hashes map to row 0."""
        vocab, blocks = pa.array(self.known), []
        for hashes in tokens.hashes():
            indices = pc.index_in(pa.array(hashes.ravel()), vocab).fill_null(-1)
            blocks.append(indices.to_numpy().reshape(hashes.shape) + 1)
        return np.concatenate(blocks)

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        ngrams = sum(
            self.embeddings.take(rows[..., n], axis=0) for n in range(1, rows.shape[-1])
        )
        return np.concatenate(
            [self.embeddings.take(rows[..., 0], axis=0), ngrams], axis=-1
        )

    def score(self, texts: list[bytes]) -> np.ndarray:
        max_logit, features = self.read(TokenizedTexts(texts))
        return sigmoid(max_logit + features @ self.correction)

    def read(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Score every window and return each text's maximum logit and calibration features."""
        inputs = self.inputs(self.rows(tokens))
        n_extra_words = np.maximum(np.diff(tokens.starts) - WINDOW_WORDS, 0)
        n_windows = 1 - (-n_extra_words // STRIDE_WORDS)
        window_offsets = np.cumsum(n_windows) - n_windows
        window_starts = np.arange(n_windows.sum()) * STRIDE_WORDS
        window_starts += np.repeat(
            tokens.starts[:-1] - window_offsets * STRIDE_WORDS, n_windows
        )
        logits = [
            ForwardPass(
                self.weights, inputs.take(tokens.windows(batch, WINDOW_WORDS), axis=0)
            ).logits
            for batch in np.array_split(
                window_starts, len(window_starts) // _WINDOW_BATCH_SIZE + 1
            )
        ]
        return _pooled(np.concatenate(logits).astype(float), n_windows)


class _Trainer:
    """Trains a model on full texts. ``clean_weight`` corrects for the sample's class balancing."""

    def __init__(
        self, texts: list[bytes], is_toxic: np.ndarray, clean_weight: float, seed: int
    ):
        self._rng = np.random.default_rng(seed)
        self._words = TokenizedTexts(texts)
        # Arrow's pool would otherwise retain the tokenization memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        tokens = self._words
        unique_words = [
            np.unique(text) for text in np.split(tokens.at, tokens.starts[1:-1])
        ]
        text_ids = np.arange(len(texts), dtype=np.int32).repeat(
            list(map(len, unique_words))
        )
        self._uses = text_ids, np.concatenate(unique_words)
        self._is_toxic = is_toxic
        self._clean_weight = clean_weight

        vocab = self._frequent_hashes()
        embeddings = np.zeros((len(vocab) + 1, _EMBEDDING_SIZE), np.float32)
        weights = init_weights(2 * _EMBEDDING_SIZE, _N_HIDDEN, self._rng)
        self.network = ToxicityModel(vocab, embeddings, weights, np.zeros(3))
        self._rows = self.network.rows(tokens)

        is_cue, uncovered = self._explain()
        in_toxic = is_toxic.repeat(np.diff(tokens.starts))
        self._cue_places = np.flatnonzero(in_toxic & is_cue[tokens.at])
        # A toxic text with no cue is still a reliable positive example if it fits in one window.
        is_example = uncovered & (np.diff(tokens.starts) <= WINDOW_WORDS)
        self._toxic_places = np.append(self._cue_places, tokens.starts[:-1][is_example])
        if not len(self._toxic_places):
            self._toxic_places = np.flatnonzero(in_toxic)
        self._clean_places = np.flatnonzero(~in_toxic)
        is_clean = (
            np.bincount(tokens.at[self._clean_places], minlength=len(self._rows)) > 0
        )
        self._harmless = np.append(np.flatnonzero(is_clean & ~is_cue), BLANK)

    def _frequent_hashes(self) -> np.ndarray:
        doc_freqs = np.bincount(self._uses[1])
        hashes = np.empty(0, np.uint64)
        counts = np.empty(0)
        for block in self._words.hashes():
            freqs, doc_freqs = np.split(doc_freqs, [len(block)])
            hashes, inverse = np.unique(
                np.append(hashes, block[block > 0]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.append(counts, freqs.repeat((block > 0).sum(axis=1)))
            )
        most_frequent = np.argsort(-counts, kind="stable")[:_MAX_EMBEDDINGS]
        return hashes[most_frequent[counts[most_frequent] >= _MIN_OCCURRENCES]]

    def _toxic_contexts(self) -> np.ndarray:
        """Count each word's distinct preceding words in toxic texts, ignoring duplicate bigrams."""
        tokens, n_words = self._words, len(self._rows)
        word_ids = tokens.at[self._is_toxic.repeat(np.diff(tokens.starts))]
        bigrams = np.unique(word_ids[1:].astype(np.int64) * n_words + word_ids[:-1])
        return np.bincount(bigrams // n_words, minlength=n_words)

    def _explain(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the distinct words that contain a cue and the toxic texts with no cue.

        Cues are selected greedily, each scored on the toxic texts not yet covered by a cue. This
        avoids flagging the ordinary words of a toxic text, even if it has many duplicates. A stem
        flagged in several words is flagged in its remaining words too, if those also skew toxic.

        Insults tend to co-occur, so greedy selection skips some. These still become cues if their
        number of toxic contexts is statistically significant. Words that occur mostly in clean
        texts are never cues.
        """
        (text_ids, word_ids), rows, is_toxic = self._uses, self._rows, self._is_toxic

        def count_texts(mask: np.ndarray) -> np.ndarray:
            return np.bincount(word_ids[mask], minlength=len(rows))

        def sum_by_hash(word_counts: np.ndarray, selection: np.ndarray) -> np.ndarray:
            counts = word_counts[selection]
            n_rows = len(self.network.embeddings)
            sums = sum(
                np.bincount(column[selection], counts, n_rows) for column in rows.T
            )
            sums[[0, rows[BLANK, 0]]] = 0
            return sums

        n_toxic = count_texts(is_toxic[text_ids])
        n_clean = count_texts(~is_toxic[text_ids])
        weighted_clean = n_clean * self._clean_weight
        base_rate = n_toxic.sum() / len(word_ids)
        is_cue = np.zeros(len(rows), bool)
        uncovered = is_toxic.copy()
        baseline = sum_by_hash(weighted_clean, ~is_cue) + _CUE_SMOOTHING
        n_contexts = sum_by_hash(np.minimum(n_toxic, self._toxic_contexts()), ~is_cue)
        is_significant = _is_significant(
            n_contexts, sum_by_hash(n_clean, ~is_cue), base_rate
        )
        is_significant &= n_contexts > baseline
        is_candidate = (sum_by_hash(n_toxic, ~is_cue) > baseline)[rows].any(axis=1)
        text_ids, word_ids = (
            text_ids[is_candidate[word_ids]],
            word_ids[is_candidate[word_ids]],
        )
        candidates = np.flatnonzero(is_candidate)
        while (
            odds := sum_by_hash(count_texts(uncovered[text_ids]), candidates) / baseline
        ).max() > 1:
            is_cue[candidates[(rows[candidates] == odds.argmax()).any(axis=1)]] = True
            uncovered[text_ids[is_cue[word_ids]]] = False
        skews_toxic = (
            sum_by_hash(n_toxic, ~is_cue)
            > sum_by_hash(weighted_clean, ~is_cue) + _CUE_SMOOTHING
        )
        is_cue |= (is_significant | skews_toxic & (sum_by_hash(is_cue, is_cue) > 1))[
            rows
        ].any(axis=1)
        return is_cue & (n_toxic > n_clean), uncovered

    def _windows_around(self, positions: np.ndarray, n_windows: int) -> np.ndarray:
        sampled_positions = self._rng.choice(positions, n_windows)
        window_starts = sampled_positions - self._rng.integers(
            WINDOW_WORDS, size=n_windows
        )
        text_starts = self._words.starts[self._words.text_of(sampled_positions)]
        return self._words.windows(np.maximum(window_starts, text_starts), WINDOW_WORDS)

    def _clean_windows_with(self, word_ids: np.ndarray, n_windows: int) -> np.ndarray:
        """Sample clean windows and replace one word in each with one of ``word_ids``.

        Some windows are truncated to simulate short texts.
        """
        windows = self._windows_around(self._clean_places, n_windows)
        lengths = np.minimum(
            self._rng.integers(1, 4 * WINDOW_WORDS, n_windows), WINDOW_WORDS
        )
        windows[np.arange(WINDOW_WORDS)[:, None] >= lengths] = BLANK
        sampled_words = self._rng.choice(word_ids, n_windows)
        windows[self._rng.integers(lengths), np.arange(n_windows)] = sampled_words
        return windows

    def _batch(self, hard_negatives: np.ndarray) -> np.ndarray:
        """Build a batch of toxic windows followed by an equal number of clean windows.

        Most cues are placed in clean contexts to avoid overfitting to their original contexts.
        """
        n_augmented = (
            _HALF_BATCH * 3 * len(self._cue_places) // (4 * len(self._toxic_places))
        )
        window_groups = [
            self._clean_windows_with(self._words.at[self._cue_places], n_augmented),
            self._windows_around(self._toxic_places, _HALF_BATCH - n_augmented),
            self._clean_windows_with(hard_negatives, _HALF_BATCH),
        ]
        return np.concatenate(window_groups, axis=1)

    def _hard_words(self) -> np.ndarray:
        """Mine hard negatives: the words from clean texts that the model scores as most toxic."""
        logits = [
            ForwardPass(
                self.network.weights, self.network.inputs(self._rows[None, batch])
            ).logits
            for batch in np.array_split(
                self._harmless, len(self._harmless) // 2**13 + 1
            )
        ]
        return self._harmless[np.argsort(np.concatenate(logits))[-_N_HARD_WORDS:]]

    def fit(self, n_steps: int) -> ToxicityModel:
        model = self.network
        optimiser = Adam(self.network.weights)
        targets = np.repeat(np.float32([1, 0]), _HALF_BATCH)
        for step in range(n_steps):
            if step % _MINE_EVERY == 0:
                hard_negatives = self._hard_words()
            rows = self._rows[self._batch(hard_negatives)]
            result = ForwardPass(model.weights, model.inputs(rows))
            errors = sigmoid(result.logits) - targets
            gradients, d_inputs = result.gradients(errors / len(targets))
            lr_scale = min(1.0, 2 * (1 - step / n_steps))
            optimiser.step(gradients, lr_scale * _NETWORK_RATE)

            time, window, slot = rows.nonzero()
            d_embeddings = d_inputs.reshape(*rows.shape[:2], 2, _EMBEDDING_SIZE)
            flat_idx = rows[time, window, slot, None] * _EMBEDDING_SIZE + np.arange(
                _EMBEDDING_SIZE
            )
            updates = d_embeddings[time, window, np.minimum(slot, 1)] * (
                lr_scale * _EMBEDDING_RATE
            )
            np.subtract.at(model.embeddings.ravel(), flat_idx.ravel(), updates.ravel())
        max_logit, features = model.read(self._words)
        sample_weights = np.where(self._is_toxic, 1.0, self._clean_weight)
        correction = fit_logistic(
            features, self._is_toxic, sample_weights, _CORRECTION_PENALTY, max_logit
        )
        return replace(model, correction=correction)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel | None:
    """Train on full texts within the ``config`` limits. Return None if either class is missing."""
    sample = LabelledSample.draw(docs, labels, config.max_per_label)
    remaining_bytes = [config.max_bytes_per_label] * 2
    selected_rows = []
    for row in sample.gather(length(utf8_bytes("text"))).to_pylist():
        if row["value"] <= remaining_bytes[row["label"]]:
            remaining_bytes[row["label"]] -= row["value"]
            selected_rows.append({"doc_id": row["doc_id"], "label": row["label"]})
    if len({row["label"] for row in selected_rows}) < 2:
        return None
    selected_df = docs.sparkSession.createDataFrame(pa.Table.from_pylist(selected_rows))
    rows = replace(sample, chosen=selected_df).gather(utf8_bytes("text"))
    is_toxic = rows["label"].to_numpy() == 1
    clean_weight = (
        sample.totals[0] / sample.totals[1] * is_toxic.sum() / (~is_toxic).sum()
    )
    trainer = _Trainer(rows["value"].to_pylist(), is_toxic, clean_weight, config.seed)
    return trainer.fit(config.n_steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add or replace a ``score`` column with values from 0 to 1, without a shuffle.

    The score depends only on the full ``text``. Null or empty text is scored as one blank window,
    duplicate rows are each scored, and empty input returns no rows. If ``model`` is None, every
    score is 0.
    """
    if model is None:
        return docs.withColumn("score", lit(0.0))
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = ToxicityModel(**broadcast_params.value)
        for texts in batches:
            chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BATCH_BYTES
            chunks = (
                texts.filter(chunk_ids == n).to_pylist() for n in np.unique(chunk_ids)
            )
            yield pa.array(
                np.concatenate([np.empty(0), *map(local_model.score, chunks)])
            )

    return docs.withColumn(
        "score", arrow_udf(score_texts, "double")(utf8_bytes("text"))
    )


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, training without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return verdicts(score_toxicity(docs, model), MIN_SCORE)
