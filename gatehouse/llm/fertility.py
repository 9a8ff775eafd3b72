"""Text quality rules based on tokenization metrics from public vocabularies.

Low-quality text has unusually short or long tokens, frequent byte fallback, or low token diversity.
Typical values vary by language and script, so each group gets its own outlier bounds, computed from
the quartiles of all its documents that pass the base rules.
"""

import unicodedata
from array import array
from collections import Counter
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    percentile,
    struct,
    when,
)

from gatehouse.llm.bpe import MULTILINGUAL_RANKS, SPLIT_PATTERN, read_ranks
from gatehouse.llm.corpus import (
    MemoCache,
    map_values,
    read_table,
    materialize,
    utf8_bytes,
    vocabulary_path,
)
from gatehouse.llm.text_counts import TextCounts, byte_counts, compute_text_counts
from gatehouse.operators.skew import salted_join

PIECE_MODEL = "piece_bpe_32k.model"

# Longer words are tokenized in chunks, because the tokenizers slow down on very long words.
_WORD_PART_CHARS = 256
_IQR_PER_STDDEV = 1.349

# Floor on each metric's standard deviation, however uniform a group's documents are.
_MIN_STDDEV = {
    "chars_per_token": 0.08,
    "fallback_share": 0.02,
    "entropy": 0.3,
    "collision_entropy": 0.2,
}
_METRICS = {
    f"{vocabulary}_{metric}": metric
    for vocabulary in ("piece", "byte")
    for metric in _MIN_STDDEV
}
_METRICS_SCHEMA = ", ".join(
    [f"{name} long" for name in TextCounts._fields]
    + ["script string"]
    + [f"{name} double" for name in _METRICS]
)


@dataclass(frozen=True)
class QualityRuleConfig:
    """Base rule limits, the outlier threshold in standard deviations, and the minimum group size."""

    min_words: int = 50
    max_repeat_percent: int = 50
    band_deviations: float = 6.0
    min_band_docs: int = 30


@dataclass(frozen=True)
class Vocabularies:
    """A SentencePiece model with byte fallback, and the ranks of a byte-level BPE."""

    piece_model: bytes
    byte_ranks: dict[bytes, int]

    @classmethod
    def read(cls, folder: str | None = None) -> "Vocabularies":
        model = Path(vocabulary_path(PIECE_MODEL, folder)).read_bytes()
        return cls(model, read_ranks(vocabulary_path(MULTILINGUAL_RANKS, folder)))


def _get_script(char: str) -> str | None:
    return (
        unicodedata.name(char, "UNNAMED").split()[0].lower() if char.isalpha() else None
    )


def _compute_token_metrics(
    n_chars: int, token_counts: np.ndarray, is_fallback: np.ndarray
) -> list[float]:
    """Compute characters per token, fallback share and both entropies from token counts.

    Shannon entropy grows with text length. Collision entropy, based on the probability that two
    tokens are equal, does not, so its bounds are much tighter.
    """
    n_tokens = max(float(token_counts.sum()), 1.0)
    probs = token_counts / n_tokens
    collision_prob = (token_counts @ (token_counts - 1) + 1) / (
        n_tokens * (n_tokens - 1) + 1
    )
    entropies = probs @ -np.log2(probs), -np.log2(collision_prob)
    return [n_chars / n_tokens, probs @ is_fallback, *entropies]


class _TextProfiler:
    """Computes text metrics, tokenizing each word separately as if it followed a space."""

    def __init__(self, piece_model: bytes, byte_ranks: dict[bytes, int]):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._bytes = tiktoken.Encoding(
            "fertility",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        # Byte-level BPE ids are offset by the SentencePiece vocabulary size. A byte-level token
        # counts as a fallback if it contains a partial UTF-8 character.
        self._n_pieces = len(self._pieces)
        self._is_fallback = np.zeros(
            self._n_pieces + max(byte_ranks.values()) + 1, bool
        )
        self._is_fallback[: self._n_pieces] = self._pieces.is_byte(
            list(range(self._n_pieces))
        )
        for token, rank in byte_ranks.items():
            decoded = token.decode(errors="ignore")
            self._is_fallback[self._n_pieces + rank] = decoded.encode() != token
        self._ids = MemoCache(self._word_ids, max_entries=2**19)
        self._scripts = MemoCache(_get_script)

    def __call__(self, text: bytes) -> tuple:
        words = text.split()
        byte_histogram = byte_counts(text)
        text_counts = compute_text_counts(text, words, byte_histogram)
        tokens = np.frombuffer(b"".join(map(self._ids.__getitem__, words)), np.int32)
        ids, token_counts = np.unique(tokens, return_counts=True)
        split_idx = np.searchsorted(ids, self._n_pieces)
        metrics = []
        for vocab_slice in (slice(split_idx), slice(split_idx, None)):
            metrics += _compute_token_metrics(
                text_counts.word_chars,
                token_counts[vocab_slice],
                self._is_fallback[ids[vocab_slice]],
            )
        return *text_counts, self._main_script(text, byte_histogram), *metrics

    def _word_ids(self, word: bytes) -> bytes:
        chars, ids = word.decode(errors="replace"), []
        for start in range(0, len(chars), _WORD_PART_CHARS):
            chunk = chars[start : start + _WORD_PART_CHARS]
            ids += self._pieces.encode(chunk)
            ids += [
                self._n_pieces + rank
                for rank in self._bytes.encode_ordinary(f" {chunk}")
            ]
        return array("i", ids).tobytes()

    def _main_script(self, text: bytes, byte_histogram: np.ndarray) -> str:
        script_counts = Counter(
            none=0, latin=byte_histogram[65:91].sum() + byte_histogram[97:123].sum()
        )
        if byte_histogram[0xC0:].sum() > script_counts["latin"]:
            for char, count in Counter(text.decode(errors="replace")).items():
                if not char.isascii() and self._scripts[char]:
                    script_counts[self._scripts[char]] += count
        return max(script_counts, key=script_counts.get)


def _metric_bounds(name: str, rules: QualityRuleConfig) -> Column:
    """Build the aggregate expression for a metric's lower and upper bounds.

    Values are rounded so that a group's exact quartiles need only a bounded frequency table.
    """
    quartiles = percentile(F.round(name, 2), [0.25, 0.5, 0.75])
    stddev = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    half_width = rules.band_deviations * greatest(
        stddev, lit(_MIN_STDDEV[_METRICS[name]])
    )
    # A low fallback share or high entropy is not a quality problem, so those bounds are one-sided.
    low = when(lit(not name.endswith("fallback_share")), quartiles[1] - half_width)
    high = when(lit(not name.endswith("entropy")), quartiles[1] + half_width)
    return struct(low.alias("low"), high.alias("high")).alias(name)


def _compute_group_bounds(
    doc_metrics: DataFrame, rules: QualityRuleConfig
) -> DataFrame:
    """Compute ``bands`` per ``lang`` and ``script``, using script-level bounds for small groups."""
    passing_docs = doc_metrics.where("NOT base_failed")
    bounds = struct(*map(partial(_metric_bounds, rules=rules), _METRICS))
    bounds_or_null = when(F.count("*") >= rules.min_band_docs, bounds)
    lang_bounds = passing_docs.groupBy("lang", "script").agg(
        bounds_or_null.alias("own")
    )
    script_bounds = passing_docs.groupBy("script").agg(bounds_or_null.alias("wider"))
    return lang_bounds.join(script_bounds, "script").selectExpr(
        "lang", "script", "coalesce(own, wider) AS bands"
    )


def apply_quality_rules(
    docs: DataFrame,
    vocabularies: Vocabularies,
    rules: QualityRuleConfig = QualityRuleConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, counts, flags, metrics and violated bounds (``outside``).

    A document is ``base_failed`` if it has too few words or too many in repeated windows, and
    ``kept`` if it passes the base rules and all bounds. Null text has no words and all-zero metrics.
    A null ``lang`` is treated as a separate language. No bounds apply if even the script has too few
    documents. Duplicate rows are each counted and returned. Other columns are ignored, and empty
    input returns no rows.
    """
    vocabularies_bc = docs.sparkSession.sparkContext.broadcast(vars(vocabularies))
    metrics = map_values(
        utf8_bytes("text"),
        lambda: _TextProfiler(**vocabularies_bc.value),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    doc_metrics = materialize(
        docs.select(
            "doc_id", coalesce("lang", lit("")).alias("lang"), metrics.alias("found")
        )
        .select("doc_id", "lang", "found.*")
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
    )
    violations = (
        expr(
            f"if({name} < bands.{name}.low OR {name} > bands.{name}.high, '{name}', NULL)"
        )
        for name in _METRICS
    )
    return (
        salted_join(
            doc_metrics,
            _compute_group_bounds(doc_metrics, rules),
            ["lang", "script"],
            ["doc_id"],
            "left",
        )
        .withColumn("outside", array_compact(F.array(*violations)))
        .withColumn("kept", expr("NOT base_failed AND size(outside) = 0"))
        .select(
            "doc_id",
            *TextCounts._fields,
            "base_failed",
            "kept",
            "script",
            *_METRICS,
            "outside",
        )
    )


def quality_rules(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return the text counts, token metrics and quality flags for every document."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, Vocabularies.read(vocabulary_dir))
