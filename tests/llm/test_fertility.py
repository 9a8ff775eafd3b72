"""Tests for base counts against a Python reference, and fertility bands on synthetic and sample data."""

import re
from collections import Counter

import pytest
import sentencepiece

from gatehouse.llm.fertility import Vocabularies, apply_quality_rules, quality_rules
from tests.llm.brute_force import words
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabularies():
    return Vocabularies.read()


def plain_counts(text):
    doc_words = words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(doc_words[i : i + 3]) for i in range(len(doc_words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(bool(words(line)) and line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(doc_words) < 50 or 100 * len(repeated_positions) > 50 * len(doc_words),
    )


def numbered_words(n_words):
    return " ".join(f"w{i}" for i in range(n_words))


def test_counts_match_reference_for_edge_case_and_boundary_texts(spark, vocabularies):
    texts = EDGE_CASE_TEXTS + [
        "a\n\n \n \na\na \na\r\n<#>",
        numbered_words(49),
        numbered_words(50),
        generate_text(0, 20_000),
    ]
    texts += [f"{numbered_words(75)} {numbered_words(n)}" for n in (25, 26)] + [
        "x" * 100_000
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "kept", "script", "n_words", "found"
    )
    actual = (
        apply_quality_rules(docs_df.union(docs_df), vocabularies)
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row)[1:7] for row in actual[::2]] == list(map(plain_counts, texts))
    assert actual[::2] == actual[1::2] and all(
        row.kept != row.base_failed for row in actual
    )


def test_fertility_bands_are_applied_per_script(spark, vocabularies):
    to_ethiopic = str.maketrans({chr(97 + i): chr(0x1200 + i) for i in range(26)})
    texts = [generate_text(i, 100 + i) for i in range(40)]
    texts += [text.translate(to_ethiopic) for text in texts]
    # Deliberately corrupted texts: one mimics a navigation menu, the other has out-of-vocabulary symbols.
    texts += [texts[0].replace(" ", " | "), texts[1].replace(" ", "\U0001d11e ")]
    actual = (
        apply_quality_rules(documents(spark, texts), vocabularies)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [True] * 80 + [False] * 2
    assert [actual[i].script for i in (0, 40, 81)] == ["latin", "ethiopic", "latin"]
    assert actual[40].piece_fallback_share > actual[81].piece_fallback_share
    assert "piece_fallback_share" in actual[81].outside

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies.piece_model
    )
    n_tokens = len(tokenizer.encode(" ".join(words(texts[0]))))
    assert actual[0].piece_chars_per_token == pytest.approx(
        actual[0].word_chars / n_tokens
    )


def test_empty_input_returns_no_rows(spark, vocabularies):
    assert apply_quality_rules(documents(spark, []), vocabularies).collect() == []


def test_fertility_bands_separate_high_and_low_quality_sample_documents(
    spark, medium_dir
):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    result_df = (
        quality_rules(spark, medium_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_counts = Counter((row.quality, row.kept) for row in result_df.collect())
    assert confusion_counts[1, False] <= 0.01 * confusion_counts[1, True]
    assert confusion_counts[0, True] <= 0.2 * confusion_counts[0, False]
