"""Tests for substring deduplication and BWT merging against brute-force references."""

import hashlib
import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatehouse.llm import repeats
from gatehouse.llm.bwt import BwtShards, transform
from gatehouse.llm.repeats import find_repeats, remove_repeats, suffix_array_dedup
from tests.comparing import rows_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

STRINGS = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=12).map(bytes)


def reference_repeats(texts, window):
    """Yield the duplicate byte spans and the remaining bytes for each text."""
    seen = set()
    for text in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(text[start : start + window])
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield [run.span() for run in re.finditer(b"x+", duplicate_mask)], remaining


def actual_repeats(docs_df, *size_args):
    rows = find_repeats(docs_df, *size_args).orderBy("doc_id").collect()
    return [(list(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4))
def test_merged_shards_match_global_bwt_and_lcp_array(groups):
    strings = [string for group in groups for string in group]
    shards = BwtShards([transform(group) for group in groups])
    interleave, lcp = shards.merge(depth=13)
    assert shards.symbols[interleave].tolist() == transform(strings).tolist()
    string_ids, offsets = shards.locate()
    suffixes = [strings[string_ids[row]][offsets[row] :] for row in interleave]
    assert suffixes == sorted(s[i:] for s in strings for i in range(len(s) + 1))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


def test_edge_case_long_and_duplicate_texts_match_reference(spark):
    passage = generate_text(0, 70)
    long_text = generate_text(1, 30_000)
    texts = EDGE_CASE_TEXTS * 2 + [
        long_text,
        apply_random_edits(long_text, 0, 20),
        "ab" * 20_000,
        passage + passage,
    ]
    texts += [
        generate_text(i + 10, 30) + passage + generate_text(i + 100, 30)
        for i in range(40)
    ]
    texts += [
        f"<{long_text.encode()[500 : 500 + n].decode(errors='ignore')}>"
        for n in (99, 100, 101)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "id", "row", "spans", "bytes", "start", "kept"
    )
    assert actual_repeats(docs_df) == list(reference_repeats(texts, 100))


@pytest.mark.parametrize("window", [1, 9, 20])
def test_resplitting_skewed_anchors_preserves_result(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [5, 1], k=rng.randrange(120))) for _ in range(40)
    ]
    assert actual_repeats(documents(spark, texts), window, 8) == list(
        reference_repeats(texts, window)
    )


def test_resplitting_skewed_periodic_texts_avoids_row_explosion(spark, monkeypatch):
    # Synthetic spam: one phrase, repeated a different number of times in each text.
    texts = [
        generate_text(i, 5)
        + "tick tock " * (100 + 7 * i % 30)
        + generate_text(i + 50, 5)
        for i in range(30)
    ]
    original_resplit = repeats._cut_again
    segment_counts = []

    def resplit_spy(*args):
        segments_df = original_resplit(*args)
        segment_counts.append(segments_df.count())
        return segments_df

    monkeypatch.setattr(repeats, "_cut_again", resplit_spy)
    assert actual_repeats(documents(spark, texts), 100, 512) == list(
        reference_repeats(texts, 100)
    )
    assert len(segment_counts) == 2
    assert sum(segment_counts) < sum(map(len, texts)) / 30


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(0, 60)
    docs_df = with_conflicting_columns(
        documents(spark, [text] * 4 + [None], [None, 7, -2, -2, 8]), "kept", "row"
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert cleaned_df.select("doc_id", "text", "n_chars").orderBy(
        "doc_id"
    ).collect() == [
        (None, "", 0),
        (-2, text, len(text)),
        (-2, text, len(text)),
        (7, "", 0),
        (8, None, 0),
    ]


def test_drops_multibyte_character_split_by_span_boundary(spark):
    cleaned_df = remove_repeats(
        documents(spark, ["1 sharedé", "2-sharedè."]), min_bytes=6
    )
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == [
        "1 sharedé",
        "2-.",
    ]


def test_empty_input_returns_no_repeats(spark):
    assert actual_repeats(documents(spark, [])) == []


def test_sample_corpus_matches_reference(spark, small_dir):
    docs = rows_of(
        spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id")
    )
    expected = [
        (
            doc["doc_id"],
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, reference_repeats([doc["text"] for doc in docs], 100)
        )
        for n_bytes in [len(doc["text"].encode())]
    ]
    assert suffix_array_dedup(spark, small_dir).orderBy("doc_id").collect() == expected
