"""Tests for the tree-based BPE encoder: parity with tiktoken and lossless round trips."""

import hashlib
import struct
import unicodedata
import weakref

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gatehouse.llm.bpe import (
    MULTILINGUAL_RANKS,
    SPLIT_PATTERN,
    BpeCodec,
    bpe_round_trip,
    decode_ids,
    encode_and_decode,
    encode_texts,
    newer_characters,
    read_ranks,
)
from gatehouse.llm.corpus import vocabulary_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

PARTS = st.sampled_from(
    [*"aeinrst  \n\t.-=0'é日😀\x1c\x85\xa0", "the", "tion", "'ll", "aaaa", "  "]
)
TEXTS = (
    st.lists(PARTS, max_size=80).map("".join)
    | st.text("abet", max_size=200)
    | st.text()
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def codec(ranks):
    return BpeCodec(ranks, newer_characters())


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: b"".join(
        struct.pack("<I", token_id) for token_id in encoding.encode_ordinary(text or "")
    )


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXTS)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, expected_ids, text):
    assert codec.encode(text) == expected_ids(text)
    assert codec.decode(codec.encode(text)) == text.encode()


@settings(deadline=None, database=None)
@given(texts=st.tuples(TEXTS, TEXTS, TEXTS))
def test_token_join_is_associative_for_any_split(codec, texts):
    a, b, c = (codec.tokens(text.encode()) for text in texts)
    expected = codec.tokens("".join(texts).encode())
    assert (
        codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c)) == expected
    )


def test_pretokenization_matches_tiktoken_across_code_points(codec, expected_ids):
    chars = (c for c in map(chr, range(0x40000)) if unicodedata.category(c) != "Cs")
    text = "".join(f"{char}'s " for char in chars)
    assert codec.encode(text) == expected_ids(text)


def test_codec_is_freed_when_last_reference_is_deleted(ranks):
    codec = BpeCodec(ranks)
    codec.encode(generate_text(0, 100))
    codec_ref = weakref.ref(codec)
    del codec
    assert codec_ref() is None


def test_edge_case_and_long_texts_round_trip(spark, ranks, expected_ids):
    texts = EDGE_CASE_TEXTS * 2 + [
        " " + "a" * 20_001,
        "-" * 9999,
        " \n" * 20_000,
        generate_text(0, 40_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "token_ids", "decoded"
    )
    actual = decode_ids(encode_texts(docs_df, ranks), ranks).collect()
    assert [row.text for row in actual] == texts
    for row in actual:
        assert (row.token_ids, row.n_tokens * 4) == (
            expected_ids(row.text),
            len(row.token_ids),
        )
        assert row.decoded == (row.text or "").encode()
    single_pass_df = docs_df.select(
        encode_and_decode("text", ranks).alias("trip")
    ).select("trip.*")
    assert single_pass_df.collect() == [(row.token_ids, row.decoded) for row in actual]


def test_newer_unicode_characters_match_tiktoken(spark, ranks, expected_ids):
    texts = [
        f"the{char}'s {char}{char}. 1{char}2 ({char})"
        for char in newer_characters()[::97]
    ]
    actual = encode_texts(documents(spark, texts), ranks).collect()
    assert [row.token_ids for row in actual] == list(map(expected_ids, texts))


def test_empty_input_returns_no_tokens(spark, ranks):
    assert decode_ids(encode_texts(documents(spark, []), ranks), ranks).collect() == []


def test_sample_corpus_matches_tiktoken(spark, small_dir, expected_ids):
    expected = []
    for doc in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        packed_ids = expected_ids(doc.text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed_ids, doc.text.encode())
        )
        expected.append((doc.doc_id, len(packed_ids) // 4, *digests))
    assert sorted(bpe_round_trip(spark, small_dir).collect()) == sorted(expected)
