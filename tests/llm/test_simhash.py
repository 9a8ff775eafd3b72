"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs reference."""

import random

import pytest
from pyspark.sql.functions import col, shiftrightunsigned
from xxhash import xxh64_intdigest

from gatehouse.llm.gray_index import find_hamming_edges, gray_rank
from gatehouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash_near_dedup,
)
from tests.comparing import collect_column, rows_of
from tests.llm.brute_force import components, words
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    tokens = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in words(text)
    ]
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(fingerprints, max_distance=4):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_gray_rank_inverts_gray_code(spark):
    numbers_df = table(
        spark, [(n,) for n in (0, 1, 2, 77, 2**62 + 5, -1, -(2**63))], "n long"
    )
    gray_code = col("n").bitwiseXOR(shiftrightunsigned("n", 1))
    assert collect_column(numbers_df.select(gray_rank(gray_code))) == collect_column(
        numbers_df
    )


@pytest.mark.parametrize(
    "max_distance, page_size", [(4, 1024), (4, 7), (0, 16), (12, 16)]
)
def test_hamming_index_components_match_brute_force(spark, max_distance, page_size):
    rng = random.Random(page_size)
    fingerprints = set()
    for cluster_size in [150] + [4] * 60:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, max_distance + 1))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = table(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = find_hamming_edges(fingerprints_df, max_distance, page_size).collect()
    expected_edges = pairs_within_hamming_distance(
        {fp: fp for fp in fingerprints}, max_distance
    )
    assert components(fingerprints, edges) == components(fingerprints, expected_edges)


def test_edge_case_and_near_duplicate_groups_match_brute_force(spark):
    texts = EDGE_CASE_TEXTS + [generate_text(0, 40_000)] + [generate_text(1, 300)] * 15
    texts += [
        apply_random_edits(generate_text(i % 3, 400), i, i % 4) for i in range(30)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id", "node", "id"
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    component_ids = components(
        fingerprints, pairs_within_hamming_distance(fingerprints)
    )
    actual = find_near_duplicate_groups(docs_df).collect()
    assert sorted(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    duplicate_text = generate_text(1, 50)
    unique_text = generate_text(2, 50)
    docs_df = documents(
        spark,
        [
            duplicate_text,
            duplicate_text,
            duplicate_text,
            unique_text,
            generate_text(3, 50),
        ],
        [3, 3, 9, 5, None],
    )
    docs_df = with_conflicting_columns(docs_df, "row", "component_id")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_column(deduplicated_df), key=str) == [3, 5, None]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_groups_match_brute_force(spark, small_dir):
    docs = rows_of(spark.read.parquet(f"{small_dir}/documents.parquet"))
    fingerprints = {row["doc_id"]: plain_fingerprint(row["text"]) for row in docs}
    component_ids = components(
        fingerprints, pairs_within_hamming_distance(fingerprints)
    )
    actual = simhash_near_dedup(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (i, f"{fingerprints[i]:016x}", component_ids[i]) for i in fingerprints
    )
