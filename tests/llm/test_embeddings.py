"""Tests for embedding near-duplicate detection against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from gatehouse.llm.cells import fit_codebooks, find_nearest_cells
from gatehouse.llm.embeddings import (
    SearchConfig,
    embedding_near_dedup,
    find_near_duplicate_vectors,
)
from tests.llm.brute_force import components
from tests.llm.made_up import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_links(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    component_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def actual_links(spark, vectors, config):
    result_df = find_near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA), config
    )
    return sorted(map(tuple, result_df.collect()))


def test_link_counts_are_exact_when_duplicate_cluster_spans_shards(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(500, 32)))
    cluster = vectors_at_cosine(base[[0] * 300], 0.99, rng)
    similar = vectors_at_cosine(base[1:40], 0.97, rng)
    below_threshold = vectors_at_cosine(base[40:80], 0.8999999, rng)
    vectors = rng.permutation(
        np.vstack([base, cluster, cluster[[0] * 200], 7 * similar, below_threshold])
    )
    actual = actual_links(spark, vectors, SearchConfig(shard_size=200))
    assert [row[:4] for row in actual] == reference_links(vectors)


def test_search_expands_when_audited_recall_is_too_low(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(600, 64)))
    vectors = np.vstack([base, vectors_at_cosine(base, 0.9000001, rng)])
    actual = actual_links(
        spark, vectors, SearchConfig(shard_size=40, n_probes=2, beam=2, sample_size=200)
    )
    assert {row[1] for row in actual} <= {0, 1}
    assert np.mean([row[1] for row in actual]) >= 0.9 and actual[0][4] >= 0.95


def test_links_duplicate_rows_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [(30, [0.0, 1.0]), (30, [0.0, 1.0]), (None, [-0.0, 1.0])]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            table(spark, rows, VECTOR_SCHEMA), "node", "vector", "kept"
        )
    )
    assert result_df.drop("audited_recall").orderBy("vec_id").collect() == [
        (None, 2, 30, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)],
        *[(30, 2, 30, True)] * 2,
    ]


def test_nearest_cells_match_brute_force_with_multiple_codebooks():
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(300, 6)))
    codebook_a, codebook_b = fit_codebooks(vectors, n_cells=2000)
    centroids = np.array([np.r_[a, b] for a in codebook_a for b in codebook_b])
    expected = np.argsort(-vectors @ centroids.T)[:, :4]
    assert (
        find_nearest_cells(vectors, [codebook_a, codebook_b], 4).tolist()
        == expected.tolist()
    )


def test_empty_input_returns_no_links(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect() == []


def test_sample_embedding_link_counts_match_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    actual = embedding_near_dedup(spark, small_dir).orderBy("vec_id").collect()
    expected = reference_links(np.array([row.embedding for row in rows]))
    assert [row.n_links for row in actual] == pytest.approx(
        [row[1] for row in expected]
    )
