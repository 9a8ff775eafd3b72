"""Vector clustering, fitted on a bounded sample, used to partition a graph index into shards."""

import math

import numpy as np
import pyarrow as pa

# Maximum centroids per codebook. For more cells, the dimensions are split across codebooks and a
# cell combines one centroid from each (Babenko and Lempitsky, "The Inverted Multi-Index").
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 10
_ROW_BATCH_SIZE = 4096


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalized vectors zero-padded to ``width``, and their original dimensions.

    The input vectors must be finite and non-zero.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    dimensions = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < dimensions[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), dimensions


def _fit_spherical_kmeans(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = np.random.default_rng(0).normal(size=(n_centroids, vectors.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        # Include each centroid in its own sum, so that an empty cluster keeps its centroid.
        sums = centroids.copy()
        for batch in np.array_split(vectors, len(vectors) // _ROW_BATCH_SIZE + 1):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
        )
    return centroids


def fit_codebooks(sample: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Fit one codebook per contiguous subspace, giving about ``n_cells`` cells in total."""
    n_codebooks = min(
        max(math.ceil(math.log(n_cells, _MAX_CENTROIDS)), 1), sample.shape[1]
    )
    n_centroids = min(math.ceil(n_cells ** (1 / n_codebooks)), _MAX_CENTROIDS)
    return [
        _fit_spherical_kmeans(subvectors, n_centroids)
        for subvectors in np.array_split(sample, n_codebooks, axis=1)
    ]


def find_nearest_cells(
    vectors: np.ndarray, codebooks: list[np.ndarray], n_nearest: int
) -> np.ndarray:
    """Return each vector's ``n_nearest`` cells (or all cells, if fewer exist), nearest first."""
    cells = np.zeros((len(vectors), 1), np.int64)
    scores = np.zeros((len(vectors), 1))
    row_idx = np.arange(len(vectors))[:, None]
    for subvectors, centroids in zip(
        np.array_split(vectors, len(codebooks), axis=1), codebooks
    ):
        total_scores = (
            scores[:, :, None] + (subvectors @ centroids.T)[:, None]
        ).reshape(len(vectors), -1)
        top_k = np.argsort(-total_scores)[:, :n_nearest]
        prev_idx, centroid_idx = np.divmod(top_k, len(centroids))
        cells = cells[row_idx, prev_idx] * len(centroids) + centroid_idx
        scores = total_scores[row_idx, top_k]
    return cells
