"""Tests that sparse product tasks process left-side vectors in small batches, regardless of tile size."""

import numpy as np
import pyarrow as pa
import pytest

from showtide.operators import neighbors, sparse, tiles
from tests.operators.test_tiling import WEIGHTS, assert_top_k
from tests.support import rows


@pytest.fixture
def small_pieces_only(rows_per_batch, monkeypatch) -> None:
    """Fail any task that processes more than `rows_per_batch` left-side vectors at once."""
    original_stripes = sparse.stripes

    def checked_stripes(num_vectors: int, size: int):
        if num_vectors > rows_per_batch:
            raise MemoryError(f"{num_vectors} left vectors at once")
        return original_stripes(num_vectors, size)

    monkeypatch.setattr(sparse, "stripes", checked_stripes)


def top_k_cosine_similarities(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return each row's cosine similarity to its `k` nearest neighbors (excluding itself), with zeros elsewhere."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T * (1 - np.eye(len(unit_vectors)))
    return np.where(similarities >= np.sort(similarities)[:, [-k]], similarities, 0)


@pytest.mark.parametrize("size", [1, 2, 3, 20])
def test_rebatch_never_splits_an_id_across_batches(size):
    ids = [1, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    batches = [
        batch["id"].to_pylist()
        for batch in tiles.rebatch_by_id(pa.table({"id": ids}).to_batches(size))
    ]
    assert sum(batches, []) == ids and sum(len(set(batch)) for batch in batches) == 5
    assert all(0 < len(batch) < size + 5 for batch in batches)


@pytest.mark.usefixtures("small_pieces_only")
def test_audience_neighbor_recommendations_process_users_in_batches(spark):
    matrix = rows.matrix(spark, WEIGHTS)
    scores = WEIGHTS @ top_k_cosine_similarities(WEIGHTS.T, 6)
    recommendations = neighbors.recommend(
        matrix, neighbors.audience_neighbors(matrix, k=6), 5
    )
    assert_top_k(recommendations, scores, (scores > 0) & (WEIGHTS == 0), 5)


@pytest.mark.usefixtures("small_pieces_only")
def test_term_neighbor_recommendations_process_users_in_batches(spark):
    term_matrix = np.maximum(
        np.random.default_rng(1).normal(size=(30, WEIGHTS.shape[1])), 0
    )
    weights = rows.matrix(spark, term_matrix).selectExpr(
        "tv_show_id", "concat('term ', user_id) AS term", "weight"
    )
    scores = WEIGHTS @ top_k_cosine_similarities(term_matrix.T, 6)
    recommendations = neighbors.recommend(
        rows.matrix(spark, WEIGHTS), neighbors.term_neighbors(weights, k=6), 10
    )
    assert_top_k(recommendations, scores, (scores > 0) & (WEIGHTS == 0), 10)


@pytest.mark.usefixtures("small_pieces_only")
def test_large_self_product_processes_shows_in_batches(spark, monkeypatch):
    weights = rows.skewed_weights(200, 40)
    monkeypatch.setattr(sparse, "ENTRIES_PER_TILE", np.count_nonzero(weights) // 10)
    similarities = top_k_cosine_similarities(weights.T, 6)
    assert_top_k(
        neighbors.audience_neighbors(rows.matrix(spark, weights), k=6),
        similarities,
        similarities > 0,
        6,
    )
