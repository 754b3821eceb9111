"""Test that training, merging and retrieval use little Python worker memory beyond the shard's vectors."""

import numpy as np
import pyarrow as pa
import pytest

from showtide.functions.arrays import scatter_add
from showtide.operators import retrieval
from tests.operators.test_tiling import assert_top_k
from tests.support import rows


def test_scatter_add_matches_dense_bincount():
    rng = np.random.default_rng(1)
    indices = rng.integers(200, size=500)
    values = rng.normal(size=500).astype(np.float32)
    assert np.array_equal(
        scatter_add(indices, values, 300),
        np.bincount(indices, values, 300).astype(np.float32),
    )


def test_users_are_scored_in_bounded_batches(spark, monkeypatch, rows_per_batch):
    best_per_row = retrieval.best_per_row

    def checked_best_per_row(scores, *args):
        if len(scores) > rows_per_batch:
            raise MemoryError(f"{len(scores)} users at once")
        return best_per_row(scores, *args)

    monkeypatch.setattr(retrieval, "best_per_row", checked_best_per_row)
    weights = rows.skewed_weights(200, 40)
    rng = np.random.default_rng(0)
    user_factors, show_factors = (
        rng.normal(size=(count, 4)) for count in weights.shape
    )
    factor_dfs = rows.vectors(spark, "user_id", user_factors), rows.vectors(
        spark, "tv_show_id", show_factors
    )
    assert_top_k(
        retrieval.recommend(*factor_dfs, rows.matrix(spark, weights), 5),
        user_factors @ show_factors.T,
        weights == 0,
        5,
    )
