"""Test that a graph propagation step, which LightGCN runs hundreds of times, finds distinct shows by counting."""

import numpy as np

from showtide.functions import arrays


def test_dense_blocks_avoid_sorting_for_small_catalogue(monkeypatch):
    matrix = np.maximum(np.random.default_rng(2).normal(-1.5, size=(96, 200)), 0)
    row_indices, col_indices = np.nonzero(matrix)
    reconstructed = np.zeros_like(matrix)
    monkeypatch.delattr(np, "unique")
    for block_rows, block_cols, block in arrays.iter_dense_blocks(
        (matrix > 0).sum(axis=1), col_indices, matrix[row_indices, col_indices]
    ):
        reconstructed[block_rows, block_cols] = block
    assert np.array_equal(reconstructed, matrix)
