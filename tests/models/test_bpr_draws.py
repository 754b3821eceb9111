"""Test that BPR's counting-based lookup of unwatched and updated shows matches searching and sorting."""

import numpy as np
import pytest

from showtide.functions import arrays


@pytest.mark.parametrize("end", [30, 300, 30_000])
def test_unique_with_counts_matches_numpy_unique(end):
    values = np.random.default_rng(4).integers(end, size=100)
    reference = np.unique(values, return_inverse=True, return_counts=True)
    for actual, expected in zip(
        arrays.unique_with_counts(values, end), reference, strict=True
    ):
        assert np.array_equal(actual, expected)
