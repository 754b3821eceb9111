"""Tests that the self-product of a large interaction matrix scans its input once and streams partial sums."""

import pytest

from showtide.operators import neighbors, sparse
from tests.support import rows
from tests.support.comparison import assert_tables_equal


@pytest.mark.parametrize("shrink", [0, 3])
def test_large_self_product_streams_partial_sums(spark, monkeypatch, capsys, shrink):
    matrix = rows.matrix(spark, rows.skewed_weights())
    expected = neighbors.audience_neighbors(matrix, k=6, shrink=shrink).toArrow()
    monkeypatch.setattr(sparse, "ENTRIES_PER_TILE", 18)
    streamed = neighbors.audience_neighbors(matrix, k=6, shrink=shrink)
    streamed.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "CoGroups" not in plan
    assert_tables_equal(streamed, expected)
