"""Test that sparse matrix product tiles are bounded by output size as well as input size."""

import pytest
from pyspark.sql import functions as F

from showtide.operators import neighbors, sparse, tiles
from tests.support import rows
from tests.support.comparison import assert_tables_equal, to_tuples


@pytest.fixture
def matrix(spark):
    return rows.matrix(spark, rows.skewed_weights())


def test_rankings_over_tile_limit_are_split_across_tasks(matrix, monkeypatch):
    expected = neighbors.audience_neighbors_by_shrink(matrix, [0, 3], k=6).toArrow()
    monkeypatch.setattr(tiles, "RESULTS_PER_TILE", 50)
    tiled_df = neighbors.audience_neighbors_by_shrink(matrix, [0, 3], k=6)
    assert (
        max(
            count
            for _, count in to_tuples(tiled_df.groupBy(F.spark_partition_id()).count())
        )
        < expected.num_rows / 2
    )
    assert_tables_equal(tiled_df, expected)


def test_partial_sums_over_tile_limit_are_split_across_tasks(matrix, monkeypatch):
    expected = neighbors.audience_neighbors(matrix, k=6, shrink=3).toArrow()
    monkeypatch.setattr(sparse, "ENTRIES_PER_TILE", 150)
    monkeypatch.setattr(sparse, "SUMS_PER_TILE", 200)
    vectors_df = matrix.selectExpr("tv_show_id AS id", "user_id AS key")
    tiling = sparse._Tiling.fit(vectors_df, vectors_df, 6, 1)
    assert tiling.key_blocks == 2 and tiling.left_blocks >= 3
    assert_tables_equal(neighbors.audience_neighbors(matrix, k=6, shrink=3), expected)
