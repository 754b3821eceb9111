"""Tests that vector search tiles are bounded by output size as well as input size."""

import numpy as np
from pyspark.sql import functions as F

from showtide.operators import retrieval, tiles
from tests.support import rows
from tests.support.comparison import assert_tables_equal, to_tuples


def test_large_results_are_split_across_more_partitions(spark, monkeypatch):
    rng = np.random.default_rng(0)
    users = rows.vectors(spark, "user_id", rng.normal(size=(800, 4)))
    shows = rows.vectors(spark, "tv_show_id", rng.normal(size=(20, 4)))
    expected = retrieval.recommend(users, shows, None, 10).toArrow()
    monkeypatch.setattr(tiles, "RESULTS_PER_TILE", 400)
    tiled = retrieval.recommend(users, shows, None, 10)
    assert (
        max(
            count
            for _, count in to_tuples(tiled.groupBy(F.spark_partition_id()).count())
        )
        < 800
    )
    assert_tables_equal(tiled, expected)
