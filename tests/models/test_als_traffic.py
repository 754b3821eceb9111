"""Test that ALS avoids shuffling a large user factor table to the tiles of a small catalogue."""

from showtide.models import als
from showtide.operators import tiles
from tests.support import rows
from tests.support.comparison import assert_tables_equal


def test_fit_without_shuffling_user_factors_matches_join_based_fit(spark, monkeypatch):
    matrix = rows.matrix(spark, rows.skewed_weights())
    config = als.AlsConfig(factors=3, iterations=2, alpha=2.0)
    monkeypatch.setattr(tiles, "BROADCAST_BYTES", 1000)
    with monkeypatch.context() as patch:
        patch.delattr(als._JoinedFactors, "meet")
        without_join = als.fit(matrix, config)
    monkeypatch.setattr(als, "EQUATION_BYTES", 0)
    with_join = als.fit(matrix, config)
    assert_tables_equal(without_join.users, with_join.users)
    assert_tables_equal(without_join.shows, with_join.shows)
