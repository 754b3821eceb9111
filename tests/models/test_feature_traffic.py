"""Test that show features are broadcast to avoid shuffling the candidates."""

from showtide.operators import features
from showtide.queries.dataset import Dataset
from tests.support import rows
from tests.support.rows import at


def test_joining_show_features_does_not_shuffle_candidates(
    spark, made_up_tables, pooled, shuffled_columns
):
    data = Dataset(spark, made_up_tables)
    history_df = rows.matched(spark, [(1, 0, at("08:00"))])
    airings_df = rows.airings(spark, [(1, 0, at("10:00"), at("11:00"))])
    features_df = features.ranker_features(
        data.pool, data.feed, ["cf"], history_df, airings_df, data.catalog, at("09:00")
    )
    assert shuffled_columns(features_df).isdisjoint(
        {"hour_sin", "days_ahead", "near_airtime", "genre_idx"}
    )
    assert not shuffled_columns(features.with_people(pooled, data.catalog))
