"""Test that distributed training agrees across small- and large-input code paths and recovers synthetic preferences."""

import logging
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from showtide.models import als, training
from showtide.models.network import Network
from showtide.operators import tiles
from tests.support import rows
from tests.support.comparison import assert_tables_equal, to_tuples

NUM_PREFERENCE_GROUPS = 3


@pytest.fixture
def planted(spark):
    """Return interactions for 60 users who each watched seven of the ten shows in their preference group.

    A random unwatched show belongs to the user's group with probability 3/23.
    """
    rng = np.random.default_rng(5)
    weights = np.zeros((60, 30))
    for user, row in enumerate(weights):
        row[
            rng.choice(
                np.arange(user % NUM_PREFERENCE_GROUPS, 30, NUM_PREFERENCE_GROUPS),
                7,
                replace=False,
            )
        ] = 5.0
    return rows.matrix(spark, weights)


def preference_match_rate(recommendations) -> float:
    return fmean(
        user % NUM_PREFERENCE_GROUPS == show % NUM_PREFERENCE_GROUPS
        for user, show in to_tuples(recommendations, "user_id", "tv_show_id")
    )


def test_als_recovers_preferences_when_audiences_span_multiple_tasks(
    planted, monkeypatch
):
    monkeypatch.setattr(als, "PAIRS_PER_TILE", 15)
    monkeypatch.setattr(als, "tiles_for", lambda *sizes: 3)
    assert (
        preference_match_rate(
            als.recommend(planted, 3, als.AlsConfig(factors=3, iterations=2))
        )
        > 0.9
    )


def test_als_factors_are_unchanged_when_hot_show_is_split(spark, monkeypatch):
    matrix = rows.matrix(spark, rows.skewed_weights())
    config = als.AlsConfig(factors=3, iterations=2)
    unsplit = als.fit(matrix, config)
    monkeypatch.setattr(als, "PAIRS_PER_TILE", 35)
    split = als.fit(matrix, config)
    assert_tables_equal(split.users, unsplit.users)
    assert_tables_equal(split.shows, unsplit.shows)


@pytest.mark.parametrize("limit", [0, 1000], ids=["neither side", "only the shows"])
def test_als_factors_are_independent_of_broadcast_strategy(spark, monkeypatch, limit):
    matrix = rows.matrix(spark, rows.skewed_weights())
    config = als.AlsConfig(factors=3, iterations=2)
    with_broadcast = als.fit(matrix, config)
    monkeypatch.setattr(tiles, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(als, "PAIRS_PER_TILE", 35)
    with_join = als.fit(matrix, config)
    assert_tables_equal(with_join.users, with_broadcast.users)
    assert_tables_equal(with_join.shows, with_broadcast.shows)


def test_summing_partial_normal_equations_preserves_factors(spark, monkeypatch):
    matrix = rows.matrix(spark, rows.skewed_weights())
    show_factors_df = rows.vectors(
        spark, "tv_show_id", np.random.default_rng(0).normal(size=(24, 4))
    )
    expected = als.fold_in_users(
        matrix, show_factors_df, als.AlsConfig(factors=4)
    ).toArrow()
    monkeypatch.setattr(als, "PAIRS_PER_TILE", 20)
    assert_tables_equal(
        als.fold_in_users(matrix, show_factors_df, als.AlsConfig(factors=4)), expected
    )


@dataclass(frozen=True)
class ShardCounterModel(training.ShardedModel):
    """Test model that adds the 1-based shard number to each of the shard's embedding rows in every round."""

    syncs = 2

    def embeddings(self) -> dict[str, training.Embedding]:
        return {"show": training.Embedding(("shows",), 1, deviation=0)}

    def train(self, examples, parameters, optimizer_state, shard_round) -> list[float]:
        parameters["show"].values += shard_round.shard + 1
        return [float(shard_round.sync)]


@pytest.mark.parametrize("fan", [32, 2], ids=["at once", "by partial sums"])
def test_momentum_applies_only_to_rows_shared_across_shards(spark, monkeypatch, fan):
    monkeypatch.setattr(training, "MAX_IDS_PER_SHARD", 40)
    monkeypatch.setattr(training, "FAN", fan)
    examples_df = spark.range(1, 61).select(
        F.array(F.lit(0).cast("long"), "id").alias("shows")
    )
    trained = training.fit(ShardCounterModel(), examples_df)
    values = {show: vec[0] for show, vec in to_tuples(trained.vectors("show", "id"))}
    assert values.pop(0) == pytest.approx((2 + 2 / 3) * fmean([1, 2, 3]))
    assert len(values) == 60 and set(values.values()) == {2, 4, 6}
    assert trained.losses == [0, 1]


@dataclass(frozen=True)
class ExampleCounterModel(Network):
    """Test model with one embedding per example, which Adam increments by the learning rate each time it is seen."""

    def embeddings(self) -> dict[str, training.Embedding]:
        return {"example": training.Embedding(("id",), 1, deviation=0)}

    def loss(self, step) -> float:
        vectors, backward = step.embed("example", step.column("id")[0])
        backward(-np.ones_like(vectors))
        return 0.0


@pytest.mark.parametrize("examples", [10, 50_000])
def test_every_example_is_seen_once_per_epoch_at_any_size(spark, examples):
    trained = training.fit(
        ExampleCounterModel(learning_rate=1, epochs=3), spark.range(examples)
    )
    assert [
        round(vec[0], 2) for _, vec in to_tuples(trained.vectors("example", "id"))
    ] == [3] * examples
