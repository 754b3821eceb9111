"""Test that random sampling depends only on the seed, not on row order or partitioning."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from showtide.concurrency import run_concurrently
from showtide.operators import features, neighbors, sampling, walks
from tests.support import rows
from tests.support.comparison import to_tuples

SAMPLERS = {
    "triples": lambda matrix, seed: sampling.user_triples(
        matrix, epochs=2, batch_size=8, seed=seed
    ),
    "negatives": lambda matrix, seed: sampling.interaction_negatives(matrix, seed=seed),
    "labels": lambda matrix, seed: features.build_ranker_labels(
        matrix, matrix.filter("tv_show_id = 0"), 2, seed
    ),
    "walks": lambda matrix, seed: walks.weighted_walks(
        walks.build_viewing_graph(matrix), 2, 2, seed
    ),
    "leaning walks": lambda matrix, seed: walks.second_order_walks(
        walks.build_viewing_graph(matrix), 2, 2, seed=seed
    ),
    "cosines": lambda matrix, seed: neighbors.estimated_audience_neighbors(
        matrix, 5, 0.1, seed
    ),
}


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_sampling_depends_only_on_seed(spark, draw):
    def collect_samples(matrix, seed: int) -> list[str]:
        return sorted(map(str, to_tuples(draw(matrix, seed))))

    matrix = rows.matrix(spark, rows.skewed_weights())
    repartitioned_df = matrix.repartition(5).sortWithinPartitions(
        F.col("weight").desc()
    )
    runs = (
        partial(collect_samples, matrix, 42),
        partial(collect_samples, repartitioned_df, 42),
        partial(collect_samples, matrix, 43),
    )
    baseline, with_same_seed, with_different_seed = run_concurrently(spark, *runs)
    assert baseline == with_same_seed != with_different_seed
