"""Tests that matrix operations match dense NumPy results, even when low size limits force many tiles."""

import numpy as np
import pyarrow as pa
import pytest

from showtide.functions.arrays import normalize_rows
from showtide.operators import (
    embeddings,
    evaluation,
    graph,
    neighbors,
    retrieval,
    sparse,
    tiles,
)
from tests.support import rows
from tests.support.comparison import to_ranked_lists, to_tuples

WEIGHTS = rows.skewed_weights()
USERS, SHOWS = (
    np.random.default_rng(count).normal(size=(count, 4)) for count in WEIGHTS.shape
)


def assert_top_k(result, scores: np.ndarray, eligible: np.ndarray, k: int) -> None:
    table = result.toArrow()
    order = np.argsort(-scores.round(6), axis=1, kind="stable")
    expected = {
        row: columns[eligible[row, columns]][:k].tolist()
        for row, columns in enumerate(order)
    }
    assert to_ranked_lists(table, decimals=6) == {
        row: columns for row, columns in expected.items() if columns
    }
    np.testing.assert_allclose(table[3], scores[table[0], table[1]])


@pytest.mark.parametrize(
    "entries_per_tile", [1000, 100, 30], ids=["whole", "cut by vector", "cut by key"]
)
def test_neighbors_and_recommendations_match_numpy(
    spark, monkeypatch, entries_per_tile
):
    monkeypatch.setattr(sparse, "ENTRIES_PER_TILE", entries_per_tile)
    monkeypatch.setattr(sparse, "SUMMED_PER_TILE", 8)
    matrix = rows.matrix(spark, WEIGHTS)
    watched = (WEIGHTS > 0).astype(int)
    cooccurrences = watched.T @ watched * (1 - np.eye(len(SHOWS)))
    similarities = (
        normalize_rows(WEIGHTS.T)
        @ normalize_rows(WEIGHTS.T).T
        * cooccurrences
        / (cooccurrences + 3)
    )
    neighbors_df = neighbors.audience_neighbors(matrix, k=6, shrink=3)
    assert_top_k(neighbors_df, similarities, cooccurrences > 0, 6)

    scores = WEIGHTS @ np.where(
        similarities >= np.sort(similarities)[:, [-6]], similarities, 0
    )
    assert_top_k(
        neighbors.recommend(matrix, neighbors_df, 5),
        scores,
        (scores > 0) & (WEIGHTS == 0),
        5,
    )
    assert_top_k(
        neighbors.recommend(matrix, neighbors_df, 5, keep_seen=True),
        scores,
        scores > 0,
        5,
    )


@pytest.mark.parametrize("shows_per_tile", [1000, 6])
def test_seen_shows_are_excluded_before_top_k_cutoff(
    spark, monkeypatch, shows_per_tile
):
    monkeypatch.setattr(retrieval, "SHOWS_PER_TILE", shows_per_tile)
    monkeypatch.setattr(tiles, "FAN", 2)
    shows_with_duplicate = np.vstack([SHOWS[:-1], SHOWS[3]])
    users = rows.vectors(spark, "user_id", USERS)
    shows = rows.vectors(spark, "tv_show_id", shows_with_duplicate)
    recommendations = retrieval.recommend(users, shows, rows.matrix(spark, WEIGHTS), 20)
    assert_top_k(recommendations, USERS @ shows_with_duplicate.T, WEIGHTS == 0, 20)


@pytest.mark.parametrize("recall", [1.0, 0.1])
def test_clustered_search_over_many_blocks_returns_k_results(
    spark, monkeypatch, recall
):
    monkeypatch.setattr(retrieval, "SHOWS_PER_TILE", 4)
    shows_with_duplicates = np.vstack([SHOWS[:-8], np.tile(SHOWS[3], (8, 1))])
    users = rows.vectors(spark, "user_id", USERS)
    shows = rows.vectors(spark, "tv_show_id", shows_with_duplicates)
    recommendations = retrieval.recommend(
        users,
        shows,
        rows.matrix(spark, WEIGHTS),
        3,
        retrieval.SearchConfig(recall=recall),
    )
    if recall == 1:
        assert_top_k(recommendations, USERS @ shows_with_duplicates.T, WEIGHTS == 0, 3)
    else:
        rankings = to_ranked_lists(recommendations, decimals=6)
        assert all(
            len(rankings[user]) == 3 and not WEIGHTS[user, rankings[user]].any()
            for user in range(1, len(USERS))
        )


def test_clustered_search_is_approximate_with_high_recall(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    users, shows = (
        centroids[rng.integers(40, size=count)] + rng.normal(0, 0.4, (count, 16))
        for count in (3000, 2500)
    )
    scores = users @ shows.T
    seen = (
        scores
        >= np.sort(scores)[
            np.arange(3000), -1 - 300 * (np.arange(3000) % 100 == 0), None
        ]
    )
    vectors = rows.vectors(spark, "user_id", users), rows.vectors(
        spark, "tv_show_id", shows
    )
    matrix = spark.createDataFrame(
        pa.table(list(np.nonzero(seen)), ["user_id", "tv_show_id"])
    )
    result = retrieval.recommend(
        *vectors, matrix, 20, retrieval.SearchConfig(recall=0.95)
    ).toArrow()

    assert (
        set(map(len, to_ranked_lists(result, decimals=6).values())) == {20}
        and not seen[result[0], result[1]].any()
    )
    np.testing.assert_allclose(result[3], scores[result[0], result[1]])
    kth_best_scores = np.sort(np.where(seen, -np.inf, scores))[:, -20]
    assert 0.9 < np.mean(scores[result[0], result[1]] >= kth_best_scores[result[0]]) < 1


@pytest.mark.parametrize("links_per_piece", [1000, 4])
def test_smoothing_matches_mean_of_adjacency_powers(
    spark, monkeypatch, links_per_piece
):
    monkeypatch.setattr(graph, "LINKS_PER_PIECE", links_per_piece)
    view_counts = np.where(WEIGHTS > 0, WEIGHTS.astype(int) + 1, 0)
    adjacency = view_counts / np.sqrt(
        view_counts.sum(axis=1, keepdims=True) * view_counts.sum(axis=0)
    )
    show_vectors = graph.to_node_vectors(
        rows.vectors(spark, "tv_show_id", SHOWS), graph.SHOW_KIND, "tv_show_id"
    )
    smoothed = graph.ShowGraph.of_viewing(rows.matrix(spark, WEIGHTS)).smooth(
        show_vectors, dim=4, hops=2
    )
    expected = (
        np.vstack([SHOWS + adjacency.T @ adjacency @ SHOWS, adjacency @ SHOWS]) / 3
    )
    np.testing.assert_allclose(
        [vec for *_, vec in sorted(to_tuples(smoothed))], expected
    )


def test_gram_matrix_tree_aggregates_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(tiles, "FAN", 2)
    users = rows.vectors(spark, "user_id", USERS).repartition(7)
    np.testing.assert_allclose(embeddings.gram_matrix(users, 4), USERS.T @ USERS)


def test_dimensionality_reduction_zero_pads_and_maps_mean_to_zero(spark):
    collinear_vectors = rows.vectors(
        spark, "tv_show_id", np.array([[0.0, 1, 1], [1, 2, 1], [2, 3, 1]])
    )
    reduced = [
        vec
        for _, vec in sorted(
            to_tuples(embeddings.reduce_vectors(collinear_vectors, 3, 2))
        )
    ]
    np.testing.assert_allclose(reduced, [[-1, 0], [0, 0], [1, 0]])


def test_pairwise_loss_covers_every_triple_and_stays_finite(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "SCORES_PER_ROW", 4)
    users = rows.vectors(spark, "user_id", 500 * USERS)
    shows = rows.vectors(spark, "tv_show_id", SHOWS)
    candidates = rows.matrix(spark, np.ones_like(WEIGHTS))
    losses = to_tuples(
        evaluation.pairwise_loss(
            users, shows, rows.matrix(spark, WEIGHTS), candidates, regularization=0
        )
    )
    assert len(losses) == len(USERS) - 1
    for user, num_triples, loss in losses:
        scores = SHOWS @ (500 * USERS[user])
        seen = WEIGHTS[user] > 0
        triple_losses = np.logaddexp(0, scores[~seen] - scores[seen, None])
        assert (num_triples, loss) == (
            triple_losses.size,
            pytest.approx(triple_losses.mean()),
        )
