"""Test that approximate analyses match the exact results within their documented error bounds."""

import numpy as np

from showtide.queries import collaborative, content, viewing
from tests.analyses import parametrize_analyses
from tests.support.comparison import to_ranked_lists, to_tuples


def recall_against_exact(rows, exact: list[tuple]) -> float:
    return len(set(to_tuples(rows, *rows.column_names[:2])).intersection(exact)) / len(
        exact
    )


@parametrize_analyses(collaborative.embedding_top_k_approx)
def test_approx_top_k_meets_recall_threshold(rows, facts):
    exact = facts.rows("SELECT user_id, tv_show_id FROM embedding_top_k")
    assert recall_against_exact(rows, exact) >= 0.9 and rows.num_rows == len(exact)
    assert to_ranked_lists(rows, decimals=6).keys() == {user for user, _ in exact}
    user_vectors = facts.vectors("user")
    show_vectors = facts.vectors("show")
    for user, show, score in to_tuples(rows, "user_id", "tv_show_id", "score"):
        assert (
            show not in facts.seen.get(user, ())
            and abs(score - user_vectors[user] @ show_vectors[show]) < 1e-9
        )


@parametrize_analyses(content.text_vector_neighbors_approx)
def test_approx_text_neighbors_meet_recall_threshold(rows, facts):
    assert (
        recall_against_exact(
            rows,
            facts.rows("SELECT tv_show_id, neighbor_id FROM text_vector_neighbors"),
        )
        >= 0.8
    )
    assert all(
        len(neighbors) == 100
        for neighbors in to_ranked_lists(rows, decimals=6).values()
    )
    unit_vectors = facts.text_directions
    for show, neighbor, similarity in to_tuples(
        rows, "tv_show_id", "neighbor_id", "similarity"
    ):
        assert (
            show != neighbor
            and abs(similarity - unit_vectors[show] @ unit_vectors[neighbor]) < 1e-9
        )


@parametrize_analyses(collaborative.item_neighbors_approx)
def test_approx_item_cosine_similarity_is_within_tolerance(rows, facts):
    assert all(
        len(neighbors) <= 200
        for neighbors in to_ranked_lists(rows, decimals=6).values()
    )
    cosines = facts.nested(
        "SELECT tv_show_id, neighbor_id, cosine FROM audience_cosines"
    )
    exact = np.array(
        [
            cosines[show][neighbor]
            for show, neighbor in to_tuples(rows, "tv_show_id", "neighbor_id")
        ]
    )
    assert (
        np.mean(
            np.abs(rows["similarity"].to_numpy() - exact)
            <= np.maximum(0.02, 0.2 * exact)
        )
        >= 0.95
    )
    assert (
        exact.sum()
        >= 0.9 * facts.rows("SELECT sum(similarity) FROM item_neighbors")[0][0]
    )


@parametrize_analyses(viewing.weekly_reach_approx)
def test_approx_weekly_reach_is_within_tolerance(rows, facts):
    exact = facts.table(
        """SELECT week, tv_show_id, count(*) AS views, count(DISTINCT user_id) AS users,
                  count(DISTINCT session_id) AS sessions
           FROM sessionize_and_split GROUP BY ALL ORDER BY ALL"""
    )
    rows = rows.sort_by([("week", "ascending"), ("tv_show_id", "ascending")])
    assert rows.schema.types == exact.schema.types
    assert to_tuples(rows, "week", "tv_show_id", "views") == to_tuples(
        exact, "week", "tv_show_id", "views"
    )
    for column in ("users", "sessions"):
        expected = exact[column].to_numpy()
        error = np.abs(rows[column].to_numpy() - expected)
        assert np.mean(error <= np.maximum(0.05 * expected, 2)) >= 0.99 and np.all(
            error <= np.maximum(0.2 * expected, 3)
        )


@parametrize_analyses(content.reduce_text_vectors)
def test_reduced_vector_cosine_similarities_match_exact_pca(rows, facts):
    input_vectors = facts.vectors("text")
    shows, reduced = map(np.array, zip(*to_tuples(rows, "tv_show_id", "vec")))
    assert sorted(shows) == sorted(input_vectors) and reduced.shape[1] == 128

    input_matrix = np.array([input_vectors[show] for show in shows])
    left_vectors, singular_values, _ = np.linalg.svd(
        input_matrix - input_matrix.mean(axis=0), full_matrices=False
    )
    exact = (left_vectors * singular_values)[:, :128]
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    np.testing.assert_allclose(reduced @ reduced.T, exact @ exact.T, atol=1e-6)
