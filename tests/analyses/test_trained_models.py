"""Trained models have no fixed output. Their rankings must be complete, correctly ordered and better than random."""

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow.compute as pc
import pytest

from showtide.plans import candidates
from showtide.queries import collaborative, content, ranking
from showtide.queries.dataset import Dataset
from tests.analyses import parametrize_analyses
from tests.support.brute_force import compute_ranking_metrics
from tests.support.comparison import to_ranked_lists, to_tuples

MIN_LIFT = 1.5


@pytest.mark.parametrize(
    "analysis, length",
    [
        (collaborative.als_candidates, 50),
        (collaborative.bpr_candidates, 50),
        (collaborative.lightgcn_candidates, 50),
        (collaborative.multvae_candidates, 100),
        (content.two_tower_candidates, 100),
    ],
)
def test_every_user_gets_a_full_list_of_unseen_shows(rows, facts, length):
    assert rows.column_names == ["user_id", "tv_show_id", "rank", "score"]
    rankings = to_ranked_lists(rows)
    assert rankings.keys() <= facts.seen.keys()
    for user, seen in facts.seen.items():
        unseen = facts.shows - seen.keys()
        assert len(rankings.get(user, ())) == min(length, len(unseen))
        assert unseen.issuperset(rankings.get(user, ()))


@pytest.mark.parametrize(
    "analysis, keeps_seen",
    [
        (collaborative.als_candidates, False),
        (collaborative.multvae_candidates, False),
        (content.two_tower_candidates, False),
        (content.kg_candidates, False),
    ],
)
def test_candidates_exceed_min_lift_on_validation_weeks(rows, facts, keeps_seen):
    """Cap the threshold halfway to the ideal lift, which is low when a ranking covers most of the catalogue."""
    rankings = to_ranked_lists(rows)
    ideal_lift = facts.lift(
        facts.perfect_lists(keeps_seen, max(map(len, rankings.values()))), keeps_seen
    )
    assert facts.lift(rankings, keeps_seen) > min(MIN_LIFT, (1 + ideal_lift) / 2)


@pytest.mark.parametrize(
    "analysis, keeps_seen",
    [
        (collaborative.multvae_candidates, False),
        (content.two_tower_candidates, False),
    ],
)
def test_personalized_candidates_beat_popularity_baseline_on_synthetic_data(
    rows, facts, keeps_seen, made_up_tables
):
    if facts.data_dir != made_up_tables:
        pytest.skip("only the made-up tables are known to have tastes")
    rankings = to_ranked_lists(rows)
    baseline = facts.popular_lists(keeps_seen, 100)
    assert facts.lift(rankings, keeps_seen) > facts.lift(baseline, keeps_seen)


@parametrize_analyses(content.kg_candidates)
def test_knowledge_graph_candidates_exceed_min_lift_on_validation_weeks(rows, facts):
    rankings = to_ranked_lists(rows, decimals=6)
    assert all(
        facts.seen[user].keys().isdisjoint(shows) for user, shows in rankings.items()
    )
    assert facts.lift(rankings, keeps_seen=False, depth=10) > MIN_LIFT


EXTRA_CANDIDATE_SOURCES = ("bm25", "item2vec", "deepwalk", "node2vec", "knowledge")


def further_source_lists(spark, data_dir):
    """Write and read back candidates for the pool sources that no analysis covers."""
    data = Dataset(spark, data_dir)
    candidates.make_candidates(
        data.staged(train=data.train_sessions), EXTRA_CANDIDATE_SOURCES, data.content
    )
    return candidates.read_feed(data.workspace, EXTRA_CANDIDATE_SOURCES)


@parametrize_analyses(further_source_lists)
@pytest.mark.parametrize("source", EXTRA_CANDIDATE_SOURCES)
def test_extra_sources_recommend_unseen_shows_and_beat_random_baseline(
    rows, facts, source
):
    rankings = to_ranked_lists(
        rows.filter(pc.field("source") == source).drop_columns("source"), decimals=6
    )
    assert all(
        facts.seen[user].keys().isdisjoint(shows) for user, shows in rankings.items()
    )
    assert (
        facts.lift(rankings, keeps_seen=False, depth=10) > 1.2
        and facts.lift(rankings, keeps_seen=False) > 1.2
    )


@pytest.mark.parametrize(
    "analysis, known_as",
    [
        (collaborative.multvae_candidates, frozenset),
    ],
)
def test_users_with_identical_model_inputs_get_identical_rankings(
    rows, facts, known_as
):
    rankings = to_ranked_lists(rows)
    ranking_by_input = {}
    for user, shows in facts.rows("SELECT user_id, shows FROM user_histories"):
        assert ranking_by_input.setdefault(
            known_as(shows), rankings.get(user)
        ) == rankings.get(user)


@parametrize_analyses(collaborative.als_fold_in_users)
def test_als_fold_in_matches_least_squares_solution(rows, facts):
    show_vectors = facts.vectors("show")
    factors = np.array(list(show_vectors.values()))
    weights = facts.nested("SELECT user_id, tv_show_id, weight FROM interaction_matrix")
    user_vectors = dict(to_tuples(rows, "user_id", "vec"))
    assert user_vectors.keys() == {
        user
        for user, history in weights.items()
        if history.keys() & show_vectors.keys()
    }
    for user, vec in user_vectors.items():
        user_weights = np.array([weights[user].get(show, 0) for show in show_vectors])
        weighted = factors.T * (1 + user_weights)
        expected = np.linalg.solve(
            weighted @ factors + 0.05 * np.eye(64), weighted @ (user_weights > 0)
        )
        np.testing.assert_allclose(vec, expected, atol=1e-8)


@parametrize_analyses(content.kg_learned_encoder)
def test_graph_encoder_clusters_shows_by_genre(rows, facts):
    shows, vectors = map(np.array, zip(*to_tuples(rows, "tv_show_id", "vec")))
    assert sorted(to_tuples(rows, "tv_show_id")) == sorted(
        facts.rows("SELECT DISTINCT tv_show_id FROM knowledge_graph")
    )
    assert vectors.shape[1] == 64 and np.isfinite(vectors).all()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = (unit_vectors @ unit_vectors.T - 2 * np.eye(len(shows))).argmax(axis=1)
    genres = np.array(
        [facts.labels.get(show, {}).get("primary_genre") or "" for show in shows]
    )
    random_match_rate = sum(
        (count / len(shows)) ** 2 for count in Counter(genres).values()
    )
    assert np.mean(genres == genres[nearest]) > 2 * random_match_rate


def shuffled_pool_precision(facts) -> float:
    rng = random.Random(0)
    rankings = {
        user: rng.sample(sorted(pool), len(pool))
        for user, pool in sorted(facts.pool.items())
    }
    return compute_ranking_metrics(rankings, facts.watched_in(28, 30))[0]


@parametrize_analyses(
    ranking.predict_rank, ranking.fm_ranker, ranking.neural_ranker, ranking.neumf_ranker
)
def test_rankers_score_entire_pool_and_beat_random_baseline(rows, facts):
    rankings = to_ranked_lists(rows)
    assert {user: set(shows) for user, shows in rankings.items()} == {
        user: set(pool) for user, pool in facts.pool.items()
    }
    assert all(0 <= score <= 1 for score in rows["score"].to_pylist())
    assert compute_ranking_metrics(rankings, facts.watched_in(28, 30))[
        0
    ] > shuffled_pool_precision(facts)


@parametrize_analyses(ranking.train_ranker)
def test_ranker_report_compares_against_best_source_on_holdout_weeks(rows, facts):
    (report,) = rows.to_pylist()
    train = facts.watched_in(25, 27)
    holdout = facts.watched_in(28, 30)
    sizes = [
        (len(pool.keys() & train.get(user, {}).keys()), len(pool))
        for user, pool in facts.pool.items()
    ]
    assert report["positives"] == sum(positives for positives, _ in sizes)
    assert report["train_rows"] == sum(
        min(6 * positives, size) for positives, size in sizes
    )
    assert report["eval_users"] == len(holdout)

    sources = facts.nested(
        "SELECT source, user_id, list(tv_show_id ORDER BY place) FROM source_lists GROUP BY ALL"
    )
    map_scores = {
        source: compute_ranking_metrics(rankings, holdout)[0]
        for source, rankings in sorted(sources.items())
    }
    assert report["best_source"] == max(map_scores, key=map_scores.get)
    assert report["best_source_map"] == pytest.approx(max(map_scores.values()))
    assert report["ranker_map"] > shuffled_pool_precision(facts)
    assert report["gain"] == pytest.approx(
        report["ranker_map"] / report["best_source_map"] - 1
    )


@parametrize_analyses(ranking.final_train_and_submit)
def test_submission_has_five_personalized_shows_per_target_user(rows, facts):
    assert sorted(to_tuples(rows, "user_id")) == facts.rows(
        "SELECT user_id FROM target_users ORDER BY 1"
    )
    rankings = {
        user: list(map(int, shows.split()))
        for user, shows in to_tuples(rows, "user_id", "tv_show_ids")
    }
    assert all(len(shows) == len(set(shows)) == 5 for shows in rankings.values())

    # There is no ground truth after the last logged week, so evaluate against each user's genre history.
    history = facts.watched_in(11, 30)
    genre_by_show = {
        show: labels["primary_genre"] for show, labels in facts.labels.items()
    }

    def genre_affinity(user: int, shows: list[int]) -> float:
        genre_counts = Counter(genre_by_show.get(show) for show in history[user])
        return (
            fmean(genre_counts[genre_by_show.get(show)] for show in shows)
            / genre_counts.total()
        )

    users = sorted(rankings.keys() & history.keys())
    shuffled = random.Random(0).sample(users, len(users))
    actual, baseline = (
        fmean(
            genre_affinity(user, rankings[other]) for user, other in zip(users, order)
        )
        for order in (users, shuffled)
    )
    assert actual > 1.2 * baseline
