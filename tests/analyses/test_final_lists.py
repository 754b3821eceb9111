"""Test greedy reranking, submissions and the experiments built on them against brute-force implementations."""

import math

import pytest

from showtide.queries import ranking
from tests.analyses import parametrize_analyses
from tests.support.brute_force import normalize_by_max
from tests.support.comparison import to_tuples


@parametrize_analyses(ranking.mmr_rerank)
def test_mmr_rerank_matches_reference(rows, facts):
    assert rows.column_names == [
        "user_id",
        "rank",
        "tv_show_id",
        "relevance",
        "mmr_score",
    ]
    expected = []
    for user, pool in sorted(facts.pool.items()):
        relevance = normalize_by_max(pool)
        reranked = facts.varied_picks(relevance).items()
        expected += [
            (user, rank, show, relevance[show], score)
            for rank, (show, score) in enumerate(reranked, 1)
        ]
    actual = sorted(to_tuples(rows))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [pytest.approx(row[3:]) for row in expected]


@parametrize_analyses(ranking.export_submission)
def test_submission_uses_top_candidates_with_popularity_fallback(rows, facts):
    assert rows.column_names == ["user_id", "tv_show_ids", "filled"]
    assert sorted(to_tuples(rows)) == facts.submission(facts.pool)


@parametrize_analyses(ranking.rerank_and_submit)
def test_reranked_submission_applies_boost_mmr_quota_and_fallback(rows, facts):
    boosted_scores = facts.nested(
        "SELECT user_id, tv_show_id, boosted_score FROM freshness_boost"
    )
    reranked = {
        user: facts.varied_picks(relevance, quota=3)
        for user, relevance in boosted_scores.items()
    }
    assert sorted(to_tuples(rows)) == facts.submission(reranked)


def assert_scorecards(rows, expected: dict, baseline: object) -> None:
    assert rows.column_names[1:] == [
        "map_at_5",
        "recall_at_5",
        "ndcg_at_5",
        "diversity",
        "coverage",
        "map_delta",
    ]
    with_delta = {
        name: pytest.approx([*metrics, metrics[0] - expected[baseline][0]])
        for name, metrics in expected.items()
    }
    assert {name: metrics for name, *metrics in to_tuples(rows)} == with_delta
