"""Tests for popularity, candidate pooling, reranking and metrics on small, hand-computed examples."""

import math
from itertools import permutations

import pytest

from showtide.operators import (
    evaluation,
    interactions,
    pooling,
    popularity,
    similarity,
    terms,
)
from showtide.operators.ordering import create_local_table
from showtide.settings import Calendar
from showtide.sources.tables import COLUMNS, to_ddl
from tests.support import rows
from tests.support.comparison import to_tuples
from tests.support.rows import at

SINGLE_VIEW_WEIGHT = math.log(181)


def feed(spark, records):
    return create_local_table(
        spark,
        records,
        "source string, user_id long, tv_show_id long, rank int, score double",
    )


def catalog(spark, records):
    return create_local_table(spark, records, to_ddl(COLUMNS["show_catalog"]))


def test_popularity_decays_relative_to_latest_view(spark):
    views = rows.matched(
        spark, [(1, 7, at("10:00", "2020-04-16")), (None, 7, at("10:00", "2020-04-01"))]
    )
    expected_score = pytest.approx(SINGLE_VIEW_WEIGHT * (1 + 1 / math.e))
    assert to_tuples(popularity.popularity_ranking(views)) == [(7, expected_score, 1)]
    assert to_tuples(
        popularity.current_popularity(popularity.daily_popularity(views))
    ) == [(7, 2, expected_score)]


def test_interaction_matrix_sums_log_scaled_view_weights(spark):
    views = rows.matched(
        spark, [(1, 7, at("10:00")), (1, 7, at("10:00")), (None, 7, at("10:00"))]
    )
    assert to_tuples(interactions.build_interaction_matrix(views)) == [
        (1, 7, pytest.approx(2 * SINGLE_VIEW_WEIGHT), 2)
    ]


def test_pooling_removes_rank_gaps_and_deduplicates_shows(spark):
    candidates = [
        ("a", 1, 7, 5, None),
        ("a", 1, 7, 90, None),
        ("a", 1, 8, 40, None),
        ("a", 1, 9, 41, None),
    ]
    pool = pooling.pool_candidates(
        feed(spark, [*candidates, ("b", 1, 8, 3, 0.0)]), size=2
    )
    assert to_tuples(pool) == [
        (1, 8, 1, pytest.approx(1 / 62 + 1 / 61), 2),
        (1, 7, 2, pytest.approx(1 / 61), 1),
    ]


def test_fused_score_is_independent_of_source_order(spark):
    ranks_by_user = enumerate(permutations([1, 1, 1, 3]))
    candidates = [
        (source, user, 7, rank, None)
        for user, ranks in ranks_by_user
        for source, rank in zip("abcd", ranks)
    ]
    assert set(to_tuples(pooling.fuse_rankings(feed(spark, candidates)), "score")) == {
        (math.fsum([1 / 61] * 3 + [1 / 63]),)
    }


def test_normalize_scores_handles_extreme_equal_and_missing_scores(spark):
    scores = [
        ("a", 1e308),
        ("a", -1e308),
        ("a", 0.0),
        ("a", math.inf),
        ("b", 3.0),
        ("b", math.nan),
        ("c", None),
    ]
    candidates = feed(
        spark,
        [(source, 1, show, 1, score) for show, (source, score) in enumerate(scores)],
    )
    normalized = (
        pooling.normalize_scores(candidates)
        .toArrow()
        .sort_by("tv_show_id")["normalized"]
    )
    assert normalized.to_pylist() == [1, 0, 0.5, None, 1, None, None]


def test_user_metrics_for_single_ranked_list(spark):
    recommendations = feed(
        spark,
        [("a", 1, show, rank, None) for rank, show in enumerate([1, 9, 2, 8, 7, 3], 1)],
    )
    ground_truth = create_local_table(
        spark, [(1, show) for show in range(1, 7)], "user_id long, tv_show_id long"
    )
    metrics = evaluation.user_metrics(
        recommendations,
        evaluation.sources_from_names(spark, ["a", "without lists"]),
        ground_truth,
    )
    source_metrics, empty_source_metrics = (
        row[2:] for row in sorted(to_tuples(metrics))
    )
    assert source_metrics == pytest.approx((6, 2, 1 / 3, 1 / 3, 0.508740), abs=1e-6)
    assert empty_source_metrics == (6, 0, 0, 0, 0)


def test_bigrams_span_fields_and_terms_preserve_accents(spark):
    shows = catalog(
        spark,
        [
            (1, "École 2: ÉCOLE", [None, "Ян"], None, [], None),
            (2, " - ", None, None, None, ""),
        ],
    )
    term_counts = dict(to_tuples(terms.count_show_terms(shows), "term", "tf"))
    assert term_counts == {
        "école": 2,
        "2": 1,
        "ян": 1,
        "école 2": 1,
        "2 école": 1,
        "école ян": 1,
    }


def test_ranker_holdout_weeks_do_not_overlap_training_weeks():
    assert (Calendar().labels, Calendar().holdout) == ((25, 27), (28, 30))
    with pytest.raises(ValueError, match="must come before"):
        Calendar(train=(11, 26))
