"""Test that samples and random walks satisfy row-level invariants and follow the expected distributions."""

from collections import Counter, defaultdict
from itertools import pairwise, product

from showtide.queries import collaborative, ranking
from tests.analyses import parametrize_analyses
from tests.support.comparison import assert_matches_distribution, to_tuples


def get_users_with_unseen_shows(facts) -> dict[int, dict[int, int]]:
    """Return per-show view counts for each user who has at least one unseen show."""
    return {
        user: seen for user, seen in facts.seen.items() if len(seen) < len(facts.shows)
    }


def assert_uniform_negatives(rows, facts) -> None:
    pairs = to_tuples(rows, "user_id", "negative_id")
    assert all(
        show in facts.shows and show not in facts.seen[user] for user, show in pairs
    )
    expected = Counter()
    for user, draws in Counter(user for user, _ in pairs).items():
        unseen = facts.shows - facts.seen[user].keys()
        expected.update(dict.fromkeys(unseen, draws / len(unseen)))
    assert_matches_distribution(Counter(show for _, show in pairs), expected)


def expected_counts(weights: dict, draws: int = 1) -> dict:
    total = sum(weights.values())
    return {outcome: draws * weight / total for outcome, weight in weights.items()}


@parametrize_analyses(collaborative.sample_interaction_negatives)
def test_samples_five_negatives_per_interaction(rows, facts):
    expected_keys = [
        (user, show, draw)
        for user, seen in get_users_with_unseen_shows(facts).items()
        for show in seen
        for draw in range(1, 6)
    ]
    assert sorted(to_tuples(rows, "user_id", "positive_id", "draw")) == sorted(
        expected_keys
    )
    assert_uniform_negatives(rows, facts)


@parametrize_analyses(collaborative.sample_user_triples)
def test_samples_one_triple_per_user_and_epoch(rows, facts):
    users = get_users_with_unseen_shows(facts)
    assert sorted(to_tuples(rows, "epoch", "user_id")) == sorted(
        product(range(1, 11), users)
    )
    for user, positive, negative in to_tuples(
        rows, "user_id", "positive_id", "negative_id"
    ):
        assert (
            positive in users[user]
            and negative in facts.shows
            and negative not in users[user]
        )

    expected = Counter()
    for seen in users.values():
        expected.update(expected_counts(seen, draws=10))
    assert_matches_distribution(Counter(rows["positive_id"].to_pylist()), expected)
    expected_batch_sizes = Counter(
        (epoch, index // 2048) for epoch in range(1, 11) for index in range(len(users))
    )
    assert Counter(to_tuples(rows, "epoch", "batch")) == expected_batch_sizes


@parametrize_analyses(ranking.ranker_labels)
def test_ranker_labels_keep_all_positives_and_sample_five_negatives_each(rows, facts):
    labelled = defaultdict(lambda: ([], []))
    for user, show, label in to_tuples(rows, "user_id", "tv_show_id", "label"):
        labelled[user][label].append(show)
    assert labelled.keys() <= facts.pool.keys()

    watched = facts.watched_in(25, 27)
    observed = Counter()
    expected = Counter()
    for user, pool in facts.pool.items():
        negatives, positives = labelled[user]
        assert sorted(positives) == sorted(pool.keys() & watched.get(user, {}).keys())
        negative_ranks = {
            show: rank for rank, show in enumerate(pool) if show not in positives
        }
        assert (
            len(negatives)
            == len(set(negatives))
            == min(5 * len(positives), len(negative_ranks))
        )
        observed.update(negative_ranks[show] for show in negatives)
        expected.update(
            expected_counts(dict.fromkeys(negative_ranks.values(), 1), len(negatives))
        )
    assert_matches_distribution(observed, expected)


@parametrize_analyses(collaborative.deepwalk_walks)
def test_walks_alternate_node_types_and_weight_edges_by_view_count(rows, facts):
    adjacency = defaultdict(dict)
    for user, seen in facts.seen.items():
        for show, views in seen.items():
            adjacency["user", user]["show", show] = adjacency["show", show][
                "user", user
            ] = views
    expected_keys = [(*node, walk) for node in adjacency for walk in range(1, 6)]
    assert sorted(to_tuples(rows, "start_kind", "start_id", "walk")) == sorted(
        expected_keys
    )

    transitions = []
    for start_type, start_id, path in to_tuples(rows, "start_kind", "start_id", "path"):
        assert len(path) == 11 and path[0] == start_id
        node_types = ["user", "show"] if start_type == "user" else ["show", "user"]
        transitions += pairwise(zip(node_types * 6, path))
    assert all(dst in adjacency[src] for src, dst in transitions)
    expected = Counter()
    for src, count in Counter(src for src, _ in transitions).items():
        expected.update(expected_counts(adjacency[src], count))
    assert_matches_distribution(Counter(dst for _, dst in transitions), expected)
