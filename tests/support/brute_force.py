"""Reference results for a directory of tables, computed without Spark from SQL definitions and plain Python."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property, partial
from heapq import nlargest
from itertools import combinations
from statistics import fmean

import numpy as np
import pyarrow as pa

from showtide.queries.definitions import with_ctes
from tests.support.comparison import run_sql, to_tuples

Lists = Mapping[int, Sequence[int]]


class ReferenceData:
    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.similarity = cache(self._similarity)

    def table(self, query: str) -> pa.Table:
        return run_sql(with_ctes(query), self.data_dir)

    def rows(self, query: str) -> list[tuple]:
        return to_tuples(self.table(query))

    def nested(self, query: str) -> dict[int, dict]:
        """Return a three-column query result as `{outer_key: {inner_key: value}}`, preserving row order."""
        mapping = defaultdict(dict)
        for outer_key, inner_key, value in self.rows(query):
            mapping[outer_key][inner_key] = value
        return dict(mapping)

    def vectors(self, kind: str) -> dict[int, np.ndarray]:
        rows = self.rows(f"SELECT id, vec FROM usable_vectors WHERE kind = '{kind}'")
        return {key: np.array(vec) for key, vec in rows}

    def watched_in(self, first_week: int, last_week: int) -> dict[int, dict[int, int]]:
        """Return view counts by user and show for the inclusive week range."""
        return self.nested(
            f"""SELECT user_id, tv_show_id, count(*) FROM match_views
                WHERE user_id IS NOT NULL AND week(start_time_view) BETWEEN {first_week} AND {last_week} GROUP BY ALL"""
        )

    @cached_property
    def seen(self) -> dict[int, dict[int, int]]:
        return self.watched_in(11, 24)

    @cached_property
    def truth(self) -> dict[int, dict[int, int]]:
        return self.watched_in(25, 30)

    @cached_property
    def shows(self) -> set[int]:
        """Shows watched by at least one known user during the training weeks."""
        return set().union(*self.seen.values())

    @cached_property
    def pool(self) -> dict[int, dict[int, float]]:
        return self.nested(
            "SELECT user_id, tv_show_id, score FROM pool_candidates ORDER BY rank"
        )

    @cached_property
    def labels(self) -> dict[int, dict]:
        return {
            row["tv_show_id"]: row
            for row in self.table("SELECT * FROM show_labels").to_pylist()
        }

    @cached_property
    def text_directions(self) -> dict[int, np.ndarray]:
        return {
            show: vec / np.linalg.norm(vec)
            for show, vec in self.vectors("text").items()
        }

    def _similarity(self, a: int, b: int) -> float:
        text_vectors = self.text_directions
        cosine = (
            text_vectors[a] @ text_vectors[b]
            if a in text_vectors and b in text_vectors
            else 0
        )
        (genres_a, genres_b), (people_a, people_b) = (
            [set(self.labels.get(show, {}).get(field, ())) for show in (a, b)]
            for field in ("genres", "people")
        )
        jaccard = len(genres_a & genres_b) / max(len(genres_a | genres_b), 1)
        overlap = len(people_a & people_b) / max(min(len(people_a), len(people_b)), 1)
        return (cosine + jaccard + overlap) / 3

    def varied_picks(
        self, relevance: Mapping[int, float], weight: float = 0.7, quota: int = 5
    ) -> dict[int, float]:
        """Select up to five shows by maximal marginal relevance (MMR), each with its score at selection time."""
        selected: dict[int, float] = {}
        genre_by_show = {
            show: self.labels.get(show, {}).get("primary_genre") for show in relevance
        }
        while len(selected) < min(5, len(relevance)):
            remaining = [show for show in relevance if show not in selected]
            selected_genres = [
                genre_by_show[show]
                for show in selected
                if genre_by_show[show] is not None
            ]
            eligible = [
                show
                for show in remaining
                if selected_genres.count(genre_by_show[show]) < quota
            ] or remaining
            max_similarity = {
                show: max(
                    (self.similarity(show, other) for other in selected), default=0
                )
                for show in eligible
            }
            mmr_scores = {
                show: weight * relevance[show] - (1 - weight) * max_similarity[show]
                for show in eligible
            }
            best_show = rank_by_score(mmr_scores)[0]
            selected[best_show] = mmr_scores[best_show]
        return selected

    def submission(self, recommendations: Lists) -> list[tuple]:
        """Return each target user's top five recommendations, backfilled with popular shows."""
        popular_shows = [
            show
            for (show,) in self.rows(
                "SELECT tv_show_id FROM toppop_scores ORDER BY rank"
            )
        ]
        rows = []
        for (user,) in self.rows("SELECT user_id FROM target_users ORDER BY user_id"):
            personalized = list(recommendations.get(user, ()))[:5]
            shows = list(dict.fromkeys(personalized + popular_shows))[:5]
            rows.append(
                (user, " ".join(map(str, shows)), len(shows) - len(personalized))
            )
        return rows

    def scorecard(self, recommendations: Lists) -> list[float]:
        """Compute MAP, recall, NDCG, diversity and catalog coverage for top-five recommendations."""
        diversity = [
            fmean(1 - self.similarity(a, b) for a, b in combinations(shows, 2))
            for shows in recommendations.values()
            if len(shows) > 1
        ]
        coverage = len(
            set().union(*recommendations.values()) & self.labels.keys()
        ) / len(self.labels)
        return [
            *compute_ranking_metrics(recommendations, self.truth),
            fmean(diversity),
            coverage,
        ]

    def lift(
        self, recommendations: Lists, keeps_seen: bool, depth: int | None = None
    ) -> float:
        """Return the ratio of validation hits to those expected from random rankings, optionally cut off at `depth`."""
        hits = expected_hits = 0.0
        for user, shows in recommendations.items():
            candidates = (
                self.shows if keeps_seen else self.shows - self.seen[user].keys()
            )
            relevant = self.truth.get(user, {}).keys() & candidates
            top_shows = [show for show in shows if show in candidates][:depth]
            hits += len(relevant.intersection(top_shows))
            expected_hits += len(top_shows) * len(relevant) / max(len(candidates), 1)
        return hits / expected_hits

    def ordered_by(
        self, score_fn: Callable[[int, int], float], keeps_seen: bool, k: int
    ) -> Lists:
        """Return each user's top `k` candidate shows, ranked by `score_fn(user, show)`."""
        candidates = {
            user: self.shows if keeps_seen else self.shows - seen.keys()
            for user, seen in self.seen.items()
        }
        return {
            user: nlargest(k, sorted(shows), partial(score_fn, user))
            for user, shows in candidates.items()
        }

    def popular_lists(self, keeps_seen: bool, k: int) -> Lists:
        viewer_counts = Counter(show for seen in self.seen.values() for show in seen)
        return self.ordered_by(lambda user, show: viewer_counts[show], keeps_seen, k)

    def perfect_lists(self, keeps_seen: bool, k: int) -> Lists:
        return self.ordered_by(
            lambda user, show: show in self.truth.get(user, ()), keeps_seen, k
        )


def rank_by_score(scores: Mapping[int, float], decimals: int = 6) -> list[int]:
    return sorted(scores, key=lambda show: (-round(scores[show], decimals), show))


def normalize_by_max(scores: Mapping[int, float]) -> dict[int, float]:
    max_score = max(scores.values())
    return {show: score / max_score for show, score in scores.items()}


def compute_ranking_metrics(
    recommendations: Lists, ground_truth: Mapping[int, Mapping]
) -> list[float]:
    """Compute MAP@5, mean recall@5 and mean NDCG@5 over the users in `ground_truth`."""
    user_metrics = []
    for user, relevant in ground_truth.items():
        hit_ranks = [
            rank
            for rank, show in enumerate(list(recommendations.get(user, ()))[:5], 1)
            if show in relevant
        ]
        max_hits = min(len(relevant), 5)
        dcg, idcg = (
            sum(1 / math.log2(rank + 1) for rank in ranks)
            for ranks in (hit_ranks, range(1, max_hits + 1))
        )
        average_precision = (
            sum(hits / rank for hits, rank in enumerate(hit_ranks, 1)) / max_hits
        )
        user_metrics.append(
            (average_precision, len(hit_ranks) / len(relevant), dcg / idcg)
        )
    return np.mean(user_metrics, axis=0).tolist()
