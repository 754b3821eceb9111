"""An inverted file (IVF) index over one tile's shows, which lets queries prune most of them (Jégou et al. 2011)."""

import math

import numpy as np

from showtide.functions.arrays import start_offsets

# Sample size per centroid and iteration count for k-means. Every show is then assigned to its nearest centroid.
SAMPLE_PER_CLUSTER = 16
KMEANS_ITERATIONS = 3

# Parallel arrays of query indices and show indices.
Pairs = tuple[np.ndarray, np.ndarray]


class Clusters:
    """K-means clusters. A query searches the `probes` clusters with the highest-scoring centroids."""

    def __init__(
        self, shows: np.ndarray, ids: np.ndarray, rng: np.random.Generator
    ) -> None:
        num_clusters = math.isqrt(len(shows))
        sample = shows[rng.permutation(len(shows))[: SAMPLE_PER_CLUSTER * num_clusters]]
        centroids = sample[:num_clusters]
        for _ in range(KMEANS_ITERATIONS):
            members = (
                np.unique(nearest := _assign_nearest_centroid(sample, centroids))[
                    :, None
                ]
                == nearest
            )
            centroids = members / members.sum(axis=1, keepdims=True) @ sample

        _, self.cluster_of, self.sizes = np.unique(
            _assign_nearest_centroid(shows, centroids),
            return_inverse=True,
            return_counts=True,
        )
        order = np.argsort(self.cluster_of)
        offsets = start_offsets(self.sizes)
        self.place_in_cluster = np.argsort(order) - offsets[self.cluster_of]
        self.shows = np.split(shows[order], offsets[1:])
        self.ids = np.split(ids[order], offsets[1:])
        self.centres = np.array([members.mean(axis=0) for members in self.shows])
        self.probes = len(self.sizes)

    def calibrate(
        self, queries: np.ndarray, top_pairs: Pairs, target_recall: float
    ) -> int:
        """Set the fewest `probes` that reach `target_recall` on `top_pairs`. Return the estimated shows per query."""
        cluster_ranks = np.argsort(self._by_promise(queries), axis=1)
        cumulative_hits = np.bincount(
            cluster_ranks[top_pairs[0], self.cluster_of[top_pairs[1]]], minlength=1
        ).cumsum()
        self.probes = (
            int(np.searchsorted(cumulative_hits, target_recall * cumulative_hits[-1]))
            + 1
        )
        return math.ceil(self.probes * self.sizes.mean())

    def scores(
        self, queries: np.ndarray, masked: Pairs, min_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's dot products with the shows in its probed clusters, concatenated, and their show ids.

        A query probes additional clusters until it has `min_candidates` shows besides its `masked` ones. Masked pairs
        and row padding score negative infinity.
        """
        order = self._by_promise(queries)
        num_required = min_candidates + np.bincount(masked[0], minlength=len(queries))
        offsets = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        is_probed = (np.arange(len(self.sizes)) < self.probes) | (
            offsets < num_required[:, None]
        )
        starts = np.empty_like(offsets)
        np.put_along_axis(starts, order, np.where(is_probed, offsets, -1), axis=1)

        scores = np.full(
            (len(queries), (self.sizes[order] * is_probed).sum(axis=1).max()), -np.inf
        )
        candidate_ids = np.zeros(scores.shape, np.int64)
        for cluster_starts, shows, ids in zip(starts.T, self.shows, self.ids):
            if len(rows := np.flatnonzero(cluster_starts >= 0)):
                _sliding_windows(scores, len(ids))[rows, cluster_starts[rows]] = (
                    queries[rows] @ shows.T
                )
                _sliding_windows(candidate_ids, len(ids))[
                    rows, cluster_starts[rows]
                ] = ids
        masked_starts = starts[masked[0], self.cluster_of[masked[1]]]
        scores[
            masked[0][masked_starts >= 0],
            (masked_starts + self.place_in_cluster[masked[1]])[masked_starts >= 0],
        ] = -np.inf
        return scores, candidate_ids

    def _by_promise(self, queries: np.ndarray) -> np.ndarray:
        return np.argsort(-queries @ self.centres.T, axis=1)


def _assign_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        points @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
    )


def _sliding_windows(matrix: np.ndarray, length: int) -> np.ndarray:
    """Return a view where [row, start] is `matrix[row, start:start + length]`, for writing slices in a single copy."""
    return np.lib.stride_tricks.sliding_window_view(
        matrix, length, axis=1, writeable=True
    )
