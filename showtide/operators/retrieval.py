"""Top-k show retrieval by dot product or cosine similarity.

Queries and shows are hash-partitioned into blocks. Each task multiplies one query block by one show block, masks the
excluded pairs and returns the top k per query, so the cross join is never materialized and neither side has to fit
on one executor. Approximate search uses the same plan, but each task clusters its shows and probes only the most
promising clusters for each query.

Vector tables have an id column and `vec`. They are read more than once, so they should be materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import LIST_COLUMNS, NEIGHBOR, SHOW, USER
from showtide.concurrency import run_concurrently
from showtide.functions.arrays import (
    best_per_row,
    find_positions,
    stripes,
    to_matrix,
    normalize_rows,
)
from showtide.operators.clusters import Clusters
from showtide.operators.ordering import score_desc_order, top_k
from showtide.operators.tiles import (
    TILE,
    hash_to_block,
    num_blocks,
    num_result_blocks,
    replicate_to_blocks,
    parallelism,
    map_tiles_streaming,
)
from showtide.operators.twins import Twins
from showtide.settings import SEED

QUERIES_PER_TILE = 8_192
SHOWS_PER_TILE = 16_384
EXCLUSIONS_PER_TILE = 500_000

# Number of queries each approximate search task scores exactly, to calibrate how many clusters to probe.
CALIBRATION_QUERIES = 64

_SCORES_PER_BATCH = 2**21


@dataclass(frozen=True)
class SearchConfig:
    """Scoring and ranking options for vector search.

    Results are ranked by score rounded to `decimals`, with ties broken by ascending id. Setting `recall` enables
    approximate search: each query probes only as many clusters as are needed to reach that target recall. The
    returned scores are still exact, and each query gets as many results as in an exact search.
    """

    cosine: bool = False
    decimals: int | None = 6
    recall: float | None = None
    seed: int = SEED


# For trained vectors, whose scores are not reproducible to the last digit anyway.
UNROUNDED = SearchConfig(decimals=None)


@dataclass(frozen=True)
class Scorer:
    """The user and show vectors of a fitted model. With `twins`, only each group's representative has a vector."""

    users: DataFrame
    shows: DataFrame
    search: SearchConfig = UNROUNDED
    twins: Twins | None = None

    def lists(self, matrix: DataFrame, n: int, keep_seen: bool = False) -> DataFrame:
        """Return the top `n` shows per user, excluding pairs in the interaction matrix unless `keep_seen` is set."""
        recommendations = recommend(
            self.users, self.shows, None if keep_seen else matrix, n, self.search
        )
        return self.twins.share(recommendations) if self.twins else recommendations


def recommend(
    users: DataFrame,
    shows: DataFrame,
    seen: DataFrame | None,
    n: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the top `n` shows per user, excluding the pairs in `seen` before ranking."""
    exclusions = (
        users.select(USER, F.col(USER).alias(SHOW)).limit(0)
        if seen is None
        else seen.select(USER, SHOW)
    )
    request = _SearchRequest(
        _select_vectors(users, USER),
        _select_vectors(shows, SHOW),
        exclusions.toDF("id", "other_id"),
        n,
        config,
    )
    return request.solve().toDF(*LIST_COLUMNS)


def nearest_shows(
    shows: DataFrame, k: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each show's `k` nearest neighbors by cosine similarity, excluding the show itself."""
    vectors = _select_vectors(shows, SHOW)
    self_pairs = vectors.select("id", F.col("id").alias("other_id"))
    request = _SearchRequest(
        vectors, vectors, self_pairs, k, replace(config, cosine=True)
    )
    return request.solve().toDF(SHOW, NEIGHBOR, "rank", "similarity")


def _select_vectors(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key).alias("id"), "vec")


@dataclass(frozen=True)
class _SearchRequest:
    """A search for the top `k` shows per query that skips the `excluded` pairs (id, other_id)."""

    queries: DataFrame
    shows: DataFrame
    excluded: DataFrame
    k: int
    search: SearchConfig

    def solve(self) -> DataFrame:
        """Run the search. Output columns: id, other_id, rank, score."""
        spark = self.shows.sparkSession
        num_queries, num_shows, num_exclusions = run_concurrently(
            spark, self.queries.count, self.shows.count, self.excluded.count
        )
        show_blocks = num_blocks(num_shows, SHOWS_PER_TILE)
        query_blocks = max(
            num_blocks(num_queries, QUERIES_PER_TILE),
            num_result_blocks(
                num_queries * min(self.k, num_blocks(num_shows, show_blocks))
            ),
            num_blocks(num_exclusions, show_blocks * EXCLUSIONS_PER_TILE),
            num_blocks(parallelism(spark), show_blocks),
        )
        replicated_queries = replicate_to_blocks(self.queries, show_blocks, "block")
        candidates = self.shows.withColumn("block", hash_to_block(show_blocks, "id"))

        # Union the excluded pairs with the queries so that they share one shuffle.
        exclusions = self.excluded.withColumn(
            "block", hash_to_block(show_blocks, "other_id")
        )
        left = replicated_queries.unionByName(exclusions, allowMissingColumns=True)
        left = left.withColumn("_queries", hash_to_block(query_blocks, "id"))
        right = replicate_to_blocks(candidates, query_blocks, "_queries")
        tile_id = F.expr(f"_queries * {show_blocks} + block")
        sides = [
            side.withColumn(TILE, tile_id).drop("_queries", "block")
            for side in (left, right)
        ]
        kernel = _TileSearch(self.k, self.search)
        schema = "id long, other_id long, rank int, score double"
        tile_results = map_tiles_streaming(
            *sides, query_blocks * show_blocks, kernel, schema
        )
        if show_blocks == 1:
            return tile_results
        return top_k(
            tile_results,
            ["id"],
            score_desc_order("score", "other_id", self.search.decimals),
            self.k,
        )


@dataclass(frozen=True)
class _TileSearch:
    """Top-k search kernel for one tile. Left rows are queries (id, vec) or excluded pairs (id, other_id)."""

    k: int
    search: SearchConfig

    def __call__(self, left: Iterator[pa.Table], right: pa.Table) -> Iterator[list]:
        right = right.sort_by("id")
        show_ids = right["id"].to_numpy()
        shows = self._matrix(right)

        # Approximate search calibrates on a sample of all the tile's queries, so it needs them in a single batch.
        for batch in left if self.search.recall is None else [pa.concat_tables(left)]:
            yield from self._answer(batch, show_ids, shows)

    def _answer(
        self, batch: pa.Table, show_ids: np.ndarray, shows: np.ndarray
    ) -> Iterator[list]:
        query_table = batch.filter(batch["other_id"].is_null())
        exclusions = batch.filter(batch["other_id"].is_valid())
        if not query_table.num_rows:
            return
        query_table = query_table.sort_by("id")
        query_ids = query_table["id"].to_numpy()
        queries = self._matrix(query_table)
        lookups = (query_ids, exclusions["id"]), (show_ids, exclusions["other_id"])
        positions = np.stack(
            [
                find_positions(ids, excluded_ids.to_numpy())
                for ids, excluded_ids in lookups
            ]
        )
        masked_rows, masked_columns = positions[:, (positions >= 0).all(axis=0)]

        def search_top_k(
            rows: np.ndarray, clusters: Clusters | None = None
        ) -> list[np.ndarray]:
            local_index = np.full(len(query_ids), -1)
            local_index[rows] = np.arange(len(rows))
            is_selected = local_index[masked_rows] >= 0
            masked_indices = (
                local_index[masked_rows[is_selected]],
                masked_columns[is_selected],
            )
            if clusters:
                scores, candidates = clusters.scores(
                    queries[rows], masked_indices, self.k
                )
            else:
                scores = queries[rows] @ shows.T
                scores[masked_indices], candidates = -np.inf, np.broadcast_to(
                    show_ids, scores.shape
                )
            row, column, rank = best_per_row(
                self._clipped(scores), candidates, self.k, self.search.decimals
            )
            return [
                query_ids[rows][row],
                candidates[row, column],
                rank,
                scores[row, column],
            ]

        pending_rows, clusters, num_candidates = (
            np.arange(len(query_ids)),
            None,
            len(show_ids),
        )
        if self.search.recall is not None:
            rng = np.random.default_rng(self.search.seed)
            sample_rows, pending_rows = map(
                np.sort, np.split(rng.permutation(pending_rows), [CALIBRATION_QUERIES])
            )
            yield (exact := search_top_k(sample_rows))
            clusters = Clusters(shows, show_ids, rng)
            ground_truth = np.searchsorted(
                query_ids[sample_rows], exact[0]
            ), np.searchsorted(show_ids, exact[1])
            num_candidates = clusters.calibrate(
                queries[sample_rows], ground_truth, self.search.recall
            )
        for rows in stripes(
            len(pending_rows),
            _SCORES_PER_BATCH // max(num_candidates, len(show_ids) // 4),
        ):
            yield search_top_k(pending_rows[rows], clusters)

    def _matrix(self, vectors: pa.Table) -> np.ndarray:
        matrix = to_matrix(vectors["vec"])
        return normalize_rows(matrix) if self.search.cosine else matrix

    def _clipped(self, scores: np.ndarray) -> np.ndarray:
        return (
            np.clip(scores, -1, 1, out=scores, where=scores > -np.inf)
            if self.search.cosine
            else scores
        )
