"""Weighted matrix factorisation for implicit feedback (Hu, Koren and Volinsky 2008).

A watched show has preference 1 and confidence 1 + alpha * weight; every other show has preference 0 and confidence 1.

Spark ML's solver processes all of a show's interactions in one task. Here the user-show pairs are partitioned into
tiles once per side, with hot keys split across tiles, and only the factors are transferred between half-steps.
A side's factors are broadcast if they are small enough, and joined to the tiles otherwise. Both use the same solver.

A tile of shows needs most user factors, so the join shuffles about one vector per pair. With many users and a small
catalogue, user factors stay in the task that computes them, and only the shows' normal equations are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtide.columns import SHOW, USER
from showtide.concurrency import run_concurrently
from showtide.functions.arrays import (
    flatten_values,
    list_lengths,
    find_positions,
    stripes,
    to_list_array,
    to_matrix,
)
from showtide.functions.draws import random_normal_vector
from showtide.functions.vectors import vector_sum
from showtide.operators import packed
from showtide.operators.embeddings import gram_matrix
from showtide.operators.retrieval import Scorer
from showtide.operators.tiles import (
    TILE,
    TileKernel,
    hash_to_block,
    map_tiles_broadcast,
    map_tiles,
    can_broadcast,
    partition_by_tile,
    tiles_for,
)
from showtide.settings import SEED
from showtide.sources.scratch import LoopState, materialize, release

# Maximum pairs per task. A show with more interactions has its normal equations aggregated across tasks.
PAIRS_PER_TILE = 500_000

# Per-task memory limit for the shows' normal equations, and the number of pairs in each partial aggregate.
EQUATION_BYTES = 256 * 2**20
PAIRS_PER_SUM = 10_000_000

# Small enough for a batch of linear systems to fit in the CPU cache.
_SYSTEMS_PER_BATCH = 32


@dataclass(frozen=True)
class AlsConfig:
    """ALS hyperparameters. Each iteration updates all user and show factors once."""

    factors: int = 64
    regularization: float = 0.05
    iterations: int = 15
    alpha: float = 1.0
    seed: int = SEED


def recommend(
    matrix: DataFrame,
    n: int = 50,
    model: AlsConfig = AlsConfig(),
    keep_seen: bool = False,
) -> DataFrame:
    """Factorise the interaction matrix and return the top `n` shows per user, excluding watched shows by default."""
    return fit(matrix, model).lists(matrix, n, keep_seen)


def fit(matrix: DataFrame, model: AlsConfig = AlsConfig()) -> Scorer:
    """Fit user and show factors, scaling each vector's regularisation by its interaction count (Zhou et al. 2008)."""
    spark = matrix.sparkSession
    initial_vector = random_normal_vector(model.factors, 0.1, model.seed, USER)
    sides = [
        partial(_LeastSquaresSide, matrix, id_col, key_col, model)
        for id_col, key_col in ((USER, SHOW), (SHOW, USER))
    ]
    user_side, show_side = run_concurrently(spark, *sides)
    broadcast_users, broadcast_shows = (
        can_broadcast(side.factor_bytes) for side in (user_side, show_side)
    )
    users, shows = (
        _BroadcastFactors(spark) if broadcast else _JoinedFactors()
        for broadcast in (broadcast_users, broadcast_shows)
    )
    try:
        if (
            broadcast_shows
            and not broadcast_users
            and show_side.equation_bytes <= EQUATION_BYTES
        ):
            return _fit_partitioned_by_user(
                matrix,
                initial_vector,
                tiles_for(spark, user_side.pairs, PAIRS_PER_SUM),
                model,
            )
        users.replace(matrix.select(USER).distinct().withColumn("vec", initial_vector))
        for _ in range(max(model.iterations, 1)):
            shows.replace(show_side.solve(users, pair_penalty=model.regularization))
            users.replace(user_side.solve(shows, pair_penalty=model.regularization))
    finally:
        user_side.free()
        show_side.free()
    return Scorer(*run_concurrently(spark, users.finish, shows.finish))


def fold_in_users(
    matrix: DataFrame, shows: DataFrame, model: AlsConfig = AlsConfig()
) -> DataFrame:
    """Solve for user factors with the show factors held fixed, using unweighted L2 regularisation.

    Shows without a vector are ignored, and users with no remaining interactions are omitted.
    """
    user_side = _LeastSquaresSide(matrix, USER, SHOW, model)
    try:
        return materialize(
            user_side.solve(
                _JoinedFactors(shows.select(SHOW, "vec")),
                own_penalty=model.regularization,
            )
        )
    finally:
        user_side.free()


def _fit_partitioned_by_user(
    matrix: DataFrame, initial_vector: Column, num_partitions: int, model: AlsConfig
) -> Scorer:
    """Fit ALS with each task solving its users in batches and accumulating the normal equations of all shows."""
    spark = matrix.sparkSession
    show_ids = np.sort(matrix.select(SHOW).distinct().toArrow()[SHOW].to_numpy())
    pair = F.struct(
        F.col(SHOW).alias("key"), (model.alpha * F.col("weight")).alias("weight")
    )
    grouped = (
        matrix.repartition(num_partitions, USER)
        .groupBy(USER)
        .agg(F.collect_list(pair).alias("pairs"))
    )
    packed_users = materialize(packed.pack(grouped.withColumn("vec", initial_vector)))
    batches = packed.unpack(packed_users).persist(StorageLevel.MEMORY_AND_DISK)
    shows = spark.sparkContext.broadcast(None)
    try:
        for _ in range(max(model.iterations, 1)):
            equations = batches.mapPartitions(
                partial(
                    _build_show_equations, show_ids=show_ids, shows=shows, model=model
                )
            )
            show_vectors = packed.add_up_by_stripes(
                equations, partial(_solve_packed_systems, dim=model.factors)
            )
            factors = pa.table({"key": show_ids, "vec": to_list_array(show_vectors)})
            previous_broadcast, shows = shows, spark.sparkContext.broadcast(factors)
            previous_broadcast.destroy()
        rows = batches.flatMap(
            lambda batch: zip(
                *_solve_user_factors(batch, shows.value, model).to_pydict().values()
            )
        )
        users = materialize(
            spark.createDataFrame(
                rows, f"{USER} long, vec array<double>", verifySchema=False
            )
        )
    finally:
        batches.unpersist()
        shows.destroy()
        release(packed_users)
    return Scorer(
        users, materialize(spark.createDataFrame(factors.rename_columns([SHOW, "vec"])))
    )


def _flatten_interactions(user_batch: pa.RecordBatch) -> pa.Table:
    keys, weights = user_batch["pairs"].flatten().flatten()
    ids = np.repeat(user_batch[USER].to_numpy(), list_lengths(user_batch["pairs"]))
    return pa.table({"id": ids, "key": keys, "weight": weights})


def _solve_user_factors(
    user_batch: pa.RecordBatch, shows: pa.Table | None, model: AlsConfig
) -> pa.Table:
    """Return the batch's least-squares user factors as (key, vec), or their initial values if `shows` is None."""
    if shows is None:
        return pa.table({"key": user_batch[USER], "vec": user_batch["vec"]})
    vectors = to_matrix(shows["vec"])
    solutions = _solve_tile(
        _flatten_interactions(user_batch),
        shows,
        vectors.T @ vectors,
        model.regularization,
    )
    return pa.Table.from_batches(
        [pa.record_batch(columns, ["key", "vec"]) for columns in solutions]
    )


def _build_show_equations(
    batches: Iterator[pa.RecordBatch],
    show_ids: np.ndarray,
    shows: Broadcast,
    model: AlsConfig,
) -> Iterator[np.ndarray]:
    """Yield partial sums of each show's normal equations. They are symmetric, so only the upper triangle is stored."""
    rows, columns = np.triu_indices(model.factors, m=model.factors + 1)
    triangles = np.zeros((len(show_ids), len(rows)))
    gram = np.zeros((model.factors, model.factors + 1))
    for user_batch in batches:
        factors = _solve_user_factors(user_batch, shows.value, model)
        vectors = to_matrix(factors["vec"])
        gram[:, :-1] += vectors.T @ vectors
        show_pairs = _flatten_interactions(user_batch).rename_columns(
            ["key", "id", "weight"]
        )
        for ids, systems in _build_normal_equations(
            show_pairs, factors, model.regularization
        ):
            triangles[np.searchsorted(show_ids, ids)] += systems[:, rows, columns]
    triangles += gram[rows, columns]
    yield triangles


def _solve_packed_systems(triangles: np.ndarray, dim: int) -> np.ndarray:
    systems = np.zeros((len(triangles), dim, dim + 1))
    systems[:, *np.triu_indices(dim, m=dim + 1)] = triangles
    return _solve_systems(systems, np.triu(systems[:, :, :-1], 1).swapaxes(1, 2))


class _Tiles:
    """Cached (id, key, weight) pairs partitioned by tile, with a routing table of the factor keys each tile needs."""

    def __init__(self, pairs: DataFrame, partition_col: str, count: int) -> None:
        self.count = count
        self.pairs = partition_by_tile(
            pairs.withColumn(TILE, hash_to_block(count, partition_col)), count
        ).persist()

    @cached_property
    def routes(self) -> DataFrame:
        return materialize(self.pairs.select(TILE, "key").distinct())

    def free(self) -> None:
        self.pairs.unpersist()
        if "routes" in vars(self):
            release(self.routes)


class _JoinedFactors:
    """One side's current factors as a DataFrame, joined so that each tile receives only the rows it needs."""

    def __init__(self, vectors: DataFrame | None = None) -> None:
        self._state, self._table = LoopState(), vectors

    def replace(self, vectors: DataFrame) -> None:
        self._table = self._state.advance(vectors)

    def gram(self, dim: int) -> np.ndarray:
        return gram_matrix(self._table, dim)

    def meet(self, tiles: _Tiles, kernel: TileKernel, schema: str) -> DataFrame:
        tile_factors = tiles.routes.join(self._table.toDF("key", "vec"), "key")
        return map_tiles(
            tiles.pairs, tile_factors, tiles.count, kernel, schema, left_is_placed=True
        )

    def finish(self) -> DataFrame:
        return self._table


class _BroadcastFactors:
    """One side's current factors, broadcast to every executor so that a half-step is one scan without a shuffle."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._shared: Broadcast | None = None

    def replace(self, vectors: DataFrame) -> None:
        self._schema, self._rows = vectors.schema, vectors.toDF(
            "key", "vec"
        ).toArrow().sort_by("key")
        previous_broadcast, self._shared = (
            self._shared,
            self._spark.sparkContext.broadcast(self._rows),
        )
        if previous_broadcast is not None:
            previous_broadcast.destroy()

    def gram(self, dim: int) -> np.ndarray:
        vectors = flatten_values(self._rows["vec"]).reshape(-1, dim)
        return vectors.T @ vectors

    def meet(self, tiles: _Tiles, kernel: TileKernel, schema: str) -> DataFrame:
        return map_tiles_broadcast(tiles.pairs, self._shared, kernel, schema)

    def finish(self) -> DataFrame:
        self._shared.destroy()
        return materialize(
            self._spark.createDataFrame(
                self._rows.rename_columns(self._schema.names), self._schema
            )
        )


class _LeastSquaresSide:
    """The least-squares problems for one side of the factorisation (users or shows)."""

    def __init__(
        self, matrix: DataFrame, id_col: str, key_col: str, model: AlsConfig
    ) -> None:
        self.own, self.dim = id_col, model.factors
        pairs = matrix.select(id_col, key_col, model.alpha * F.col("weight")).toDF(
            "id", "key", "weight"
        )
        counts = pairs.groupBy("id").count()
        num_ids, num_pairs, max_count = (
            stat or 0
            for stat in counts.agg(F.count("*"), F.sum("count"), F.max("count")).first()
        )
        self.pairs, self.factor_bytes = num_pairs, 8 * num_ids * (self.dim + 1)
        self.equation_bytes = 4 * num_ids * self.dim * (self.dim + 3)
        num_tiles = tiles_for(matrix.sparkSession, num_pairs, PAIRS_PER_TILE)
        self.spread = None
        if max_count > PAIRS_PER_TILE:
            hot_ids = materialize(counts.filter(F.col("count") > PAIRS_PER_TILE))
            self.spread = _Tiles(
                pairs.join(hot_ids, "id", "left_semi"), "key", num_tiles
            )
            pairs = pairs.join(hot_ids, "id", "left_anti")
        self.whole = _Tiles(pairs, "id", num_tiles)

    def solve(
        self,
        fixed: _JoinedFactors | _BroadcastFactors,
        pair_penalty: float = 0.0,
        own_penalty: float = 0.0,
    ) -> DataFrame:
        """Run one ALS half-step: solve for this side's factors given the other side's `fixed` factors."""
        dim = self.dim
        shared = fixed.gram(dim) + own_penalty * np.eye(dim)
        solve_kernel = partial(_solve_tile, shared=shared, pair_penalty=pair_penalty)
        factors = fixed.meet(
            self.whole, solve_kernel, f"{self.own} long, vec array<double>"
        )
        if self.spread is None:
            return factors

        @F.arrow_udf("array<double>")
        def solve_summed(system: pa.Array) -> pa.Array:
            return to_list_array(
                _solve_systems(to_matrix(system).reshape(-1, dim, dim + 1), shared)
            )

        equations_kernel = partial(_build_tile_equations, pair_penalty=pair_penalty)
        partial_sums = fixed.meet(
            self.spread, equations_kernel, "id long, row long, terms array<double>"
        )
        summed = partial_sums.groupBy("id", "row").agg(
            vector_sum("terms", dim + 1).alias("terms")
        )
        system = F.flatten(
            F.sort_array(F.collect_list(F.struct("row", "terms")))["terms"]
        )
        return factors.union(
            summed.groupBy("id")
            .agg(system.alias("system"))
            .select("id", solve_summed("system"))
        )

    def free(self) -> None:
        for tiles in filter(None, (self.whole, self.spread)):
            tiles.free()


def _build_normal_equations(
    pairs: pa.Table, fixed: pa.Table, pair_penalty: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ids with their pairs' terms of the normal equations. The last column is the right-hand side."""
    fixed = fixed.sort_by("key")
    vectors = to_matrix(fixed["vec"])
    dim = vectors.shape[1]
    pairs = pairs.sort_by("id")
    rows = find_positions(fixed["key"].to_numpy(), pairs["key"].to_numpy())
    pairs = pairs.filter(rows >= 0)
    rows = rows[rows >= 0]
    weights = pairs["weight"].to_numpy()
    ids, offsets, counts = np.unique(
        pairs["id"].to_numpy(), return_index=True, return_counts=True
    )
    for batch in stripes(len(ids), _SYSTEMS_PER_BATCH):
        systems = np.empty((batch.stop - batch.start, dim, dim + 1))
        for system, offset, count in zip(systems, offsets[batch], counts[batch]):
            pair_vectors = vectors[rows[offset : offset + count]]
            pair_weights = weights[offset : offset + count]
            system[:, :-1] = (
                pair_vectors.T * pair_weights
            ) @ pair_vectors + pair_penalty * count * np.eye(dim)
            system[:, -1] = (1 + pair_weights) @ pair_vectors
        yield ids[batch], systems


def _solve_systems(systems: np.ndarray, shared: np.ndarray) -> np.ndarray:
    return np.linalg.solve(systems[:, :, :-1] + shared, systems[:, :, -1:])[:, :, 0]


def _solve_tile(
    pairs: pa.Table, fixed: pa.Table, shared: np.ndarray, pair_penalty: float
) -> Iterator[list]:
    for ids, systems in _build_normal_equations(pairs, fixed, pair_penalty):
        yield [ids, to_list_array(_solve_systems(systems, shared))]


def _build_tile_equations(
    pairs: pa.Table, fixed: pa.Table, pair_penalty: float
) -> Iterator[list]:
    for ids, systems in _build_normal_equations(pairs, fixed, pair_penalty):
        dim = systems.shape[1]
        yield [
            np.repeat(ids, dim),
            np.tile(np.arange(dim), len(ids)),
            to_list_array(systems.reshape(-1, dim + 1)),
        ]
