"""Dense embedding tables: validation, per-user pooling and dimensionality reduction."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtide.columns import SHOW, USER
from showtide.functions.arrays import (
    iter_dense_blocks,
    find_positions,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from showtide.functions.vectors import is_valid_nonzero_vector, scale_vector, vector_sum
from showtide.operators import retrieval
from showtide.operators.tiles import (
    TILE,
    hash_to_block,
    map_tiles,
    lookup_per_tile,
    sum_batches,
    tiles_for,
)
from showtide.sources.scratch import materialize

PAIRS_PER_TILE = 250_000

# Relative tolerance: smaller magnitudes are floating-point noise and are treated as zero.
_EPSILON = 1e-12


def filter_valid_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """Materialise the rows whose `vec` has exactly `dim` finite values, not all zero."""
    return materialize(vectors.filter(is_valid_nonzero_vector("vec", dim)))


def max_vector_dim(vectors: DataFrame) -> int:
    """Return the largest dimension of any `vec`, or 0 for an empty table."""
    return vectors.agg(F.max(F.size("vec"))).first()[0] or 0


def mean_vectors(
    df: DataFrame, key: str, dim: int, weight: Column | float = 1.0
) -> DataFrame:
    """Compute the weighted mean `vec` per key. Weights must be positive."""
    grouped = df.withColumn("_weight", F.lit(weight)).groupBy(key)
    sums = grouped.agg(
        vector_sum("vec", dim, "_weight").alias("vec"), F.sum("_weight").alias("_total")
    )
    return sums.select(key, scale_vector("vec", 1 / F.col("_total")).alias("vec"))


def build_user_profiles(interactions: DataFrame, shows: DataFrame) -> DataFrame:
    """Compute each user's weighted mean of their watched shows' unit vectors. Users with a zero mean are dropped."""
    num_tiles = tiles_for(
        interactions.sparkSession, interactions.count(), PAIRS_PER_TILE
    )
    pairs = interactions.select(
        USER, SHOW, "weight", hash_to_block(num_tiles, USER).alias(TILE)
    )
    vectors = lookup_per_tile(pairs, shows.select(SHOW, "vec"), SHOW)
    return map_tiles(
        pairs, vectors, num_tiles, _pool_tile, f"{USER} long, vec array<double>"
    )


def build_profile_scorer(interactions: DataFrame, shows: DataFrame) -> retrieval.Scorer:
    """Build a scorer that uses the cosine similarity between show vectors and user profiles."""
    return retrieval.Scorer(
        materialize(build_user_profiles(interactions, shows)),
        shows,
        retrieval.SearchConfig(cosine=True),
    )


def recommend_by_profile(
    interactions: DataFrame, shows: DataFrame, n: int = 100, keep_seen: bool = False
) -> DataFrame:
    """Return each user's top `n` shows according to `build_profile_scorer`, excluding seen shows by default."""
    return build_profile_scorer(interactions, shows).lists(interactions, n, keep_seen)


def gram_matrix(
    vectors: DataFrame, dim: int, centre: np.ndarray | float = 0.0
) -> np.ndarray:
    """Sum the vectors' outer products after subtracting `centre`. Tasks emit only `dim` by `dim` partial sums."""
    return _sum_over_vectors(
        vectors,
        lambda matrix: (matrix - centre).T @ (matrix - centre),
        np.zeros((dim, dim)),
    )


def reduce_vectors(vectors: DataFrame, dim: int, reduced_dim: int = 128) -> DataFrame:
    """Centre the vectors, project them onto their top principal components (PCA) and L2-normalise them.

    Dimensions beyond the available components are zero-padded. A vector orthogonal to all components becomes zero.
    """
    totals = _sum_over_vectors(
        vectors,
        lambda matrix: np.append(matrix.sum(axis=0), len(matrix)),
        np.zeros(dim + 1),
    )
    mean = totals[:-1] / max(totals[-1], 1)
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix(vectors, dim, mean))
    top_indices = np.flatnonzero(eigenvalues > _EPSILON * eigenvalues[-1])[::-1][
        :reduced_dim
    ]
    components = np.zeros((dim, reduced_dim))
    components[:, : len(top_indices)] = eigenvectors[:, top_indices]

    # The sign of a component is arbitrary. Fixing it keeps a saved ranker compatible with recomputed vectors.
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(reduced_dim)]
    )

    @F.arrow_udf("array<double>")
    def project(vec: pa.Array) -> pa.Array:
        matrix = to_matrix(vec)
        projected = ((matrix - mean)[:, None, :] @ components)[:, 0]
        projected[
            np.linalg.norm(projected, axis=1)
            <= _EPSILON * np.linalg.norm(matrix, axis=1)
        ] = 0
        return to_list_array(normalize_rows(projected))

    return vectors.withColumn("vec", project("vec"))


def _sum_over_vectors(
    vectors: DataFrame,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    df = vectors.select("vec")
    return sum_batches(
        df,
        lambda batch: batch_fn(to_matrix(batch["vec"])),
        zero_value,
        df.rdd.getNumPartitions(),
    )


def _pool_tile(pairs: pa.Table, shows: pa.Table) -> Iterator[list]:
    pairs = pairs.sort_by(USER)
    shows = shows.sort_by(SHOW)
    vectors = normalize_rows(to_matrix(shows["vec"]))
    show_indices = find_positions(shows[SHOW].to_numpy(), pairs[SHOW].to_numpy())
    has_vector = show_indices >= 0
    users, counts = np.unique(pairs[USER].to_numpy()[has_vector], return_counts=True)
    profiles = np.empty((len(users), vectors.shape[1]))
    for rows, columns, weights in iter_dense_blocks(
        counts, show_indices[has_vector], pairs["weight"].to_numpy()[has_vector]
    ):
        profiles[rows] = weights @ vectors[columns] / weights.sum(axis=1, keepdims=True)
    is_nonzero = np.linalg.norm(profiles, axis=1) > _EPSILON
    yield [users[is_nonzero], to_list_array(profiles[is_nonzero])]
