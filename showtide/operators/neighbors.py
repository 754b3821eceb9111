"""Item-item similarity from sparse show vectors, and item-based nearest neighbour recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import LIST_COLUMNS, NEIGHBOR, SHOW, USER
from showtide.operators.sparse import Exclusion, ProductSampling, top_k_dot_products
from showtide.settings import SEED
from showtide.sources.scratch import is_materialized, materialize

NEIGHBORS_PER_SHOW = 200


def audience_neighbors(
    matrix: DataFrame, k: int = NEIGHBORS_PER_SHOW, shrink: int = 0
) -> DataFrame:
    """Return each show's `k` nearest neighbours by cosine similarity of viewer weights, excluding the show itself.

    With `shrink`, a similarity based on n common viewers is multiplied by n / (n + shrink) before top-k selection.
    """
    return audience_neighbors_by_shrink(matrix, [shrink], k).drop("shrink")


def audience_neighbors_by_shrink(
    matrix: DataFrame, shrinks: Sequence[int], k: int = NEIGHBORS_PER_SHOW
) -> DataFrame:
    """Compute `audience_neighbors` for several shrinkage values in one pass, identified by the `shrink` column."""
    return _cosine_neighbors(matrix, USER, k, shrinks).withColumnRenamed(
        "common", "common_users"
    )


def estimated_audience_neighbors(
    matrix: DataFrame,
    k: int = NEIGHBORS_PER_SHOW,
    floor: float = 5e-4,
    seed: int = SEED,
) -> DataFrame:
    """Approximate `audience_neighbors` by sampling, so the cost per show pair does not grow with the user count.

    Viewers contributing less than `floor` to a cosine are sampled, following Zadeh and Goel (2013). By default a
    cosine of 0.1 has a standard error of at most 0.007. Estimates are rounded to six decimals for reproducibility.
    """
    estimated = _cosine_neighbors(
        matrix, USER, k, thinning=ProductSampling(floor, seed)
    )
    return estimated.withColumn("similarity", F.round("similarity", 6)).drop(
        "shrink", "common"
    )


def term_neighbors(term_weights: DataFrame, k: int = NEIGHBORS_PER_SHOW) -> DataFrame:
    """Return each show's `k` nearest neighbours by cosine similarity of term weights, excluding the show itself."""
    return _cosine_neighbors(term_weights, "term", k).drop("shrink", "common")


def recommend(
    matrix: DataFrame, neighbors: DataFrame, n: int, keep_seen: bool = False
) -> DataFrame:
    """Recommend the top `n` shows per user, excluding seen shows by default.

    Each watched show contributes weight times similarity to the scores of its neighbours.
    """
    user_weights = matrix.select(USER, SHOW, "weight").toDF("id", "key", "value")
    similarities = neighbors.select(NEIGHBOR, SHOW, "similarity").toDF(
        "id", "key", "value"
    )
    if not is_materialized(neighbors):
        similarities = materialize(similarities)
    ranked = top_k_dot_products(
        user_weights,
        similarities,
        n,
        Exclusion.NOTHING if keep_seen else Exclusion.OWN_KEYS,
    )
    return ranked.select("id", "other_id", "rank", "score").toDF(*LIST_COLUMNS)


def _cosine_neighbors(
    weights: DataFrame,
    key: str,
    k: int,
    shrinks: Sequence[int] = (0,),
    thinning: ProductSampling | None = None,
) -> DataFrame:
    positive_weights = weights.filter(F.col("weight") > 0)
    norms = positive_weights.groupBy(SHOW).agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
    )
    normalized = positive_weights.join(norms, SHOW).select(
        SHOW, key, F.col("weight") / F.col("length")
    )
    unit_vectors = materialize(normalized.toDF("id", "key", "value"))
    ranked = top_k_dot_products(
        unit_vectors, unit_vectors, k, Exclusion.SELF, shrinks, thinning
    )
    return ranked.withColumnsRenamed(
        {"id": SHOW, "other_id": NEIGHBOR, "score": "similarity"}
    )
