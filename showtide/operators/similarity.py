"""Content similarity between shows: the weighted mean of text cosine, genre Jaccard and people overlap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import SHOW, SOURCE, USER
from showtide.functions.text import labels, extract_people
from showtide.functions.vectors import dot, is_valid_nonzero_vector, safe_divide
from showtide.operators.tiles import repartition_for_compute
from showtide.settings import TEXT_DIM, RerankingConfig
from showtide.sources.scratch import materialize


def get_primary_genres(catalog: DataFrame) -> DataFrame:
    """Return each show's `primary_genre`: the first genre listed, or null if there is none."""
    return catalog.select(SHOW, F.get(labels("genres"), 0).alias("primary_genre"))


def build_show_profiles(
    catalog: DataFrame, text_vectors: DataFrame, dim: int = TEXT_DIM
) -> DataFrame:
    """Build and materialize the similarity features of each show. Missing features are null."""
    metadata = catalog.select(
        SHOW, labels("genres").alias("genres"), extract_people().alias("people")
    )
    embeddings = text_vectors.filter(is_valid_nonzero_vector("vec", dim)).select(
        SHOW, "vec", F.sqrt(dot("vec", "vec")).alias("length")
    )
    return materialize(metadata.join(embeddings, SHOW, "full"))


def with_similarity(
    pairs: DataFrame,
    profiles: DataFrame,
    weights: Sequence[float] = RerankingConfig.similarity_weights,
) -> DataFrame:
    """Add the three similarity components and their weighted mean to rows with `show_a` and `show_b`.

    A component that cannot be computed is 0.
    """
    features = profiles.select(SHOW, F.struct("genres", "people", "vec", "length"))
    joined = pairs.join(features.toDF("show_a", "a"), "show_a", "left").join(
        features.toDF("show_b", "b"), "show_b", "left"
    )
    shared_genres = F.array_size(F.array_intersect("a.genres", "b.genres"))
    shared_people = F.array_size(F.array_intersect("a.people", "b.people"))
    components = joined.select(
        *pairs.columns,
        safe_divide(dot("a.vec", "b.vec"), F.col("a.length") * F.col("b.length")).alias(
            "text_cosine"
        ),
        safe_divide(
            shared_genres, F.array_size(F.array_union("a.genres", "b.genres"))
        ).alias("genre_jaccard"),
        safe_divide(
            shared_people, F.least(F.array_size("a.people"), F.array_size("b.people"))
        ).alias("people_overlap"),
    )
    text, genres, people = (
        weight * F.col(name)
        for weight, name in zip(weights, components.columns[-3:], strict=True)
    )
    return components.withColumn("similarity", (text + genres + people) / sum(weights))


def pairs_in_lists(
    recommendations: DataFrame, k: int, group_cols: Sequence[str] = (SOURCE, USER)
) -> DataFrame:
    """Return the unordered show pairs in each list's top `k`, with the number of distinct top-k shows as `shows`."""
    top_shows = (
        recommendations.filter(F.col("rank") <= k)
        .groupBy(*group_cols)
        .agg(F.collect_set(SHOW).alias("head"))
    )
    exploded = top_shows.select(
        *group_cols,
        F.size("head").alias("shows"),
        "head",
        F.explode("head").alias("show_a"),
    )
    pairs = exploded.withColumn("show_b", F.explode("head")).drop("head")
    return pairs.filter(F.col("show_a") < F.col("show_b"))


def score_distinct_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deduplicate the pairs across lists and score each one with `with_similarity`."""
    return with_similarity(
        repartition_for_compute(pairs.select("show_a", "show_b").distinct()), profiles
    )
