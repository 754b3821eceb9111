"""Deduplication, score normalisation and rank fusion for candidate lists from multiple sources.

A feed has the schema (source, user_id, tv_show_id, rank, score). It may have duplicate rows or shows, and rank gaps.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtide.columns import LIST_COLUMNS, SHOW, SOURCE, USER
from showtide.functions.vectors import deterministic_sum, is_finite
from showtide.operators.cleaning import union_tables
from showtide.operators.interactions import exclude_seen
from showtide.operators.ordering import score_desc_order, top_k

CANDIDATES_PER_SOURCE = 100
POOL_SIZE = 300

# Added to every rank in reciprocal rank fusion (Cormack et al. 2009), so that no single source's top result dominates.
FUSION_OFFSET = 60


def union_as_feed(rankings: Mapping[str, DataFrame]) -> DataFrame:
    """Union ranked lists, keyed by source name, into one feed."""
    return union_tables(
        [
            ranked.select(F.lit(name).alias(SOURCE), *LIST_COLUMNS)
            for name, ranked in rankings.items()
        ]
    )


def top_k_per_source(feed: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct shows per source and user, with `rank` renumbered consecutively from 1."""
    deduped = feed.groupBy(SOURCE, USER, SHOW).agg(F.min("rank").alias("_delivered"))
    return top_k(deduped, [SOURCE, USER], ["_delivered", SHOW], k).drop("_delivered")


def fuse_rankings(
    rankings: DataFrame,
    size: int = POOL_SIZE,
    per: Sequence[str] = (USER,),
    placed: Sequence[str] = (),
) -> DataFrame:
    """Merge `top_k_per_source` output into one candidate pool per group using reciprocal rank fusion.

    Each source in `placed` gets a `rank_<source>` column with the show's rank in that source, or null.

    The lists are already truncated, so groups are small and one shuffle serves both aggregation and ranking. The sum is
    deterministic because score ratios often fall exactly on a rounding boundary, where float error would decide ranks.
    """
    grouped = rankings.repartition(*per).groupBy(*per, SHOW)
    score = deterministic_sum(1 / (FUSION_OFFSET + F.col("rank")))
    source_ranks = [
        F.min(F.when(F.col(SOURCE) == name, F.col("rank"))).alias(f"rank_{name}")
        for name in placed
    ]
    scored = grouped.agg(
        score.alias("score"), F.count("*").cast("int").alias("sources"), *source_ranks
    )
    pool = top_k(scored, per, score_desc_order("score", SHOW, decimals=9), size)
    return pool.select(
        *per, SHOW, "rank", "score", "sources", *(f"rank_{name}" for name in placed)
    )


def pool_candidates(
    feed: DataFrame, k_per_source: int = CANDIDATES_PER_SOURCE, size: int = POOL_SIZE
) -> DataFrame:
    """Build a deduplicated pool of at most `size` shows per user from each source's top `k_per_source` candidates."""
    return fuse_rankings(top_k_per_source(feed, k_per_source), size)


def with_relevance(pool: DataFrame, per: Sequence[str] = (USER,)) -> DataFrame:
    """Add `relevance`, the score divided by the maximum score in the same pool. Expects positive scores."""
    return pool.withColumn(
        "relevance", F.col("score") / F.max("score").over(Window.partitionBy(*per))
    )


def rank_by_score(pool: DataFrame) -> DataFrame:
    """Rank each user's entire pool by a ranker's `score`."""
    scored = pool.select(USER, SHOW, F.col("score").cast("double"))
    return top_k(
        scored, [USER], score_desc_order("score", SHOW, decimals=None), None
    ).select(*LIST_COLUMNS)


def best_scores(feed: DataFrame) -> DataFrame:
    """Return the maximum finite score per source, user and show, or null if there is none."""
    return (
        _drop_null_keys(feed)
        .groupBy(SOURCE, USER, SHOW)
        .agg(F.max(_finite_score()).alias("score"))
    )


def normalize_scores(feed: DataFrame) -> DataFrame:
    """Min-max scale scores to [0, 1] per source and user. If all scores in a list are equal, they become 1.

    Untruncated lists can be arbitrarily long, so the min and max are aggregated and joined back rather than windowed.
    """
    scores = best_scores(feed)
    ranges = scores.groupBy(SOURCE, USER).agg(
        F.min("score").alias("_low"), F.max("score").alias("_high")
    )
    normalized = _min_max_scale("score", "_low", "_high").alias("normalized")
    return scores.join(ranges, [SOURCE, USER]).select(*scores.columns, normalized)


def normalized_by_source(
    feed: DataFrame, source_to_col: Mapping[str, str]
) -> DataFrame:
    """Compute `normalize_scores` pivoted to one row per user and show, with a column per source in `source_to_col`."""
    source_scores = [
        F.when(F.col(SOURCE) == source, _finite_score()) for source in source_to_col
    ]
    wide = (
        _drop_null_keys(feed)
        .groupBy(USER, SHOW)
        .agg(F.array(*map(F.max, source_scores)).alias("_scores"))
    )
    cols = [F.col("_scores")[i] for i in range(len(source_to_col))]
    ranges = wide.groupBy(USER).agg(
        F.array(*map(F.min, cols)).alias("_low"),
        F.array(*map(F.max, cols)).alias("_high"),
    )
    scaled = [
        _min_max_scale(f"_scores[{i}]", f"_low[{i}]", f"_high[{i}]")
        for i in range(len(source_to_col))
    ]
    return (
        wide.join(ranges, USER)
        .select(USER, SHOW, *scaled)
        .toDF(USER, SHOW, *source_to_col.values())
    )


def unseen_top_k(feed: DataFrame, matrix: DataFrame, k: int = 50) -> DataFrame:
    """Return the `k` highest-scoring unseen shows per source and user."""
    unseen = exclude_seen(best_scores(feed).filter(F.col("score").isNotNull()), matrix)
    return top_k(
        unseen, [SOURCE, USER], score_desc_order("score", SHOW, decimals=None), k
    ).select(SOURCE, *LIST_COLUMNS)


def _drop_null_keys(feed: DataFrame) -> DataFrame:
    """Drop null keys early. Joins would infer these filters on only one branch, so an aggregate would run twice."""
    return feed.filter(
        f"{SOURCE} IS NOT NULL AND {USER} IS NOT NULL AND {SHOW} IS NOT NULL"
    )


def _finite_score() -> Column:
    return F.when(is_finite("score"), F.col("score"))


def _min_max_scale(score: str, low: str, high: str) -> Column:
    """Scale `score` from [`low`, `high`] to [0, 1]. Operands are halved first so the subtraction cannot overflow."""
    scaled = f"({score} / 2 - {low} / 2) / ({high} / 2 - {low} / 2)"
    return F.expr(
        f"CASE WHEN {high} / 2 > {low} / 2 THEN {scaled} WHEN {score} IS NOT NULL THEN 1d END"
    )
