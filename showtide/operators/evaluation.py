"""Offline metrics for evaluating ranked lists against held-out views.

Lists are (source, user_id, tv_show_id, rank) with distinct shows and 1-based ranks, as produced by
`pooling.top_k_per_source`. `sources` names every source to report on, so a source without lists still gets a row.
Metrics are averaged over all users with held-out views, and a user without a list scores 0.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtide.columns import SHOW, SOURCE, USER
from showtide.functions.vectors import array_sum, dot, safe_divide
from showtide.operators.ordering import create_local_table
from showtide.operators.similarity import pairs_in_lists, score_distinct_pairs
from showtide.settings import POOL_RECALL_TARGET
from showtide.sources.scratch import materialize

# Maximum number of a user's scores packed into one row when pairing every watched show with every unwatched one.
SCORES_PER_ROW = 1024


def build_ground_truth(held_out: DataFrame) -> DataFrame:
    """Materialise the distinct (user, show) pairs in the held-out views, excluding null users."""
    return materialize(
        held_out.filter(F.col(USER).isNotNull()).select(USER, SHOW).distinct()
    )


def distinct_sources(feed: DataFrame) -> DataFrame:
    """Build a report's `sources` table from the distinct sources in a feed."""
    return feed.select(SOURCE).distinct()


def sources_from_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a report's `sources` table from the given names."""
    return create_local_table(spark, [(name,) for name in names], f"{SOURCE} string")


def user_metrics(
    recommendations: DataFrame, sources: DataFrame, ground_truth: DataFrame, k: int = 5
) -> DataFrame:
    """Compute hits, average precision, recall and NDCG at `k` for each source and user with ground truth."""
    hits = recommendations.filter(F.col("rank") <= k).join(
        ground_truth, [USER, SHOW], "left_semi"
    )
    user_hits = hits.groupBy(SOURCE, USER).agg(
        F.sort_array(F.collect_list("rank")).alias("places")
    )
    users = ground_truth.groupBy(USER).agg(F.count("*").alias("relevant"))
    user_sources = users.withColumn(
        "_all", sources.agg(F.collect_set(SOURCE)).scalar()
    ).withColumn(SOURCE, F.explode("_all"))

    hit_ranks = F.coalesce("places", F.array().cast("array<int>"))
    precisions = F.transform(hit_ranks, lambda rank, i: (i + 1) / rank)
    gains = F.transform(hit_ranks, lambda rank: 1 / F.log2(rank + 1))
    precision_sum = array_sum(precisions)
    dcg = array_sum(gains)
    max_hits = F.least("relevant", F.lit(k)).cast("int")
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    return user_sources.join(user_hits, [SOURCE, USER], "left").select(
        SOURCE,
        USER,
        "relevant",
        F.size(hit_ranks).alias("hits"),
        (precision_sum / max_hits).alias("average_precision"),
        (F.size(hit_ranks) / F.col("relevant")).alias("recall"),
        (dcg / F.element_at(ideal_dcgs, max_hits)).alias("ndcg"),
    )


def mean_metrics(
    recommendations: DataFrame, sources: DataFrame, ground_truth: DataFrame, k: int = 5
) -> DataFrame:
    """Per source, count the `users` with ground truth and compute mean `map`, `recall` and `ndcg` (null if none)."""
    means = (
        user_metrics(recommendations, sources, ground_truth, k)
        .groupBy(SOURCE)
        .agg(
            F.count("*").alias("users"),
            F.avg("average_precision").alias("map"),
            F.avg("recall").alias("recall"),
            F.avg("ndcg").alias("ndcg"),
        )
    )
    return sources.join(means, SOURCE, "left").fillna(0, "users")


def pool_recall(
    pool: DataFrame,
    ground_truth: DataFrame,
    cutoffs: Sequence[int] = (5, 100, 300),
    target: float = POOL_RECALL_TARGET,
) -> DataFrame:
    """Compute the candidate pool's recall@k for each k in `cutoffs`."""
    top_candidates = pool.filter(F.col("rank") <= max(cutoffs)).select(
        USER, SHOW, "rank"
    )
    ranked_truth = ground_truth.join(top_candidates, [USER, SHOW], "left")
    hits = F.array(*[F.count_if(F.col("rank") <= k) for k in cutoffs])
    user_hits = ranked_truth.groupBy(USER).agg(
        F.count("*").alias("relevant"), hits.alias("hits")
    )
    metrics = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("users"),
            F.coalesce(F.sum(F.col("hits")[i]), F.lit(0)).alias("hits"),
            F.avg(F.col("hits")[i] / F.col("relevant")).alias("recall"),
        )
        for i, k in enumerate(cutoffs)
    ]
    report = user_hits.agg(F.array(*metrics).alias("rows")).select(F.inline("rows"))
    return report.withColumn(
        "target_met", F.coalesce(F.col("recall") >= target, F.lit(False))
    )


def list_diversity(
    recommendations: DataFrame, profiles: DataFrame, k: int = 5
) -> DataFrame:
    """Compute the mean pairwise content dissimilarity within the top `k` of each list with at least two shows."""
    pairs = materialize(pairs_in_lists(recommendations, k))
    scored_pairs = pairs.join(
        score_distinct_pairs(pairs, profiles), ["show_a", "show_b"]
    )
    return scored_pairs.groupBy(SOURCE, USER, "shows").agg(
        F.avg(1 - F.col("similarity")).alias("diversity")
    )


def catalog_coverage(
    recommendations: DataFrame, sources: DataFrame, catalog: DataFrame, k: int = 5
) -> DataFrame:
    """Compute, per source, the fraction of the catalogue that appears in any user's top `k`."""
    recommended = (
        recommendations.filter(F.col("rank") <= k).select(SOURCE, SHOW).distinct()
    )
    flagged = recommended.join(
        catalog.select(SHOW, F.lit(True).alias("_known")), SHOW, "left"
    )
    counts = flagged.groupBy(SOURCE).agg(
        F.count("_known").alias("recommended"),
        F.count_if(F.col("_known").isNull()).alias("unknown_shows"),
    )
    source_counts = sources.join(counts, SOURCE, "left").fillna(0)
    report = source_counts.withColumn(
        "catalog_shows", catalog.agg(F.count("*")).scalar()
    )
    return report.withColumn("coverage", safe_divide("recommended", "catalog_shows"))


def build_scorecard(
    recommendations: DataFrame,
    sources: DataFrame,
    ground_truth: DataFrame,
    catalog: DataFrame,
    profiles: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Report accuracy, diversity and catalogue coverage at `k` for every source."""
    top_k = materialize(
        recommendations.filter(F.col("rank") <= k).select(SOURCE, USER, SHOW, "rank")
    )
    renames = {name: f"{name}_at_{k}" for name in ("map", "recall", "ndcg")}
    accuracy = mean_metrics(top_k, sources, ground_truth, k).withColumnsRenamed(renames)
    diversity = (
        list_diversity(top_k, profiles, k)
        .groupBy(SOURCE)
        .agg(F.avg("diversity").alias("diversity"))
    )
    coverage = catalog_coverage(top_k, sources, catalog, k).select(SOURCE, "coverage")
    return accuracy.join(diversity, SOURCE, "left").join(coverage, SOURCE)


def pairwise_loss(
    users: DataFrame,
    shows: DataFrame,
    watched: DataFrame,
    candidates: DataFrame,
    regularization: float = 1e-4,
) -> DataFrame:
    """Compute each user's mean Bayesian personalised ranking (BPR) loss of watched shows against unwatched candidates.

    The (user, positive, negative) triples are never exploded into rows. Each show is scored once per user, the scores
    are packed into bounded chunks, and each positive chunk is compared with each negative chunk inside a task.
    """
    labelled_tables = [
        table.select(USER, SHOW, F.lit(seen).alias("seen"))
        for table, seen in ((watched, True), (candidates, False))
    ]
    pairs = (
        labelled_tables[0]
        .unionByName(labelled_tables[1])
        .groupBy(USER, SHOW)
        .agg(F.max("seen").alias("seen"))
    )
    user_vectors = users.select(
        USER, F.col("vec").alias("user_vec"), dot("vec", "vec").alias("user_square")
    )
    show_vectors = shows.select(
        SHOW, F.col("vec").alias("show_vec"), dot("vec", "vec").alias("show_square")
    )

    # Split the user's squared L2 norm evenly between the two shows of a triple.
    scored = (
        pairs.join(user_vectors, USER)
        .join(show_vectors, SHOW)
        .select(
            USER,
            SHOW,
            "seen",
            dot("user_vec", "show_vec").alias("score"),
            (F.col("show_square") + F.col("user_square") / 2).alias("square"),
        )
    )
    row_number = F.row_number().over(Window.partitionBy(USER).orderBy("seen", SHOW))
    chunks = scored.withColumn("_row", F.floor(row_number / SCORES_PER_ROW)).groupBy(
        USER, "seen", "_row"
    )
    chunk_struct = F.expr(
        "struct(collect_list(score) AS scores, count(*) AS shows, avg(square) AS square)"
    )
    packed = materialize(chunks.agg(chunk_struct.alias("side")))
    positives = packed.filter("seen").select(USER, F.col("side").alias("p"))
    negatives = packed.filter(~F.col("seen")).select(USER, F.col("side").alias("n"))

    num_triples = F.col("p.shows") * F.col("n.shows")
    ranking_loss = F.arrow_udf(_summed_softplus, "double")("p.scores", "n.scores")
    loss = ranking_loss + regularization * num_triples * (
        F.col("p.square") + F.col("n.square")
    )
    chunk_losses = positives.join(negatives, USER).select(
        USER, num_triples.alias("triples"), loss.alias("loss")
    )
    return chunk_losses.groupBy(USER).agg(
        F.sum("triples").alias("triples"),
        (F.sum("loss") / F.sum("triples")).alias("loss"),
    )


def _summed_softplus(positives: pa.Array, negatives: pa.Array) -> pa.Array:
    def iter_arrays(column: pa.Array) -> Iterator[np.ndarray]:
        return (cell.values.to_numpy() for cell in column)

    sums = [
        np.logaddexp(0, n - p[:, None]).sum()
        for p, n in zip(iter_arrays(positives), iter_arrays(negatives))
    ]
    return pa.array(sums, pa.float64())
