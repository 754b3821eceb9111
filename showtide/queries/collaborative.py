"""Collaborative filtering queries: nearest neighbours, matrix factorisation, graph models and training samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from showtide.columns import SHOW, USER
from showtide.concurrency import run_concurrently
from showtide.models import als, skipgram
from showtide.operators import evaluation, graph, neighbors, retrieval, sampling, walks
from showtide.plans import studies
from showtide.plans.candidates import SourceInputs, store_source
from showtide.queries.dataset import Dataset
from showtide.settings import EMBEDDING_DIM


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's 200 nearest neighbours by audience similarity."""
    return neighbors.audience_neighbors(Dataset(spark, data_dir).matrix)


def item_neighbors_shrunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's 200 nearest neighbours by audience, applying shrinkage to pairs with few shared viewers."""
    return neighbors.audience_neighbors(Dataset(spark, data_dir).matrix, shrink=100)


def item_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's 200 nearest neighbours by approximate audience cosine similarity."""
    return neighbors.estimated_audience_neighbors(Dataset(spark, data_dir).matrix)


def itemknn_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 50 unseen shows per user with item-based kNN."""
    return _generate_candidates(spark, data_dir, "itemknn", 50)


def itemknn_shrinkage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate item-based kNN on the validation weeks for four shrinkage values."""
    return studies.shrinkage_sweep(Dataset(spark, data_dir).staged_splits())


def als_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 50 unseen shows per user with ALS matrix factorisation weighted by watch time."""
    return _generate_candidates(spark, data_dir, "als_wmf", 50)


def bpr_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 50 unseen shows per user with Bayesian Personalised Ranking (BPR) matrix factorisation."""
    return _generate_candidates(spark, data_dir, "bpr", 50)


def lightgcn_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 50 unseen shows per user with LightGCN embeddings trained on the user-show graph."""
    return _generate_candidates(spark, data_dir, "lightgcn", 50)


def multvae_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 100 unseen shows per user, scored by Mult-VAE's reconstruction of the user's history."""
    return _generate_candidates(spark, data_dir, "multvae", 100)


def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each user's factors against the pretrained show embeddings."""
    data = Dataset(spark, data_dir)
    return als.fold_in_users(data.matrix, data.usable_embeddings("show_embeddings"))


def embedding_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 50 unseen shows, scored with the pretrained embeddings."""
    return retrieval.recommend(*_load_vectors_and_matrix(Dataset(spark, data_dir)), 50)


def embedding_top_k_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `embedding_top_k` at about 95% recall by probing only the most promising show clusters."""
    return retrieval.recommend(
        *_load_vectors_and_matrix(Dataset(spark, data_dir)),
        50,
        retrieval.SearchConfig(recall=0.95)
    )


def bpr_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained embeddings' BPR loss on watched shows versus unwatched feed candidates."""
    data = Dataset(spark, data_dir)
    return evaluation.pairwise_loss(*_load_vectors_and_matrix(data), data.feed)


def sample_user_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one training triple per user for each of ten epochs, in shuffled batches."""
    return sampling.user_triples(Dataset(spark, data_dir).matrix)


def sample_interaction_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five unwatched shows as negatives for each user-show interaction."""
    return sampling.interaction_negatives(Dataset(spark, data_dir).matrix)


def normalized_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the symmetric, degree-normalised adjacency matrix of the user-show graph."""
    return graph.normalized_adjacency(Dataset(spark, data_dir).matrix)


def propagate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the pretrained user and show embeddings over three hops of the user-show graph."""
    data = Dataset(spark, data_dir)
    users = graph.to_node_vectors(data.table("user_embeddings"), graph.USER_KIND, USER)
    shows = graph.to_node_vectors(data.table("show_embeddings"), graph.SHOW_KIND, SHOW)
    return graph.ShowGraph.of_viewing(data.matrix).propagate(
        users.union(shows), EMBEDDING_DIM, hops=3
    )


def deepwalk_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five weighted random walks of ten steps from each user and show node."""
    sampled_walks = walks.weighted_walks(
        walks.build_viewing_graph(Dataset(spark, data_dir).matrix)
    )
    return sampled_walks.select("start.*", "walk", "path.id").toDF(
        "start_kind", "start_id", "walk", "path"
    )


def walk_embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's 100 nearest neighbours by random-walk embeddings of the user-show graph."""
    vectors = skipgram.train_viewing_graph_vectors(Dataset(spark, data_dir).matrix)
    return retrieval.nearest_shows(vectors, 100, retrieval.UNROUNDED)


def _generate_candidates(
    spark: SparkSession, data_dir: str, source: str, top_k: int
) -> DataFrame:
    data = Dataset(spark, data_dir)
    return store_source(SourceInputs(data.staged(train=data.train)), source, top_k)


def _load_vectors_and_matrix(data: Dataset) -> list[DataFrame]:
    """Load the valid user embeddings, valid show embeddings and interaction matrix."""
    load_tasks = [
        partial(data.usable_embeddings, name)
        for name in ("user_embeddings", "show_embeddings")
    ]
    return run_concurrently(data.spark, *load_tasks, lambda: data.matrix)
