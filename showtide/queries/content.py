"""Content-based recommendation queries: term weights, text embeddings and the knowledge graph."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtide.concurrency import run_concurrently
from showtide.operators import embeddings, features, neighbors, retrieval, terms
from showtide.plans import content
from showtide.plans.candidates import SourceInputs, store_source
from showtide.queries.dataset import Dataset
from showtide.settings import TEXT_DIM
from showtide.sources.stages import Workspace


def show_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each show's description."""
    return terms.count_show_terms(Dataset(spark, data_dir).catalog)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each show's TF-IDF term weights and store them as L2-normalised sparse vectors."""
    data = Dataset(spark, data_dir)
    return content.store_tfidf(data.workspace, data.catalog)


def bm25_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each show's BM25 term weights and store them as sparse vectors."""
    data = Dataset(spark, data_dir)
    return content.store_bm25(data.workspace, data.catalog)


def tfidf_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 100 unseen shows per user by TF-IDF description similarity to watched shows."""
    return _recommend_by_terms(Dataset(spark, data_dir), content.store_tfidf)


def bm25_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 100 unseen shows per user by BM25 description similarity to watched shows, keeping rare terms."""
    return _recommend_by_terms(Dataset(spark, data_dir), content.store_bm25)


def multi_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each show's genres and category as indices in a multi-hot vector."""
    return features.encode_multi_hot(Dataset(spark, data_dir).catalog)


def reduce_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the text embeddings to 128 dimensions, L2-normalise them and store them as features."""
    data = Dataset(spark, data_dir)
    return content.store_reduced_text(data.workspace, _load_valid_text_vectors(data))


def text_vector_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's 100 nearest neighbours by text embedding similarity."""
    return retrieval.nearest_shows(
        _load_valid_text_vectors(Dataset(spark, data_dir)), 100
    )


def text_vector_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `text_vector_neighbors` at about 90% recall by probing only the nearest show clusters."""
    return retrieval.nearest_shows(
        _load_valid_text_vectors(Dataset(spark, data_dir)),
        100,
        retrieval.SearchConfig(recall=0.9),
    )


def profile_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 100 unseen shows closest to the mean text embedding of each user's history."""
    return _recommend_by_profile(Dataset(spark, data_dir), _load_valid_text_vectors)


def two_tower_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 100 unseen shows per user with a two-tower model trained on IDs, history and content."""
    data = Dataset(spark, data_dir)
    return store_source(
        SourceInputs(data.staged(train=data.train), data.content), "two_tower", 100
    )


def knowledge_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the knowledge graph linking shows to genres, actors, directors and channels."""
    data = Dataset(spark, data_dir)
    return content.store_knowledge_graph(data.workspace, data.catalog, data.airings)


def kg_show_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the pretrained show embeddings over the knowledge graph so cold-start shows also get one."""
    data = Dataset(spark, data_dir)
    return content.store_graph_vectors(
        data.workspace, data.catalog, data.airings, data.table("show_embeddings")
    )


def kg_learned_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an attention network on the knowledge graph and store its show embeddings as features."""
    return _train_graph_vectors(Dataset(spark, data_dir))


def kg_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 100 unseen shows closest to each user's history in the `kg_learned_encoder` embedding space.

    Scores are rounded to the six decimal places used for ranking, so they are non-increasing within each list.
    """
    return _recommend_by_profile(
        Dataset(spark, data_dir), _train_graph_vectors
    ).withColumn("score", F.round("score", 6))


def _recommend_by_terms(
    data: Dataset, store_weights: Callable[[Workspace, DataFrame], DataFrame]
) -> DataFrame:
    matrix, show_neighbors = run_concurrently(
        data.spark,
        lambda: data.matrix,
        lambda: neighbors.term_neighbors(store_weights(data.workspace, data.catalog)),
    )
    return neighbors.recommend(matrix, show_neighbors, 100)


def _recommend_by_profile(
    data: Dataset, get_vectors: Callable[[Dataset], DataFrame]
) -> DataFrame:
    return embeddings.recommend_by_profile(
        *run_concurrently(data.spark, lambda: data.matrix, lambda: get_vectors(data))
    )


def _load_valid_text_vectors(data: Dataset) -> DataFrame:
    return embeddings.filter_valid_vectors(data.table("show_text_vectors"), TEXT_DIM)


def _train_graph_vectors(data: Dataset) -> DataFrame:
    return content.store_learned_graph_vectors(
        data.workspace, data.catalog, data.airings
    )
