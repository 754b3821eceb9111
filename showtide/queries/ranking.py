"""Ranking queries: candidate pooling, feature engineering, ranking, reranking and submission export."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from showtide.columns import SHOW, USER
from showtide.concurrency import run_concurrently
from showtide.models import field_rankers
from showtide.operators import features, pooling, reranking, variety
from showtide.operators.sessions import in_weeks
from showtide.plans import candidates, ranking, submission
from showtide.plans.content import store_show_vectors
from showtide.queries.dataset import Dataset
from showtide.settings import RerankingConfig
from showtide.sources.scratch import materialize
from showtide.sources.stages import Workspace
from showtide.sources.tables import PAST_SCHEDULES, UPCOMING_SCHEDULE


def make_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a pool of popularity, collaborative, session and content candidates from the training weeks."""
    data = Dataset(spark, data_dir)
    return candidates.make_candidates(data.staged_sessions(), content=data.content)


def all_source_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a candidate pool with per-source ranks from all eleven sources, including trained models."""
    data = Dataset(spark, data_dir)
    settings = candidates.ALL_SOURCE_OPTIONS, candidates.ALL_SOURCE_POOL_SIZE
    workspace = data.staged(train=data.train_sessions)
    return candidates.make_candidates(
        workspace, candidates.ALL_SOURCES, data.content, *settings, with_places=True
    )


def pool_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge candidates from all sources into a stored pool of at most 300 shows per user."""
    data = Dataset(spark, data_dir)
    return ranking.store_pool(data.workspace, data.feed)


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise scores to [0, 1] per user and source."""
    return pooling.normalize_scores(Dataset(spark, data_dir).feed)


def unseen_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 unseen shows per user and source."""
    data = Dataset(spark, data_dir)
    return pooling.unseen_top_k(data.feed, data.matrix)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pooled candidate's next airing and time since the user last watched it, as of validation start."""
    data = Dataset(spark, data_dir)
    as_of = data.calendar.validation_start
    return features.with_time_features(
        data.pool.select(USER, SHOW), data.train, data.airings, as_of
    )


def ranker_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranker's feature table and store it along with each show's text and graph embeddings."""
    data = Dataset(spark, data_dir)
    return _stage_features_and_vectors(
        data, lambda: data.staged(train=data.train)
    ).ranker_features.read()


def ranker_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label pooled candidates watched in the early validation weeks as positives, with five negatives for each."""
    data = Dataset(spark, data_dir)
    return features.build_ranker_labels(
        data.pool, data.matched.filter(in_weeks(data.calendar.labels))
    )


def train_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted tree ranker, and compare it with the best single source."""
    data = Dataset(spark, data_dir)
    return ranking.train_ranker(
        _stage_features_and_vectors(data, data.staged_splits), data.feed
    )


def predict_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted tree ranker, then load the saved model and rank each user's candidates."""
    data = Dataset(spark, data_dir)
    workspace = _stage_features_and_vectors(data, data.staged_splits)
    ranking.fit_ranker(workspace, ranking.pool_labels(workspace))
    return ranking.predict_rank(workspace)


def fm_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's candidates with a factorisation machine."""
    data = Dataset(spark, data_dir)
    workspace = _stage_features(data, data.staged_splits)
    return field_rankers.rank_with_fields(
        workspace.ranker_features.read(), ranking.pool_labels(workspace)
    )


def neural_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's candidates with DeepFM, using the cast and the show embeddings as additional features."""
    data = Dataset(spark, data_dir)
    workspace = _stage_features_and_vectors(data, data.staged_splits)
    features_df = features.with_people(workspace.ranker_features.read(), data.catalog)
    labels = ranking.pool_labels(workspace)
    return field_rankers.rank_with_fields(
        features_df, labels, field_rankers.DeepFm(), workspace.show_vectors.read()
    )


def neumf_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's candidates with NeuMF, which needs only the user and show IDs from the training weeks."""
    data = Dataset(spark, data_dir)
    return field_rankers.rank_with_ids(materialize(data.pool), data.matrix)


def freshness_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boost the scores of pooled candidates that air soon after the test period starts."""
    data = Dataset(spark, data_dir)
    upcoming = data.airings_of(UPCOMING_SCHEDULE)
    return reranking.freshness_boost(
        pooling.with_relevance(data.pool), upcoming, data.calendar.test_start
    )


def mmr_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five relevant, diverse shows from each user's pool using maximal marginal relevance (MMR)."""
    data = Dataset(spark, data_dir)
    pool = materialize(pooling.with_relevance(data.pool))
    return variety.diversify(
        pool, data.content.profiles, RerankingConfig(max_per_genre=None)
    )


def genre_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five shows from each user's pool, with at most three per genre unless no other candidates remain."""
    data = Dataset(spark, data_dir)
    return reranking.genre_quota(data.pool, data.catalog)


def export_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each target user's top candidates to CSV, padding short lists with popular shows."""
    data = Dataset(spark, data_dir)
    return submission.export_submission(
        data.staged(train=data.train), data.pool, data.table("target_users")
    )


def rerank_and_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five shows per target user to CSV after freshness boost, MMR, genre quota and popularity fallback."""
    data = Dataset(spark, data_dir)
    upcoming = data.airings_of(UPCOMING_SCHEDULE)
    users = data.table("target_users")
    return submission.submit_feed(
        data.staged(train=data.train), data.feed, data.content, upcoming, users
    )


def final_train_and_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the candidate sources and the ranker on all logged weeks, and write five shows per target user."""
    data = Dataset(spark, data_dir)
    airings = data.airings_of(*PAST_SCHEDULES, UPCOMING_SCHEDULE)
    return submission.final_train_and_submit(
        data.staged_sessions(), data.content, airings, data.table("target_users")
    )


def _stage_features(data: Dataset, stage_views: Callable[[], Workspace]) -> Workspace:
    """Run `stage_views`, store the candidate pool and its features, and return the workspace."""
    workspace, _ = run_concurrently(
        data.spark, stage_views, lambda: ranking.store_pool(data.workspace, data.feed)
    )
    as_of = data.calendar.validation_start
    ranking.store_features(
        workspace,
        data.feed,
        ranking.DELIVERED_SOURCES,
        data.airings,
        data.catalog,
        as_of,
    )
    return workspace


def _stage_features_and_vectors(
    data: Dataset, stage_views: Callable[[], Workspace]
) -> Workspace:
    workspace, _ = run_concurrently(
        data.spark,
        lambda: _stage_features(data, stage_views),
        lambda: store_show_vectors(
            data.workspace, data.content_with_embeddings, data.airings
        ),
    )
    return workspace
