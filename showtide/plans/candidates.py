"""Candidate generation. Each source reads the train stage and writes its candidates, which are merged into a pool."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import CHANNEL, USER, VIEW_CHANNEL
from showtide.concurrency import run_concurrently
from showtide.models import (
    als,
    autoencoder,
    bpr,
    contrastive,
    lightgcn,
    next_show,
    skipgram,
    two_tower,
)
from showtide.models.graph_encoder import GraphAttention
from showtide.operators import (
    embeddings,
    evaluation,
    markov,
    neighbors,
    pooling,
    popularity,
    retrieval,
)
from showtide.operators.interactions import build_interaction_matrix
from showtide.plans.content import (
    Content,
    store_bm25,
    store_learned_graph_vectors,
    store_reduced_text,
    store_tfidf,
)
from showtide.plans.prepare import PreparationConfig, prepare_data
from showtide.settings import POOL_RECALL_TARGET
from showtide.sources.raw_csv import RawFiles
from showtide.sources.scratch import materialize
from showtide.sources.stages import Workspace

log = logging.getLogger(__name__)

POPULARITY = "toppop"
COLLABORATIVE_SOURCES = ("itemknn", "als_wmf", "bpr", "lightgcn")

# Cumulative presets: sources that need no training, plus the collaborative models, plus the main neural models.
POOL_SOURCES = (POPULARITY, "itemknn", "markov", "tfidf", "profile")
FINAL_SOURCES = (*POOL_SOURCES, "als", "bpr", "lightgcn")
ALL_SOURCES = tuple(
    "toppop itemknn als bpr lightgcn markov sasrec tfidf profile two_tower multvae".split()
)

# Keyword argument overrides by source name. All sources accept `keep_seen`.
Options = Mapping[str, Mapping[str, object]]

ALL_SOURCE_OPTIONS: Options = {"bpr": {"negatives": 5}}
ALL_SOURCE_POOL_SIZE = 500

# A fitted source: takes `n` and `keep_seen`, and returns the top `n` candidates for every user.
Recommender = Callable[[int, bool], DataFrame]


@dataclass
class SourceInputs:
    """Inputs shared by all candidate sources in a run."""

    workspace: Workspace
    content: Content | None = None
    _writing_matrix: Lock = field(default_factory=Lock, init=False, repr=False)
    _fitted: dict[tuple[str, str], Recommender] = field(
        default_factory=dict, init=False, repr=False
    )

    @cached_property
    def train(self) -> DataFrame:
        return self.workspace.train.read()

    @cached_property
    def matrix(self) -> DataFrame:
        """The interaction matrix. The first source to request it writes it while the others wait on the lock."""
        with self._writing_matrix:
            version = self.workspace.train.version
            return self.workspace.interactions.ensure(
                version, lambda: build_interaction_matrix(self.train)
            )

    def lists(self, name: str, n: int, keep_seen: bool = False, **options) -> DataFrame:
        """Return a source's top `n` candidates per user. Fitted models are cached by source name and `options`."""
        cache_key = name, repr(sorted(options.items()))
        if cache_key not in self._fitted:
            self._fitted[cache_key] = SOURCES[name].fit(self, **options)
        return self._fitted[cache_key](n, keep_seen or SOURCES[name].keeps_seen)


@dataclass(frozen=True)
class Source:
    """A candidate source. `fit` takes the shared inputs and its options. `keeps_seen` always includes seen shows."""

    fit: Callable[..., Recommender]
    needs_content: bool = False
    keeps_seen: bool = False


def store_popularity(
    workspace: Workspace, decay_days: float = popularity.DECAY_DAYS
) -> DataFrame:
    """Rank all shows in the train stage by popularity, store the ranking and log the top five."""
    cache_key = [workspace.train.version, decay_days]
    train = workspace.train.read()
    ranking = workspace.popularity.ensure(
        cache_key, lambda: popularity.popularity_ranking(train, decay_days)
    )
    for row in sorted(
        ranking.filter(F.col("rank") <= 5).collect(), key=lambda row: row.rank
    ):
        log.info(
            "Popularity %d: show %d with %.3f",
            row.rank,
            row.tv_show_id,
            row.popularity_score,
        )
    return ranking


def _fit_popularity(inputs: SourceInputs, **options) -> Recommender:
    ranking = store_popularity(inputs.workspace, **options)
    return lambda n, keep_seen: popularity.recommend(inputs.matrix, ranking, n)


def _fit_markov(inputs: SourceInputs, **options) -> Recommender:
    transitions = markov.estimate_transitions(inputs.train, **options)
    return lambda n, keep_seen: markov.recommend(inputs.train, transitions, n)


def _neighbor_recommender(inputs: SourceInputs, neighbors_df: DataFrame) -> Recommender:
    return partial(neighbors.recommend, inputs.matrix, materialize(neighbors_df))


def _scorer_recommender(
    inputs: SourceInputs, scorer: retrieval.Scorer | lightgcn.Fitted
) -> Recommender:
    return partial(scorer.lists, inputs.matrix)


def _skipgram_recommender(inputs: SourceInputs, vectors: DataFrame) -> Recommender:
    neighbors_df = retrieval.nearest_shows(vectors, pooling.CANDIDATES_PER_SOURCE)
    return _neighbor_recommender(inputs, neighbors_df.filter(F.col("similarity") > 0))


def _fit_item_knn(inputs: SourceInputs, **options) -> Recommender:
    return _neighbor_recommender(
        inputs, neighbors.audience_neighbors(inputs.matrix, **options)
    )


def _fit_als(inputs: SourceInputs, **options) -> Recommender:
    return _scorer_recommender(inputs, als.fit(inputs.matrix, als.AlsConfig(**options)))


def _fit_bpr(inputs: SourceInputs, **options) -> Recommender:
    return _scorer_recommender(inputs, bpr.fit(inputs.matrix, bpr.Bpr(**options)))


def _fit_lightgcn(inputs: SourceInputs, **options) -> Recommender:
    return _scorer_recommender(
        inputs, lightgcn.fit(inputs.matrix, lightgcn.LightGcn(**options))
    )


def _fit_self_attentive(inputs: SourceInputs, **options) -> Recommender:
    return _scorer_recommender(
        inputs, next_show.fit(inputs.train, next_show.SelfAttentive(**options))
    )


def _fit_convolutional(inputs: SourceInputs, **options) -> Recommender:
    return _scorer_recommender(
        inputs, next_show.fit(inputs.train, next_show.Convolutional(**options))
    )


def _fit_contrastive(inputs: SourceInputs, **options) -> Recommender:
    return _scorer_recommender(
        inputs, contrastive.fit(inputs.train, contrastive.Contrastive(**options))
    )


def _fit_autoencoder(inputs: SourceInputs, **options) -> Recommender:
    return _scorer_recommender(
        inputs, autoencoder.fit(inputs.matrix, autoencoder.MultVae(**options))
    )


def _fit_item2vec(inputs: SourceInputs, **options) -> Recommender:
    return _skipgram_recommender(
        inputs,
        skipgram.train_session_vectors(
            inputs.train, skipgram.Word2VecConfig(**options)
        ),
    )


def _fit_deepwalk(inputs: SourceInputs, **options) -> Recommender:
    return _skipgram_recommender(
        inputs,
        skipgram.train_viewing_graph_vectors(
            inputs.matrix, skipgram.SkipGram(**options)
        ),
    )


def _fit_node2vec(inputs: SourceInputs, **options) -> Recommender:
    return _skipgram_recommender(
        inputs,
        skipgram.train_transition_vectors(
            inputs.train, skipgram.Word2VecConfig(**options)
        ),
    )


def _fit_knowledge_graph(inputs: SourceInputs, **options) -> Recommender:
    """Fit the knowledge graph source. Channels come from the training views, so no schedule is required."""
    airings = inputs.train.withColumnRenamed(VIEW_CHANNEL, CHANNEL)
    vectors = store_learned_graph_vectors(
        inputs.workspace, inputs.content.catalog, airings, GraphAttention(**options)
    )
    return _scorer_recommender(
        inputs, embeddings.build_profile_scorer(inputs.matrix, vectors)
    )


def _fit_tfidf(inputs: SourceInputs, **options) -> Recommender:
    weights = store_tfidf(inputs.workspace, inputs.content.catalog, **options)
    return _neighbor_recommender(inputs, neighbors.term_neighbors(weights))


def _fit_bm25(inputs: SourceInputs, **options) -> Recommender:
    weights = store_bm25(inputs.workspace, inputs.content.catalog, **options)
    return _neighbor_recommender(inputs, neighbors.term_neighbors(weights))


def _fit_profile(inputs: SourceInputs) -> Recommender:
    return _scorer_recommender(
        inputs,
        embeddings.build_profile_scorer(inputs.matrix, inputs.content.usable_text),
    )


def _fit_two_tower(inputs: SourceInputs, **options) -> Recommender:
    vectors = store_reduced_text(inputs.workspace, inputs.content.usable_text)
    model = two_tower.TwoTower(**options)
    return _scorer_recommender(
        inputs,
        two_tower.fit(
            inputs.train, inputs.matrix, inputs.content.catalog, vectors, model
        ),
    )


SOURCES = {
    POPULARITY: Source(_fit_popularity, keeps_seen=True),
    "itemknn": Source(_fit_item_knn),
    "als": Source(_fit_als),
    "als_wmf": Source(_fit_als),
    "bpr": Source(_fit_bpr),
    "lightgcn": Source(_fit_lightgcn),
    "markov": Source(_fit_markov, keeps_seen=True),
    "sasrec": Source(_fit_self_attentive, keeps_seen=True),
    "convolutional": Source(_fit_convolutional, keeps_seen=True),
    "contrastive": Source(_fit_contrastive),
    "multvae": Source(_fit_autoencoder),
    "item2vec": Source(_fit_item2vec),
    "deepwalk": Source(_fit_deepwalk),
    "node2vec": Source(_fit_node2vec),
    "knowledge": Source(_fit_knowledge_graph, needs_content=True),
    "tfidf": Source(_fit_tfidf, needs_content=True),
    "bm25": Source(_fit_bm25, needs_content=True),
    "profile": Source(_fit_profile, needs_content=True),
    "two_tower": Source(_fit_two_tower, needs_content=True),
}


def store_source(
    inputs: SourceInputs,
    name: str,
    n: int,
    options: Options | None = None,
    into: Workspace | None = None,
) -> DataFrame:
    """Write a source's top `n` candidates per user, reusing completed output from the same inputs and options.

    `into` overrides the destination workspace.
    """
    _validate_sources([name], inputs.content)
    overrides = (options or {}).get(name, {})
    cache_key = [
        inputs.workspace.train.version,
        n,
        overrides,
        SOURCES[name].needs_content and inputs.content.version,
    ]
    return (
        (into or inputs.workspace)
        .candidates(name)
        .ensure(cache_key, lambda: inputs.lists(name, n, **overrides))
    )


def store_sources(
    inputs: SourceInputs,
    names: Sequence[str],
    n: int,
    options: Options | None = None,
    into: Workspace | None = None,
) -> dict[str, DataFrame]:
    """Run `store_source` for several sources concurrently."""
    _validate_sources(names, inputs.content)
    names = list(dict.fromkeys(names))
    jobs = [partial(store_source, inputs, name, n, options, into) for name in names]
    return dict(zip(names, run_concurrently(inputs.workspace.spark, *jobs)))


def store_sources_with_and_without_seen(
    inputs: SourceInputs, names: Sequence[str], n: int, options: Options | None = None
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Write and return the same candidates as `store_sources`, plus a variant that includes seen shows.

    Each source writes its second variant without waiting for the others, or skips it if it always keeps seen shows.
    """
    _validate_sources(names, inputs.content)
    names = list(dict.fromkeys(names))

    def store_variants(name: str) -> tuple[DataFrame, DataFrame]:
        base = store_source(inputs, name, n, options)
        if SOURCES[name].keeps_seen:
            return base, base
        return base, store_source(
            inputs,
            name,
            n,
            with_keep_seen([name], options),
            inputs.workspace.phase("with_seen"),
        )

    base, with_seen = zip(
        *run_concurrently(
            inputs.workspace.spark, *(partial(store_variants, name) for name in names)
        )
    )
    return dict(zip(names, base)), dict(zip(names, with_seen))


def with_keep_seen(sources: Sequence[str], options: Options | None = None) -> Options:
    """Return the `options` for `sources` with `keep_seen` enabled."""
    return {
        name: {**(options or {}).get(name, {}), "keep_seen": True} for name in sources
    }


def read_feed(workspace: Workspace, sources: Sequence[str]) -> DataFrame:
    """Read the stored candidates of `sources` and union them into one feed."""
    return pooling.union_as_feed(
        {name: workspace.candidates(name).read() for name in sources}
    )


def make_candidates(
    workspace: Workspace,
    sources: Sequence[str] = POOL_SOURCES,
    content: Content | None = None,
    options: Options | None = None,
    pool_size: int = pooling.POOL_SIZE,
    with_places: bool = False,
) -> DataFrame:
    """Run any missing or stale `sources`, overwrite the pool with the fused rankings and log its validation recall.

    `with_places` adds a `rank_<source>` column per source with the candidate's rank in that source.
    """
    rankings = store_sources(
        SourceInputs(workspace, content),
        sources,
        pooling.CANDIDATES_PER_SOURCE,
        options,
    )
    rank_sources = list(rankings) if with_places else []
    pool = workspace.pool.write(
        pooling.fuse_rankings(
            pooling.union_as_feed(rankings), pool_size, placed=rank_sources
        )
    )
    if workspace.validation.is_finished:
        row = evaluation.pool_recall(
            pool, evaluation.build_ground_truth(workspace.validation.read()), [100]
        ).first()
        report_pool_recall("Pool", row.recall)
    return pool


def report_pool_recall(pool_name: str, recall: float | None) -> None:
    """Log the pool's recall@100. A recall below the target is a warning, not an error."""
    level = logging.INFO if (recall or 0) >= POOL_RECALL_TARGET else logging.WARNING
    log.log(
        level,
        "%s recall at 100: %.3f, target %.2f",
        pool_name,
        recall or 0,
        POOL_RECALL_TARGET,
    )


def run_candidate_pipeline(
    raw_files: RawFiles,
    workspace: Workspace,
    config: PreparationConfig = PreparationConfig(),
    n: int = 50,
    options: Options | None = None,
) -> DataFrame:
    """Build the popularity ranking and the four collaborative models' candidates from raw files, tagged by source.

    Popularity rows are global and have a null user. An interrupted run resumes from the last completed stage.
    """
    prepare_data(raw_files, workspace, config)
    ranking = store_popularity(workspace, **(options or {}).get(POPULARITY, {}))
    global_ranking = ranking.withColumnRenamed(popularity.SCORE, "score").withColumn(
        USER, F.lit(None).cast("long")
    )
    user_rankings = store_sources(
        SourceInputs(workspace), COLLABORATIVE_SOURCES, n, options
    )
    return pooling.union_as_feed({POPULARITY: global_ranking, **user_rankings})


def _validate_sources(names: Sequence[str], content: Content | None) -> None:
    for name in names:
        if name not in SOURCES:
            raise ValueError(
                f"Unknown source {name!r}; choose from {', '.join(SOURCES)}"
            )
        if SOURCES[name].needs_content and content is None:
            raise ValueError(
                f"The source {name!r} needs the catalogue and the text vectors"
            )
