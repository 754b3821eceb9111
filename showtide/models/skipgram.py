"""Skip-gram embeddings (Mikolov et al. 2013), trained on sessions or random walks.

Sequences of shows use Spark ML's Word2Vec. It holds the entire vocabulary in one process, so walks over the viewing
graph, which have a token for every user, are trained with sharded embedding tables instead.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import SESSION, SHOW
from showtide.models import training
from showtide.models.layers import logistic_loss
from showtide.models.network import Network, Step
from showtide.models.training import Embedding
from showtide.operators import graph, walks
from showtide.operators.sequences import build_sequence_windows
from showtide.operators.tiles import num_blocks
from showtide.settings import SEED
from showtide.sources.scratch import materialize, release

SHOWS_PER_WINDOW = 500
SHOWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class Word2VecConfig:
    """Hyperparameters for Word2Vec on show sequences."""

    dim: int = 64
    window: int = 5
    learning_rate: float = 0.025
    epochs: int = 10
    seed: int = SEED


@dataclass(frozen=True)
class SkipGram(Network):
    """Skip-gram with `noise_tokens` negative samples shared per batch, weighted as `negatives` per positive pair."""

    dim: int = 64
    window: int = 5
    negatives: int = 5
    noise_tokens: int = 32
    learning_rate: float = 0.02
    batch_size: int = 64
    epochs: int = 10

    def embeddings(self) -> dict[str, Embedding]:
        return {
            "centre": Embedding(("tokens",), self.dim),
            "context": Embedding(("tokens",), self.dim),
        }

    def loss(self, step: Step) -> float:
        tokens, mask = step.column("tokens")
        centres, centres_backward = step.embed("centre", tokens, mask)
        contexts, contexts_backward = step.embed("context", tokens, mask)
        negatives, negatives_backward = step.embed(
            "context",
            step.rng.choice(step.examples.values["tokens"], self.noise_tokens),
        )

        positions = np.arange(tokens.shape[1])
        distances = np.abs(positions[:, None] - positions)
        in_window = (
            (distances > 0)
            & (distances <= self.window)
            & mask[:, :, None]
            & mask[:, None, :]
        )
        positive_weight = in_window / np.float32(max(in_window.sum(), 1))
        positive_loss, grad_positive_logits = logistic_loss(
            centres @ contexts.swapaxes(1, 2), 1, positive_weight
        )
        flat_centres = centres.reshape(-1, self.dim)
        negative_weight = positive_weight.sum(axis=2).reshape(-1, 1) * (
            self.negatives / self.noise_tokens
        )
        negative_loss, grad_negative_logits = logistic_loss(
            flat_centres @ negatives.T, 0, negative_weight
        )

        centres_backward(
            grad_positive_logits @ contexts
            + (grad_negative_logits @ negatives).reshape(centres.shape)
        )
        contexts_backward(grad_positive_logits.swapaxes(1, 2) @ centres)
        negatives_backward(grad_negative_logits.T @ flat_centres)
        return positive_loss + negative_loss


def train_session_vectors(
    views: DataFrame, model: Word2VecConfig = Word2VecConfig()
) -> DataFrame:
    """Train embeddings for shows in sessions with at least two views (item2vec, Barkan and Koenigstein 2016)."""
    windows = build_sequence_windows(
        views, SESSION, SHOWS_PER_WINDOW, overlap=model.window
    ).filter(F.size("shows") > 1)
    return _train_show_vectors(windows.select(SESSION, "age", "shows"), model)


def train_transition_vectors(
    views: DataFrame, model: Word2VecConfig = Word2VecConfig()
) -> DataFrame:
    """Train an embedding for every show in the transition graph, using outward-biased second-order random walks."""
    random_walks = walks.second_order_walks(
        walks.build_transition_graph(views), seed=model.seed
    )
    return _train_show_vectors(
        random_walks.select("start", "walk", F.col("path").alias("shows")), model
    )


def train_viewing_graph_vectors(
    matrix: DataFrame, model: SkipGram = SkipGram()
) -> DataFrame:
    """Train an embedding for every watched show, using random walks over the bipartite user-show graph."""
    random_walks = walks.weighted_walks(
        walks.build_viewing_graph(matrix), seed=model.seed
    )
    sentences = materialize(
        random_walks.select("start", "walk", F.col("codes").alias("tokens"))
    )
    nodes = sentences.filter(F.col("walk") == 1).select(
        "start.*", F.col("tokens")[0].alias("token")
    )
    vectors = nodes.join(
        _train_token_vectors(sentences.drop("start"), model), "token"
    ).drop("token")
    return materialize(graph.select_node_kind(vectors, graph.SHOW_KIND, SHOW))


def _train_show_vectors(sequences: DataFrame, model: Word2VecConfig) -> DataFrame:
    """Train Word2Vec embeddings on `shows` with no frequency cutoff. The other columns identify each sequence."""
    shuffle_key = F.xxhash64(F.lit(model.seed), *sequences.columns).alias("order")
    sentences = materialize(
        sequences.select(shuffle_key, F.col("shows").cast("array<string>"))
    )
    num_tokens = sentences.agg(F.sum(F.size("shows"))).first()[0]
    if not num_tokens:
        return sentences.sparkSession.createDataFrame(
            [], f"{SHOW} long, vec array<double>"
        )
    num_partitions = num_blocks(num_tokens, SHOWS_PER_PARTITION)
    fitted = Word2Vec(
        inputCol="shows",
        vectorSize=model.dim,
        windowSize=model.window,
        stepSize=model.learning_rate,
        maxIter=model.epochs,
        minCount=1,
        numPartitions=num_partitions,
        seed=model.seed,
    ).fit(sentences.repartition(num_partitions, "order").sortWithinPartitions("order"))
    release(sentences)
    vectors = fitted.getVectors().select(
        F.col("word").cast("long"), vector_to_array("vector")
    )
    return materialize(vectors.toDF(SHOW, "vec"))


def _train_token_vectors(sentences: DataFrame, model: SkipGram) -> DataFrame:
    """Train and sum each token's centre and context embeddings to capture both co-occurrence and shared contexts."""
    trained = training.fit(model, sentences)
    contexts = trained.vectors("context", "token").withColumnRenamed("vec", "context")
    joined = trained.vectors("centre", "token").join(contexts, "token")
    return joined.select(
        "token", F.zip_with("vec", "context", lambda a, b: a + b).alias("vec")
    )
