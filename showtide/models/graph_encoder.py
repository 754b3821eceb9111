"""A graph attention encoder over the knowledge graph (Veličković et al. 2018), trained to predict masked links.

The first hop is learned attention over a show's entities. Further hops are precomputed in Spark as each entity's
smoothed neighbourhood (Frasca et al. 2020), so training steps never need to traverse the graph.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import SHOW
from showtide.functions.draws import random_normal_vector
from showtide.models import training
from showtide.models.layers import (
    dense,
    pool,
    relu,
    residual,
    sampled_softmax,
    softmax,
    tanh,
)
from showtide.models.network import Backward, Network, Step
from showtide.models.training import Embedding
from showtide.operators import graph, knowledge
from showtide.operators.interactions import collect_member_lists
from showtide.sources.scratch import materialize, materialize_all


@dataclass(frozen=True)
class GraphAttention(Network):
    """An encoder with no per-show parameters: shows with the same entities get near-equal vectors, watched or not."""

    dim: int = 64
    hops: int = 2
    hidden_share: float = 0.3
    sampled_entities: int = 256
    learning_rate: float = 1e-2

    def embeddings(self) -> dict[str, Embedding]:
        return {"entity": Embedding(("entities",), self.dim, 0.1)}

    def features(self) -> dict[str, Embedding]:
        return {"neighborhood": Embedding(("entities",), self.dim)}

    def weights(self) -> dict[str, tuple[int, int]]:
        dense_shape = (self.dim + 1, self.dim)
        return {
            "message": dense_shape,
            "attention": (self.dim + 1, 1),
            "inner": dense_shape,
            "outer": dense_shape,
        }

    def encode(
        self, step: Step, visible: np.ndarray | bool = True
    ) -> tuple[np.ndarray, Backward]:
        """Encode each show by attention pooling over its `visible` entities."""
        entities, mask = step.column("entities")
        mask = mask & visible
        entity_vectors, entity_backward = step.embed("entity", entities, mask)
        neighborhoods, neighborhoods_backward = dense("message")(
            step, step.embed("neighborhood", entities, mask)[0]
        )
        messages, messages_backward = tanh(step, entity_vectors + neighborhoods)
        scores, scores_backward = dense("attention")(step, messages)
        attention_weights, softmax_backward = softmax(
            step, np.where(mask, scores[:, :, 0], -np.inf)
        )
        pooled, pool_backward = pool(messages, attention_weights)
        shows, output_backward = residual(dense("inner"), relu, dense("outer"))(
            step, pooled
        )

        def backward(gradient: np.ndarray) -> None:
            grad_pooled = output_backward(gradient)
            grad_scores = softmax_backward(
                np.einsum("sed,sd->se", messages, grad_pooled)
            )
            grad_inputs = messages_backward(
                pool_backward(grad_pooled) + scores_backward(grad_scores[:, :, None])
            )
            entity_backward(grad_inputs)
            neighborhoods_backward(grad_inputs)

        return shows, backward

    def loss(self, step: Step) -> float:
        entities, mask = step.column("entities")
        random_values = np.where(mask, step.rng.random(mask.shape), -1)
        held_out = mask & (
            random_values
            < np.minimum(random_values.max(axis=1, keepdims=True), self.hidden_share)
        )
        shows, shows_backward = self.encode(step, ~held_out)
        sampled_ids, sample_weight = step.sample("entity", self.sampled_entities)
        targets, targets_backward = step.embed("entity", entities, held_out)
        sampled, sampled_backward = step.embed("entity", sampled_ids)
        loss, grad_shows, grad_targets, grad_sampled = sampled_softmax(
            shows, targets, held_out, sampled, sample_weight
        )
        shows_backward(grad_shows)
        targets_backward(grad_targets)
        sampled_backward(grad_sampled)
        return loss


def show_vectors(
    edges: DataFrame, model: GraphAttention = GraphAttention()
) -> DataFrame:
    """Train the encoder and return an embedding for every show in the knowledge graph's `edges`."""
    adjacency = knowledge.build_adjacency(edges)
    entities = adjacency.nodes.filter(F.col("kind") == knowledge.ENTITY_KIND)
    features = entities.withColumn(
        "vec", random_normal_vector(model.dim, 0.3, model.seed, "id")
    )
    features, show_entities = materialize_all(
        features, collect_member_lists(edges, SHOW, "entity_idx", "entities")
    )
    neighborhoods = graph.select_node_kind(
        adjacency.smooth(features, model.dim, model.hops),
        knowledge.ENTITY_KIND,
        "entity",
    )
    trained = training.fit(
        model, show_entities, {"neighborhood": materialize(neighborhoods)}
    )
    encoded = trained.apply(show_entities, model.predictor(model.encode), [SHOW])
    return encoded.withColumn("vec", F.col("vec").cast("array<double>"))
