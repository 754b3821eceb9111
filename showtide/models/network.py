"""Mini-batch Adam training on a single shard, for models defined by a loss function."""

import math
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from showtide.functions.arrays import find_positions, sum_by_key
from showtide.models.shards import Examples, OptimizerState, Parameters, Rows
from showtide.models.training import ShardedModel, ShardRound

# Default Adam hyperparameters (Kingma and Ba 2015).
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-8

# Small shards reduce their batch size to target this many batches, since a merge only propagates their local steps.
MIN_BATCHES = 12

# Takes a layer's output gradient, accumulates its parameter gradients and returns its input gradient.
Backward = Callable[[np.ndarray], np.ndarray | None]


def adam(
    gradient: np.ndarray,
    mean: np.ndarray,
    mean_square: np.ndarray,
    steps: np.ndarray | int,
    prior_steps: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Adam update direction (to be subtracted) and the new first and second moment estimates.

    Bias correction uses `steps`, which includes this step, for `mean` and `steps + prior_steps` for `mean_square`.
    """
    mean = ADAM_BETA1 * mean + (1 - ADAM_BETA1) * gradient
    mean_square = ADAM_BETA2 * mean_square + (1 - ADAM_BETA2) * gradient * gradient
    denominator = mean_square / (1 - ADAM_BETA2 ** (steps + prior_steps))
    np.sqrt(denominator, out=denominator)
    denominator += ADAM_EPSILON
    direction = mean / (1 - ADAM_BETA1**steps)
    direction /= denominator
    return direction, mean, mean_square


class _TableOptimizer:
    """Adam for one table during one round. Copies its state and embeddings to contiguous arrays for fast row access."""

    def __init__(self, rows: Rows, state: np.ndarray, is_embedding: bool) -> None:
        self.rows = Rows(rows.ids, rows.values.copy()) if is_embedding else rows
        self.square = state[:, :-1].copy()
        self.earlier = state[:, -1].copy()
        self.mean, self.steps = np.zeros_like(self.rows.values), np.zeros_like(
            self.earlier
        )

    def move(
        self, indices: np.ndarray | slice, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one Adam update to the rows at `indices`; a slice means all rows."""
        self.steps[indices] += 1
        step_counts = self.steps[indices][:, None], self.earlier[indices][:, None]
        if isinstance(indices, slice):
            direction, self.mean[:], self.square[:] = adam(
                gradient, self.mean, self.square, *step_counts
            )
            self.rows.values -= learning_rate * direction
        else:
            values, mean, mean_square = (
                table.take(indices, axis=0)
                for table in (self.rows.values, self.mean, self.square)
            )
            direction, self.mean[indices], self.square[indices] = adam(
                gradient, mean, mean_square, *step_counts
            )
            direction *= learning_rate
            values -= direction
            self.rows.values[indices] = values

    def store(self, rows: Rows, state: np.ndarray) -> None:
        rows.values[:], state[:, :-1], state[:, -1] = (
            self.rows.values,
            self.square,
            self.earlier + self.steps,
        )


class Step:
    """The inputs, parameters and accumulated gradients of one mini-batch. `rng` is None during inference."""

    def __init__(
        self,
        model: ShardedModel,
        examples: Examples,
        rows: np.ndarray,
        parameters: Parameters,
        rng: np.random.Generator | None,
    ) -> None:
        self.model = model
        self.examples = examples
        self.rows = rows
        self.parameters = parameters
        self.rng = rng
        self._row_gradients: dict[str, list] = defaultdict(list)
        self._weight_gradients: dict[str, np.ndarray] = {}

    def column(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's padded values for a column, and their mask."""
        return self.examples.padded(name, self.rows)

    def embed(
        self, table: str, ids: np.ndarray, mask: np.ndarray | bool = True
    ) -> tuple[np.ndarray, Backward]:
        """Look up embeddings for `ids` in `table`. Masked and unknown ids map to zero vectors."""
        rows = self.parameters.get(table)
        if rows is None:
            dim = {**self.model.embeddings(), **self.model.features()}[table].dim
            return np.zeros((*ids.shape, dim), np.float32), lambda gradient: None
        positions = find_positions(rows.ids, ids)
        is_valid = (positions >= 0) & mask
        vectors, valid_indices = rows.values.take(positions, axis=0), slice(None)
        if not is_valid.all():
            vectors[~is_valid], valid_indices = 0, np.flatnonzero(is_valid)

        def backward(gradient: np.ndarray) -> None:
            self._row_gradients[table].append(
                (
                    positions.ravel()[valid_indices],
                    gradient.reshape(-1, vectors.shape[-1])[valid_indices],
                )
            )

        return vectors, backward

    def weight(self, name: str) -> tuple[np.ndarray, Backward]:
        """Return a full weight matrix and a backward function that accumulates its gradient."""

        def backward(gradient: np.ndarray) -> None:
            accumulated = self._weight_gradients.get(name)
            self._weight_gradients[name] = (
                gradient if accumulated is None else accumulated + gradient
            )

        return self.parameters[name].values, backward

    def sample(self, table: str, count: int) -> tuple[np.ndarray, float]:
        """Return up to `count` distinct ids sampled from the shard's `table`, and the inverse sampling probability."""
        ids = self.parameters[table].ids
        count = min(count, len(ids))
        return self.rng.choice(ids, count, replace=False), len(ids) / count

    def gradients(self) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return the row indices used by this batch and their gradients, keyed by parameter table."""
        gradients = {
            name: (slice(None), gradient)
            for name, gradient in self._weight_gradients.items()
        }
        for name, parts in self._row_gradients.items():
            gradients[name] = sum_by_key(
                *(map(np.concatenate, zip(*parts)) if len(parts) > 1 else parts[0])
            )
        return gradients


@dataclass(frozen=True)
class Network(ShardedModel):
    """A model trained with mini-batch Adam for `epochs` passes over the data. Shards are merged after each epoch."""

    learning_rate: float = 5e-3
    batch_size: int = 32
    epochs: int = 20

    @abstractmethod
    def loss(self, step: Step) -> float:
        """Compute the batch loss and accumulate its gradients in `step`."""

    @property
    def syncs(self) -> int:
        return self.epochs

    def memory_size(self, dim: int) -> int:
        """Return the state size per row: second moments plus a step count. Merge momentum replaces first moments."""
        return dim + 1

    def train(
        self,
        examples: Examples,
        parameters: Parameters,
        state: OptimizerState,
        shard_round: ShardRound,
    ) -> list[float]:
        optimizers = {
            name: _TableOptimizer(
                parameters[name], state[name], name in self.embeddings()
            )
            for name in state
        }
        local_parameters = parameters | {
            name: optimizer.rows for name, optimizer in optimizers.items()
        }
        rng = np.random.default_rng([self.seed, shard_round.shard, shard_round.sync])
        losses = []
        for rows in examples.batches(
            min(self.batch_size, math.ceil(examples.count / MIN_BATCHES)), rng
        ):
            step = Step(self, examples, rows, local_parameters, rng)
            losses.append(self.loss(step))
            for name, (indices, gradient) in step.gradients().items():
                optimizers[name].move(indices, gradient, self.learning_rate)
        for name, optimizer in optimizers.items():
            optimizer.store(parameters[name], state[name])
        return losses

    def predictor(
        self, forward: Callable[[Step], tuple]
    ) -> Callable[[Examples, Parameters], np.ndarray]:
        """Wrap a per-batch forward pass, whose first result is a matrix, as a predict function for `Trained.apply`."""

        def predict(examples: Examples, parameters: Parameters) -> np.ndarray:
            batches = examples.batches(2 * self.batch_size)
            outputs = [
                forward(Step(self, examples, rows, parameters, rng=None))[0]
                for rows in batches
            ]
            return np.concatenate(outputs)[np.argsort(np.concatenate(batches))]

        return predict
