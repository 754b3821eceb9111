"""Test that a training step accumulates and applies sparse row gradients with few copies."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest

from showtide.functions.arrays import sum_by_key
from showtide.models.network import Network, adam
from showtide.models.shards import Examples, Rows
from showtide.models.training import Embedding, ShardRound
from tests.support.memory import measure_peak_bytes


@pytest.mark.parametrize("count", [0, 1, 300])
@pytest.mark.parametrize("stride", [1, -1, 2**16, 2**40])
def test_sum_by_key_matches_double_precision_sums(count, stride):
    rng = np.random.default_rng(0)
    keys = rng.integers(120, size=count) * stride
    rows = rng.normal(size=(count, 5)).astype(np.float32)
    unique_keys, sums = sum_by_key(keys, rows)
    expected = [
        rows[keys == key].sum(axis=0, dtype=np.float64) for key in np.unique(keys)
    ]
    np.testing.assert_array_equal(unique_keys, np.unique(keys), strict=True)
    np.testing.assert_array_equal(
        sums, np.array(expected, np.float32).reshape(-1, 5), strict=True
    )


def test_sum_by_key_avoids_upcasting_when_keys_are_mostly_unique():
    rng = np.random.default_rng(0)
    keys = rng.integers(20_000, size=1024)
    rows = rng.normal(size=(1024, 64)).astype(np.float32)
    assert measure_peak_bytes(lambda: sum_by_key(keys, rows)) < 2 * rows.nbytes


@dataclass(frozen=True)
class L2LossModel(Network):
    """Test model whose loss is half the sum of squares of an example's embedding and of one weight matrix."""

    def embeddings(self) -> dict[str, Embedding]:
        return {"row": Embedding(("id",), 3)}

    def loss(self, step) -> float:
        for values, backward in (
            step.embed("row", step.column("id")[0]),
            step.weight("matrix"),
        ):
            backward(values.copy())
        return 0.0


def test_parameters_and_optimizer_state_match_reference_adam_after_one_round():
    model = L2LossModel(batch_size=1)
    ids = [0, 0, 0, 2]
    initial_table = np.random.default_rng(1).uniform(1, 2, (3, 7))
    tables = {"row": initial_table.copy(), "matrix": initial_table.copy()}
    parameters = {
        name: Rows(np.arange(3), table[:, :3]) for name, table in tables.items()
    }
    optimizer_state = {name: table[:, 3:] for name, table in tables.items()}
    model.train(
        Examples(pa.table({"id": ids})), parameters, optimizer_state, ShardRound(0, 0)
    )

    for name, update_counts in {
        "row": np.bincount(ids),
        "matrix": [len(ids)] * 3,
    }.items():
        for initial_row, updated_row, num_updates in zip(
            initial_table, tables[name], update_counts
        ):
            (values, second_moment, prior_steps), first_moment = np.split(
                initial_row, [3, 6]
            ), np.zeros(3)
            for step in range(1, num_updates + 1):
                direction, first_moment, second_moment = adam(
                    values, first_moment, second_moment, step, prior_steps
                )
                values = values - model.learning_rate * direction
            np.testing.assert_allclose(
                updated_row,
                [*values, *second_moment, *prior_steps + num_updates],
                rtol=1e-12,
            )
