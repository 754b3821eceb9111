"""Data-parallel training with block momentum (Chen and Huo 2016).

A Spark job per gradient step would be far too slow. Examples are therefore hash-partitioned into shards, whose number
depends only on the data. Each shard runs many local steps, and then the updates are merged. For a row replicated on k
shards, plain averaging would apply only 1/k of the summed update. The mean is instead accumulated into a velocity
with momentum 1 - 1/k, which compensates over the following sync rounds.

Parameters are a table (name, id, vec). A shuffle sends each shard only the rows that it needs, so no process ever
holds all users. The table is checkpointed to the shared scratch space after each round, and shards are seeded, so
losing an executor only requires rerunning its own tasks.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from showtide.functions.arrays import sum_by_key, to_list_array, to_matrix
from showtide.models.shards import (
    Examples,
    OptimizerState,
    Parameters,
    Rows,
    split_by_name,
    read_parameters,
)
from showtide.operators.cleaning import union_tables
from showtide.operators.tiles import (
    FAN,
    TILE,
    hash_to_block,
    num_blocks,
    replicate_to_blocks,
    map_tiles,
    partition_by_tile,
)
from showtide.settings import SEED
from showtide.sources.scratch import LoopState, materialize, release

log = logging.getLogger(__name__)

# Shard size bounds, measured in ids referenced by the examples. Between them, the shard count stays at the default.
MAX_IDS_PER_SHARD = 1_000_000
MIN_IDS_PER_SHARD = 10_000
DEFAULT_SHARDS = 8

# Approximate number of update rows that a task merges per batch.
UPDATES_PER_BATCH = 4_096

# Higher momentum overshoots.
MAX_MOMENTUM = 0.85

_LOSS = "loss"
_PARAMETER_SCHEMA = "name string, id long, vec array<float>"


@dataclass(frozen=True)
class Embedding:
    """A parameter table with one row for each id in the given example columns.

    A shard receives only the rows for its own ids. Set `everywhere` to replicate all rows, e.g. for the catalogue.
    """

    columns: tuple[str, ...]
    dim: int
    deviation: float = 0.05
    everywhere: bool = False


@dataclass(frozen=True)
class ShardRound:
    """Identifies one round of local training on one shard."""

    shard: int
    sync: int


@dataclass(frozen=True)
class ShardedModel(ABC):
    """Base class for models trained with `fit`."""

    seed: int = SEED

    @property
    @abstractmethod
    def syncs(self) -> int:
        """The number of sync rounds."""

    @abstractmethod
    def embeddings(self) -> dict[str, Embedding]:
        """Return the trainable embedding tables."""

    def features(self) -> dict[str, Embedding]:
        """Return the frozen feature tables, which are keyed by id and passed to `fit`."""
        return {}

    def weights(self) -> dict[str, tuple[int, int]]:
        """Return the shapes of the fixed-size weight matrices, which are replicated to every shard."""
        return {}

    def memory_size(self, dim: int) -> int:
        """Return the size of the zero-initialised optimiser state appended to a row of `dim` parameters."""
        return 0

    @abstractmethod
    def train(
        self,
        examples: Examples,
        parameters: Parameters,
        optimizer_state: OptimizerState,
        shard_round: ShardRound,
    ) -> list[float]:
        """Update `parameters` and `optimizer_state` in place on one shard, and return the training losses."""

    def merge(
        self,
        param_delta: np.ndarray,
        optimizer_delta: np.ndarray,
        num_replicas: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's step and momentum, given its parameter and optimiser deltas summed over its replicas."""
        return param_delta / num_replicas, np.minimum(
            1 - 1 / num_replicas, MAX_MOMENTUM
        )

    def dims(self) -> dict[str, int]:
        """Return the vector dimension of each trainable table."""
        embedding_dims = {
            name: embedding.dim for name, embedding in self.embeddings().items()
        }
        return embedding_dims | {name: dim for name, (_, dim) in self.weights().items()}


@dataclass(frozen=True)
class TrainedModel:
    """A model with its parameter table and its mean loss before each merge."""

    model: ShardedModel
    parameters: DataFrame
    losses: list[float]

    def vectors(self, name: str, key: str) -> DataFrame:
        """Return one embedding table as (key, vec)."""
        return self.parameters.filter(F.col("name") == name).select(
            F.col("id").alias(key), "vec"
        )

    def apply(
        self,
        rows: DataFrame,
        forward: Callable[[Examples, Parameters], np.ndarray],
        keep_cols: Sequence[str],
        shard_by: Sequence[str] = (),
        as_examples: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Run `forward` on each shard of the materialised table `rows`, and return `keep_cols` and `vec`.

        `shard_by` is as in `fit`. `as_examples` adds columns after partitioning and must preserve `TILE`.
        """
        lookups = {**self.model.embeddings(), **self.model.features()}
        num_shards = _choose_num_shards(
            as_examples(rows.withColumn(TILE, F.lit(0))), lookups
        )
        tiled = as_examples(
            partition_by_tile(
                rows.withColumn(
                    TILE, hash_to_block(num_shards, *(shard_by or rows.columns))
                ),
                num_shards,
            )
        )
        shard_params = _build_routing_table(
            tiled, num_shards, lookups, self.model.weights()
        ).join(self.parameters, ["name", "id"])

        def predict_shard(examples: pa.Table, parameters: pa.Table) -> Iterator[list]:
            vectors = forward(Examples(examples), read_parameters(parameters))
            yield [
                *(examples[name].combine_chunks() for name in keep_cols),
                to_list_array(vectors.astype(np.float32)),
            ]

        keep_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in rows.select(*keep_cols).dtypes
        )
        return map_tiles(
            tiled,
            shard_params,
            num_shards,
            predict_shard,
            f"{keep_schema}, vec array<float>",
            left_is_placed=True,
        )


def fit(
    model: ShardedModel,
    examples: DataFrame,
    features: Mapping[str, DataFrame] | None = None,
    shard_by: Sequence[str] = (),
) -> TrainedModel:
    """Train `model` on the materialised table `examples`. Each table in `features` has two columns: id and vector.

    Rows are hashed on all columns by default, so that no user is pinned to one shard. Pass `shard_by` to co-locate
    groups that are known to be small.
    """
    num_shards = _choose_num_shards(examples, model.embeddings())
    sharding_cols = {
        TILE: hash_to_block(num_shards, *(shard_by or examples.columns)),
        "_order": F.hash(*examples.columns),
    }
    tiled = partition_by_tile(examples.withColumns(sharding_cols), num_shards).persist()
    feature_tables = [
        _to_parameter_rows(name, table) for name, table in (features or {}).items()
    ]
    try:
        routes = materialize(
            _build_routing_table(tiled, num_shards, model.embeddings(), model.weights())
        )
        shard_features = [
            materialize(
                _build_routing_table(tiled, num_shards, model.features()).join(
                    table, ["name", "id"]
                )
            )
            for table in feature_tables
        ]
        loop_state = LoopState()
        losses = []
        tiles_per_task = num_blocks(routes.count(), num_shards * UPDATES_PER_BATCH)
        state = loop_state.advance(
            _initialize_state(routes.drop(TILE).distinct(), model)
        )
        for sync in range(model.syncs):
            shard_params = union_tables(
                [routes.join(state.drop("velocity"), ["name", "id"]), *shard_features]
            )
            merged = _merge_updates(
                _train_shards(tiled, shard_params, model, num_shards, sync),
                state,
                model,
                num_shards,
                tiles_per_task,
                sync,
            )
            observation = Observation()
            loss = F.max(F.when(F.col("name") == _LOSS, F.col("vec")[0])).alias(_LOSS)
            state = loop_state.advance(merged.observe(observation, loss)).filter(
                F.col("name") != _LOSS
            )
            if (mean_loss := observation.get[_LOSS]) is not None:
                losses.append(mean_loss)
                log.info(
                    "%s, merge %d of %d: loss %.4f",
                    type(model).__name__,
                    sync + 1,
                    model.syncs,
                    mean_loss,
                )
        release(routes, *shard_features)
    finally:
        tiled.unpersist()
    dim = F.coalesce(
        *[F.when(F.col("name") == name, dim) for name, dim in model.dims().items()]
    )
    trained_params = state.select("name", "id", F.slice("vec", 1, dim).alias("vec"))
    return TrainedModel(model, union_tables([trained_params, *feature_tables]), losses)


def _to_parameter_rows(name: str, table: DataFrame) -> DataFrame:
    return table.toDF("id", "vec").select(
        F.lit(name).alias("name"), "id", F.col("vec").cast("array<float>")
    )


def _as_id_array(rows: DataFrame, column: str) -> Column:
    return (
        F.col(column)
        if isinstance(rows.schema[column].dataType, ArrayType)
        else F.array(column)
    )


def _choose_num_shards(rows: DataFrame, lookups: Mapping[str, Embedding]) -> int:
    id_cols = {
        column
        for embedding in lookups.values()
        for column in embedding.columns
        if column in rows.columns
    }
    num_ids = (
        rows.agg(
            F.sum(sum(F.size(_as_id_array(rows, column)) for column in id_cols))
        ).first()[0]
        or 0
    )
    return max(
        num_blocks(num_ids, MAX_IDS_PER_SHARD),
        min(num_blocks(num_ids, MIN_IDS_PER_SHARD), DEFAULT_SHARDS),
    )


def _build_routing_table(
    tiled: DataFrame,
    num_shards: int,
    lookups: Mapping[str, Embedding],
    weight_shapes: Mapping[str, tuple] | None = None,
) -> DataFrame:
    """Map each shard to the (name, id) keys of the parameter rows that it needs."""
    routes = []
    for name, embedding in lookups.items():
        for column in set(embedding.columns).intersection(tiled.columns):
            ids = tiled.select(
                TILE,
                F.explode(_as_id_array(tiled, column)).alias("id"),
                F.lit(name).alias("name"),
            )
            routes.append(
                replicate_to_blocks(ids.drop(TILE).distinct(), num_shards, TILE)
                if embedding.everywhere
                else ids
            )
    if weight_shapes:
        sizes = [
            F.struct(F.lit(name).alias("name"), F.lit(num_rows).alias("rows"))
            for name, (num_rows, _) in weight_shapes.items()
        ]
        matrices = tiled.select(TILE).distinct().select(TILE, F.inline(F.array(*sizes)))
        routes.append(
            matrices.selectExpr(TILE, "name", "explode(sequence(0L, rows - 1)) AS id")
        )
    return union_tables(routes).distinct()


def _initialize_state(keys: DataFrame, model: ShardedModel) -> DataFrame:
    """Build the initial training state. `vec` holds a row's parameters followed by its optimiser state."""
    stddevs = {
        name: embedding.deviation for name, embedding in model.embeddings().items()
    }
    stddevs |= {name: num_rows**-0.5 for name, (num_rows, _) in model.weights().items()}

    def initialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for name, rows in (
            table for batch in batches for table in split_by_name(pa.table(batch))
        ):
            dim = model.dims()[name]
            initial = Rows.seeded(
                name, rows["id"].to_numpy(), dim, stddevs[name], model.seed
            )
            padded = Rows(
                initial.ids,
                np.pad(initial.values, ((0, 0), (0, model.memory_size(dim)))),
            ).to_arrow(name)
            yield from padded.append_column(
                "velocity", to_list_array(np.zeros_like(initial.values))
            ).to_batches()

    return keys.mapInArrow(
        initialize_batches, f"{_PARAMETER_SCHEMA}, velocity array<float>"
    )


def _train_shards(
    tiled: DataFrame,
    shard_params: DataFrame,
    model: ShardedModel,
    num_shards: int,
    sync: int,
) -> DataFrame:
    """Train each shard for one round and return its deltas. Each ends in a 1, so summing also counts the replicas."""

    def train_shard(rows: pa.Table, param_table: pa.Table) -> Iterator[list]:
        shard = rows[TILE][0]
        initial = read_parameters(param_table)
        updated = {name: initial[name].values.copy() for name in model.dims()}
        parameters = initial | {
            name: Rows(initial[name].ids, updated[name][:, :dim])
            for name, dim in model.dims().items()
        }
        optimizer_state = {
            name: updated[name][:, dim:] for name, dim in model.dims().items()
        }
        examples = Examples(rows.sort_by("_order").drop_columns([TILE, "_order"]))
        losses = model.train(
            examples, parameters, optimizer_state, ShardRound(shard.as_py(), sync)
        )
        deltas = {
            name: Rows(initial[name].ids, values - initial[name].values)
            for name, values in updated.items()
        }
        deltas[_LOSS] = Rows(
            np.zeros(1, np.int64), np.full((1, 1), np.mean(losses), np.float32)
        )
        for name, delta in deltas.items():
            with_count = np.pad(delta.values, ((0, 0), (0, 1)), constant_values=1)
            yield [
                pa.repeat(shard, len(with_count)),
                pa.repeat(name, len(with_count)),
                delta.ids,
                to_list_array(with_count),
            ]

    return map_tiles(
        tiled,
        shard_params,
        num_shards,
        train_shard,
        f"shard int, {_PARAMETER_SCHEMA}",
        left_is_placed=True,
    )


def _merge_updates(
    deltas: DataFrame,
    state: DataFrame,
    model: ShardedModel,
    num_shards: int,
    tiles_per_task: int,
    sync: int,
) -> DataFrame:
    """Return the next state. Deltas are tree-aggregated, so that no task receives more than `FAN` copies of a row.

    Each task processes `tiles_per_task` tiles sequentially.
    """

    def sum_updates(updates: pa.Table) -> Iterator[tuple[str, Rows]]:
        for name, rows in split_by_name(updates):
            yield name, Rows(
                *sum_by_key(rows["id"].to_numpy(), to_matrix(rows["vec"], np.float32))
            )

    def pre_aggregate(updates: pa.Table) -> pa.Table:
        table = pa.concat_tables(
            rows.to_arrow(name) for name, rows in sum_updates(updates)
        )
        return table.add_column(
            0, "shard", pa.repeat(updates["shard"][0], table.num_rows)
        )

    def apply_updates(updates: pa.Table, current_state: pa.Table) -> pa.Table:
        tables = []
        state_by_name = dict(split_by_name(current_state))
        for name, total in sum_updates(updates):
            if name == _LOSS:
                values = velocity = total.values[:, :1] / total.values[:, 1:]
            else:
                values, velocity = (
                    to_matrix(state_by_name[name][column], np.float32)
                    for column in ("vec", "velocity")
                )
                param_delta, optimizer_delta, num_replicas = np.hsplit(
                    total.values, [velocity.shape[1], -1]
                )
                step, momentum = model.merge(param_delta, optimizer_delta, num_replicas)
                velocity = (momentum * velocity + step).astype(np.float32)
                # Shards start the next round from the Nesterov look-ahead point; the final round skips the look-ahead.
                values += np.hstack(
                    [
                        step + momentum * velocity * (sync + 1 < model.syncs),
                        optimizer_delta / num_replicas,
                    ]
                )
            tables.append(
                Rows(total.ids, values)
                .to_arrow(name)
                .append_column("velocity", to_list_array(velocity))
            )
        return pa.concat_tables(tables)

    num_groups = num_shards
    while num_groups > FAN:
        num_groups = num_blocks(num_groups, FAN)
        grouped = deltas.withColumn("shard", F.expr(f"int(shard DIV {FAN})"))
        tiled = grouped.withColumn(
            TILE,
            hash_to_block(num_shards // num_groups * tiles_per_task, "name", "id")
            * num_groups
            + F.col("shard"),
        )
        deltas = (
            partition_by_tile(tiled, num_shards)
            .groupBy(TILE)
            .applyInArrow(pre_aggregate, f"shard int, {_PARAMETER_SCHEMA}")
        )
    tiled_by_key = (
        df.withColumn(TILE, hash_to_block(num_shards * tiles_per_task, "name", "id"))
        for df in (deltas, state)
    )
    grouped_deltas, grouped_state = (
        partition_by_tile(df, num_shards).groupBy(TILE) for df in tiled_by_key
    )
    return grouped_deltas.cogroup(grouped_state).applyInArrow(
        apply_updates, f"{_PARAMETER_SCHEMA}, velocity array<float>"
    )
