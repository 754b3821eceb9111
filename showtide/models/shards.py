"""In-memory data for one training task: a shard of examples and the parameter rows they reference."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showtide.functions.arrays import (
    flatten_values,
    list_lengths,
    start_offsets,
    stripes,
    to_list_array,
    to_matrix,
)


@dataclass
class Rows:
    """Rows of one parameter table, sorted by ascending id."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def seeded(
        cls, name: str, ids: np.ndarray, dim: int, stddev: float, seed: int
    ) -> "Rows":
        """Initialise uniform random values from only the seed, name and id, so shards agree without coordination."""
        state = _splitmix64(
            ids.astype(np.uint64)
            ^ np.uint64(zlib.crc32(f"{seed}/{name}".encode()) << 32)
        )
        uniform = (
            _splitmix64(state[:, None] + np.arange(1, dim + 1, dtype=np.uint64))
            / 2.0**64
        )
        return cls(ids, ((uniform - 0.5) * stddev * 12**0.5).astype(np.float32))

    def to_arrow(self, name: str) -> pa.Table:
        """Convert the rows to an Arrow table with columns (name, id, vec)."""
        return pa.table(
            {
                "name": pa.repeat(name, len(self.ids)),
                "id": self.ids,
                "vec": to_list_array(self.values),
            }
        )


Parameters = dict[str, Rows]

# Per-row optimiser state, keyed by parameter table name.
OptimizerState = dict[str, np.ndarray]


def split_by_name(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    """Split (name, id, vec) rows into their parameter tables, each sorted by id."""
    for name in pc.unique(table["name"]).to_pylist():
        yield name, table.filter(pc.equal(table["name"], name)).sort_by("id")


def read_parameters(table: pa.Table) -> Parameters:
    """Load (name, id, vec) rows into one writable matrix per parameter table."""
    return {
        name: Rows(rows["id"].to_numpy(), to_matrix(rows["vec"], np.float32))
        for name, rows in split_by_name(table)
    }


class Examples:
    """A table of examples. Every column is treated as a list column, with scalars as single-element lists."""

    def __init__(self, table: pa.Table) -> None:
        self.count = table.num_rows
        self.values: dict[str, np.ndarray] = {}
        self.lengths: dict[str, np.ndarray] = {}
        self._listed = {
            field.name for field in table.schema if pa.types.is_list(field.type)
        }
        for name, column in zip(table.column_names, table.columns):
            is_list = name in self._listed
            self.values[name] = flatten_values(column) if is_list else column.to_numpy()
            self.lengths[name] = (
                list_lengths(column) if is_list else np.ones(self.count, np.int64)
            )
        self.starts = {
            name: start_offsets(lengths) for name, lengths in self.lengths.items()
        }

    def batches(
        self, batch_size: int, rng: np.random.Generator | None = None
    ) -> list[np.ndarray]:
        """Batch all row indices by similar example length to reduce padding. Shuffle them if `rng` is given."""
        lengths = sum(self.lengths.values())
        order = np.argsort(
            lengths if rng is None else lengths * rng.uniform(1, 1.5, self.count),
            kind="stable",
        )
        batches = [order[rows] for rows in stripes(self.count, batch_size)]
        return (
            batches
            if rng is None
            else [batches[i] for i in rng.permutation(len(batches))]
        )

    def padded(self, column: str, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the column's values for `rows`, right-padded with zeros, and a mask of the non-padding entries."""
        if column not in self._listed:
            return self.values[column][rows, None], np.ones((len(rows), 1), bool)
        lengths = self.lengths[column][rows]
        mask = np.arange(lengths.max()) < lengths[:, None]
        values = np.zeros(mask.shape, self.values[column].dtype)
        values[mask] = self.values[column][
            (self.starts[column][rows][:, None] + np.arange(mask.shape[1]))[mask]
        ]
        return values, mask


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function (Steele et al. 2014)."""
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return state ^ (state >> 31)
