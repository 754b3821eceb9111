"""Top-k dot products between two sets of sparse vectors.

Each set is a table (id, key, value) with positive values. Joining two of them on the key would emit every pair that
shares a key: a million rows for one viewer of a thousand shows. The multiplication is tiled instead. Each task
accumulates its tile's products in place and emits only the top k per vector or, when the keys span multiple tiles,
one partial sum per pair of vectors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.functions.arrays import (
    best_per_row,
    expand_ranges,
    list_lengths,
    find_positions,
    stripes,
)
from showtide.functions.draws import random_uniform
from showtide.operators.ordering import score_desc_order, top_k
from showtide.operators.tiles import (
    TILE,
    StreamKernel,
    hash_to_block,
    num_blocks,
    num_result_blocks,
    replicate_to_blocks,
    parallelism,
    map_tiles_streaming,
    self_join_tiles_streaming,
)

ENTRIES_PER_TILE = 1_000_000

# Minimum left block size when splitting to use idle cores, since each extra block replicates the right side.
MIN_ENTRIES_PER_BLOCK = 10_000

# Vectors per side of a tile: more when it returns only the top k, fewer when it returns all partial sums.
RANKED_PER_TILE = 32_768
SUMMED_PER_TILE = 4_096

# Maximum number of partial sums per tile, except in a self-join without replication.
SUMS_PER_TILE = 2**22

# Number of sums and number of products that a task processes at a time.
_CELLS_PER_BATCH = 2**17
_PRODUCTS_PER_BATCH = 2**18


class Exclusion(Enum):
    """Which matches to exclude for a vector: none, the vector itself, or those whose id is one of its keys."""

    NOTHING = "nothing"
    SELF = "self"
    OWN_KEYS = "own keys"


@dataclass(frozen=True)
class ProductSampling:
    """Estimate the sums by sampling: a product p below `floor` is counted as `floor` with probability p / `floor`.

    The estimate of a sum s is unbiased with a variance of at most s * `floor`, and it takes no more than s / `floor`
    products on average, regardless of how many keys the two vectors share.
    """

    floor: float
    seed: int


@dataclass(frozen=True)
class _Tiling:
    left_blocks: int
    right_blocks: int
    key_blocks: int

    @classmethod
    def fit(
        cls, left: DataFrame, right: DataFrame, k: int, num_rankings: int
    ) -> "_Tiling":
        count_exprs = (
            F.count("*"),
            F.approx_count_distinct("id"),
            F.approx_count_distinct("key"),
        )
        right_entries, right_ids, right_keys = right_counts = right.agg(
            *count_exprs
        ).first()
        left_entries, left_ids, left_keys = (
            right_counts if left is right else left.agg(*count_exprs).first()
        )

        # A vector has at most one entry per key, so partitioning by key also bounds the largest vector in a tile.
        key_blocks = num_blocks(max(left_keys, right_keys), ENTRIES_PER_TILE)
        right_tiles = num_blocks(right_entries, ENTRIES_PER_TILE)
        right_blocks = num_blocks(right_ids, SUMMED_PER_TILE)
        if key_blocks == 1:
            right_blocks = min(right_blocks, right_tiles)
        key_blocks = max(key_blocks, num_blocks(right_tiles, right_blocks))
        blocks_for_parallelism = num_blocks(
            parallelism(left.sparkSession), right_blocks * key_blocks
        )
        right_ids_per_block = num_blocks(right_ids, right_blocks)
        if key_blocks == 1:
            blocks_for_results = num_result_blocks(
                left_ids * min(k, right_ids_per_block) * num_rankings
            )
        else:
            blocks_for_results = num_blocks(
                left_ids * right_ids_per_block, SUMS_PER_TILE
            )
        left_blocks = max(
            blocks_for_results,
            num_blocks(left_entries, key_blocks * ENTRIES_PER_TILE),
            num_blocks(
                left_ids, RANKED_PER_TILE if key_blocks == 1 else SUMMED_PER_TILE
            ),
            min(
                blocks_for_parallelism, num_blocks(left_entries, MIN_ENTRIES_PER_BLOCK)
            ),
        )
        return cls(left_blocks, right_blocks, key_blocks)

    def run(
        self, left: DataFrame, right: DataFrame, kernel: StreamKernel, schema: str
    ) -> DataFrame:
        """Run `kernel` on every tile. The right side is heavily replicated, so it is shuffled as one row per vector.

        A self-join with a single right block skips replication when there are enough key blocks to use all cores.
        Each key block then serves as both sides of a tile.
        """
        if (
            left is right
            and self.right_blocks == 1
            and self.key_blocks >= max(parallelism(left.sparkSession), 2)
        ):
            tiled = left.withColumn(TILE, hash_to_block(self.key_blocks, "key"))
            return self_join_tiles_streaming(tiled, self.key_blocks, kernel, schema)
        left, right = (
            side.withColumn("_keys", hash_to_block(self.key_blocks, "key"))
            for side in (left, right)
        )
        right = right.groupBy("id", "_keys").agg(
            F.collect_list(F.struct("key", "value")).alias("entries")
        )
        right = right.select("id", "_keys", "entries.key", "entries.value").toDF(
            "id", "_keys", "keys", "values"
        )
        left = replicate_to_blocks(left, self.right_blocks, "_right").withColumn(
            "_left", hash_to_block(self.left_blocks, "id")
        )
        right = replicate_to_blocks(right, self.left_blocks, "_left").withColumn(
            "_right", hash_to_block(self.right_blocks, "id")
        )
        tile_id = F.expr(
            f"(_left * {self.right_blocks} + _right) * {self.key_blocks} + _keys"
        )
        sides = [
            side.withColumn(TILE, tile_id).drop("_left", "_right", "_keys")
            for side in (left, right)
        ]
        num_tiles = self.left_blocks * self.right_blocks * self.key_blocks
        return map_tiles_streaming(
            *sides,
            num_tiles,
            lambda batches, vectors: kernel(batches, _to_sparse_entries(vectors)),
            schema,
        )


def top_k_dot_products(
    left: DataFrame,
    right: DataFrame,
    k: int,
    skip: Exclusion,
    shrinks: Sequence[int] = (0,),
    thinning: ProductSampling | None = None,
) -> DataFrame:
    """For each left vector, return the `k` highest-scoring right vectors that share a key with it.

    The score is the dot product times common / (common + shrink), where `common` counts the shared keys. All
    `shrinks` are ranked from a single multiplication. Output columns: shrink, id, other_id, rank, score, common.
    Both inputs are read more than once, so they should be materialized.
    """
    tiling = _Tiling.fit(left, right, k, len(shrinks))
    mirrored = left is right and skip is Exclusion.SELF and not thinning
    floor = thinning.floor if thinning else 0.0
    if thinning:
        uniform_sample = random_uniform(thinning.seed, "thinning", "id", "key")
        left = left.withColumn("least_partner", floor * uniform_sample / F.col("value"))

    if tiling.key_blocks == 1:
        kernel = partial(_top_k_in_tile, k=k, skip=skip, shrinks=shrinks, floor=floor)
        schema = (
            "shrink int, id long, other_id long, rank int, score double, common long"
        )
        scored = tiling.run(left, right, kernel, schema)
        if tiling.right_blocks == 1:
            return scored
    else:
        schema = "id long, other_id array<long>, dot array<double>, common array<int>"
        per_vector = tiling.run(
            left,
            right,
            partial(_partial_sums_in_tile, floor=floor, mirrored=mirrored),
            schema,
        )
        partial_sums = per_vector.repartition("id").select(
            "id", F.inline(F.arrays_zip("other_id", "dot", "common"))
        )
        sums = partial_sums.groupBy("id", "other_id").agg(
            F.sum("dot").alias("dot"), F.sum("common").alias("common")
        )
        if mirrored:
            sums = sums.selectExpr(
                "stack(2, id, other_id, other_id, id) AS (id, other_id)",
                "dot",
                "common",
            )
        elif skip is Exclusion.SELF:
            sums = sums.filter(F.col("id") != F.col("other_id"))
        elif skip is Exclusion.OWN_KEYS:
            sums = sums.join(
                left.select("id", F.col("key").alias("other_id")),
                ["id", "other_id"],
                "left_anti",
            )
        per_shrink = sums.withColumn("shrink", F.explode(F.lit(list(shrinks))))
        scored = per_shrink.withColumn(
            "score",
            F.col("dot") * (F.col("common") / (F.col("common") + F.col("shrink"))),
        )
    ranked = top_k(scored, ["shrink", "id"], score_desc_order("score", "other_id"), k)
    return ranked.select("shrink", "id", "other_id", "rank", "score", "common")


def _to_sparse_entries(vectors: pa.Table) -> pa.Table:
    keys, values = (pc.list_flatten(vectors[name]) for name in ("keys", "values"))
    ids = np.repeat(vectors["id"].to_numpy(), list_lengths(vectors["keys"]))
    return pa.table({"id": ids, "key": keys, "value": values})


def _top_k_in_tile(
    left: Iterator[pa.Table],
    right: pa.Table,
    k: int,
    skip: Exclusion,
    shrinks: Sequence[int],
    floor: float,
) -> Iterator[list]:
    for entries, ids, other_ids, dots, common in _multiply_in_batches(
        left, right, floor
    ):
        if skip is not Exclusion.NOTHING:
            rows = np.searchsorted(ids, entries["id"].to_numpy())
            columns = find_positions(
                other_ids, entries["id" if skip is Exclusion.SELF else "key"].to_numpy()
            )
            common[rows[columns >= 0], columns[columns >= 0]] = 0
        for shrink in shrinks:
            scores = np.where(
                common > 0,
                dots * (common / (common + shrink)) if shrink else dots,
                -np.inf,
            )
            row, column, rank = best_per_row(scores, other_ids, k, decimals=6)
            shrink_column = np.full(len(row), shrink, np.int32)
            yield [
                shrink_column,
                ids[row],
                other_ids[column],
                rank,
                scores[row, column],
                common[row, column],
            ]


def _partial_sums_in_tile(
    left: Iterator[pa.Table], right: pa.Table, floor: float, mirrored: bool
) -> Iterator[list]:
    """Yield the partial sums of each left vector.

    With `mirrored`, only pairs with id < other_id are emitted. The caller adds the reverse pairs after aggregation.
    """
    for _, ids, other_ids, dots, common in _multiply_in_batches(left, right, floor):
        row, column = np.nonzero(
            common * (ids[:, None] < other_ids) if mirrored else common
        )
        sums = (
            other_ids[column],
            dots[row, column],
            common[row, column].astype(np.int32),
        )
        offsets = np.searchsorted(row, np.arange(len(ids) + 1)).astype(np.int32)
        yield [ids, *(pa.ListArray.from_arrays(offsets, values) for values in sums)]


def _multiply_in_batches(
    left: Iterator[pa.Table], right: pa.Table, floor: float
) -> Iterator[tuple]:
    """Yield (left entries, left ids, right ids, dot products, shared key counts) for each batch of left vectors."""
    index = _InvertedIndex(right, floor)
    for batch in left:
        yield from index.times(batch)


class _InvertedIndex:
    """The right entries of a tile, sorted so that the matches for a left entry form a contiguous range."""

    def __init__(self, entries: pa.Table, floor: float) -> None:
        self.floor = floor
        self.keys = pc.unique(entries["key"]).sort()
        self.key = pc.index_in(entries["key"], self.keys).to_numpy()
        self.value = entries["value"].to_numpy()
        sort_order = (
            np.lexsort((-self.value, self.key)) if floor else np.argsort(self.key)
        )
        self.key, self.value = self.key[sort_order], self.value[sort_order]
        ids = pc.unique(entries["id"]).sort()
        self.ids = ids.to_numpy()
        self.column = pc.index_in(entries["id"], ids).to_numpy()[sort_order]

        # NumPy orders complex numbers by real and then imaginary part: here by key and then by descending value.
        self.order = self.key - 1j * self.value if floor else self.key

    def times(self, left: pa.Table) -> Iterator[tuple]:
        left = left.sort_by([("id", "ascending"), ("key", "ascending")])
        left_key = pc.index_in(left["key"], self.keys).fill_null(-1).to_numpy()
        left_value = left["value"].to_numpy()
        ids, left_row = np.unique(left["id"].to_numpy(), return_inverse=True)
        match_starts = np.searchsorted(self.key, left_key)
        upper_bounds = (
            left_key - 1j * left["least_partner"].to_numpy() if self.floor else left_key
        )
        match_counts = np.searchsorted(self.order, upper_bounds, "right") - match_starts

        for rows in stripes(len(ids), _CELLS_PER_BATCH // len(self.ids)):
            start, stop = np.searchsorted(left_row, [rows.start, rows.stop])
            shape = (rows.stop - rows.start, len(self.ids))
            dots = np.zeros(shape)
            common = np.zeros(shape, np.int64)
            batch_ids = np.cumsum(match_counts[start:stop]) // _PRODUCTS_PER_BATCH
            for left_idx in np.split(
                np.arange(start, stop), np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                counts = match_counts[left_idx]
                right_idx = expand_ranges(match_starts[left_idx], counts)
                cell_idx = (
                    np.repeat((left_row[left_idx] - rows.start) * shape[1], counts)
                    + self.column[right_idx]
                )
                products = (
                    np.repeat(left_value[left_idx], counts) * self.value[right_idx]
                )
                dots += np.bincount(
                    cell_idx, np.maximum(products, self.floor), dots.size
                ).reshape(shape)
                common += np.bincount(cell_idx, minlength=dots.size).reshape(shape)
            yield left[start:stop], ids[rows], self.ids, dots, common
