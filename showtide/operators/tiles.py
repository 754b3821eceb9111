"""Partition matrix computations into tiles of bounded size, one per task.

Ids are hashed into blocks, and the number of blocks is derived from measured row counts. More data therefore means
more tiles, not larger ones.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TILE = "tile"

# Maximum size of the data that this package broadcasts.
BROADCAST_BYTES = 128 * 2**20

# Maximum fan-out (copies of its input per task) and fan-in (partial sums per tree aggregation step).
FAN = 32

# Maximum number of ranked rows returned per tile.
RESULTS_PER_TILE = 1_000_000

TileKernel = Callable[[pa.Table, pa.Table], Iterator[list]]

# Takes the left side of a tile as a stream of chunks and the right side as a single table.
StreamKernel = Callable[[Iterator[pa.Table], pa.Table], Iterator[list]]

_IS_LEFT = "_is_left"


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_blocks(size: int, block_size: int) -> int:
    """Return the number of blocks of `block_size` needed to hold `size`, with a minimum of one."""
    return max(1, math.ceil(size / block_size))


def num_result_blocks(rows: int) -> int:
    """Return the number of tiles needed to produce `rows` ranked rows."""
    return num_blocks(rows, RESULTS_PER_TILE)


def tiles_for(spark: SparkSession, size: int, per_tile: int) -> int:
    """Return a tile count that keeps each tile within `per_tile` and uses every core."""
    return max(num_blocks(size, per_tile), parallelism(spark))


def hash_to_block(block_count: int, *keys: Column | str) -> Column:
    """Hash `keys` to a block id from 0 to `block_count` - 1."""
    return F.pmod(F.xxhash64(*keys), F.lit(block_count)).cast("int")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` if `df` would leave at least half the cores idle; otherwise return it unchanged."""
    num_cores = parallelism(df.sparkSession)
    return (
        df
        if 2 * df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, *keys)
    )


def repartition_for_compute(df: DataFrame) -> DataFrame:
    """Repartition distinct rows that are small but compute-heavy. Sizing by bytes would give them too few tasks."""
    return df.repartition(shuffle_partitions(df.sparkSession), F.xxhash64(*df.columns))


def replicate_to_blocks(df: DataFrame, block_count: int, name: str) -> DataFrame:
    """Replicate each row once per block, with the block id in column `name`. Large fan-outs are repartitioned first."""
    if block_count > FAN:
        df = df.repartition(tiles_for(df.sparkSession, block_count, FAN), *df.columns)
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(block_count - 1))))


def can_broadcast(size_bytes: int) -> bool:
    """Return whether a table of this size is small enough to broadcast."""
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint up to `BROADCAST_BYTES`. Above that, Spark shuffles and splits skewed partitions."""
    return F.broadcast(df) if can_broadcast(size_bytes) else df


def partition_by_tile(df: DataFrame, num_tiles: int) -> DataFrame:
    """Assign each tile its own partition. Hash partitioning would cause collisions and leave some tasks idle.

    Tile ids wrap around modulo `num_tiles`.
    """
    return df.toDF(*df.columns).repartitionById(num_tiles, TILE)


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    num_tiles: int,
    kernel: TileKernel,
    schema: str,
    left_is_placed: bool = False,
) -> DataFrame:
    """Apply `kernel` to every tile with rows on both sides. It must yield lists of columns that match `schema`.

    Iterative callers can pass a result of `partition_by_tile` as `left` and set `left_is_placed` to skip its shuffle.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        results = (
            kernel(left_table, right_table)
            if left_table.num_rows and right_table.num_rows
            else ()
        )
        return pa.Table.from_batches(
            [pa.record_batch(columns, arrow_schema) for columns in results],
            arrow_schema,
        )

    left_tiles = (
        left if left_is_placed else partition_by_tile(left, num_tiles)
    ).groupBy(TILE)
    return left_tiles.cogroup(
        partition_by_tile(right, num_tiles).groupBy(TILE)
    ).applyInArrow(apply_kernel, schema)


def map_tiles_streaming(
    left: DataFrame, right: DataFrame, num_tiles: int, kernel: StreamKernel, schema: str
) -> DataFrame:
    """Like `map_tiles`, but buffer only the right side, so Python worker memory does not grow with the left side.

    Left rows are sorted by `id` after the right rows and streamed through `rebatch_by_id`, and results are yielded
    incrementally. Null arrays are replaced with empty ones because long runs of nulls convert slowly.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    left_columns = left.drop(TILE).columns
    right_columns = right.drop(TILE).columns

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right_batches = []
        for batch in batches:
            if left_offset := batch[_IS_LEFT].false_count:
                right_batches.append(batch[:left_offset].select(right_columns))
            if right_batches and left_offset < batch.num_rows:
                left_batches = (
                    b.select(left_columns)
                    for b in chain([batch[left_offset:]], batches)
                    if b.num_rows
                )
                for columns in kernel(
                    rebatch_by_id(left_batches), pa.Table.from_batches(right_batches)
                ):
                    yield pa.record_batch(columns, arrow_schema)

    left = left.withColumn(_IS_LEFT, F.lit(True))
    right = right.withColumn(_IS_LEFT, F.lit(False))
    tiled_df = partition_by_tile(
        left.unionByName(right, allowMissingColumns=True), num_tiles
    ).drop(TILE)
    sorted_df = tiled_df.sortWithinPartitions(
        F.when(F.col(_IS_LEFT), F.col("id")), _IS_LEFT
    )
    array_cols = {
        c: F.coalesce(c, F.array().cast(dtype))
        for c, dtype in tiled_df.dtypes
        if dtype.startswith("array")
    }
    return sorted_df.withColumns(array_cols).mapInArrow(apply_kernel, schema)


def rebatch_by_id(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches so that no id spans two chunks. The batches must be non-empty and sorted by `id`."""
    buffer = []
    for batch in batches:
        last_id = batch["id"][-1]
        if buffer and buffer[0]["id"][0] == last_id:
            buffer.append(batch)
            continue
        split_index = pc.index(batch["id"], last_id).as_py()
        if buffer or split_index:
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
        buffer = [batch[split_index:]]
    if buffer:
        yield pa.Table.from_batches(buffer)


def self_join_tiles_streaming(
    df: DataFrame, num_tiles: int, kernel: StreamKernel, schema: str
) -> DataFrame:
    """Like `map_tiles_streaming`, but pair each tile with itself. Left chunks are zero-copy views of the right side."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tile_batches := [batch for batch in batches if batch.num_rows]:
            for columns in kernel(
                rebatch_by_id(tile_batches), pa.Table.from_batches(tile_batches)
            ):
                yield pa.record_batch(columns, arrow_schema)

    return (
        partition_by_tile(df, num_tiles)
        .drop(TILE)
        .sortWithinPartitions("id")
        .mapInArrow(apply_kernel, schema)
    )


def map_tiles_broadcast(
    placed: DataFrame, right: Broadcast, kernel: TileKernel, schema: str
) -> DataFrame:
    """Like `map_tiles`, but pair every tile of a `partition_by_tile` result with the same broadcast Arrow table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (
            tile_batches := [batch for batch in batches if batch.num_rows]
        ) and right.value.num_rows:
            for columns in kernel(pa.Table.from_batches(tile_batches), right.value):
                yield pa.record_batch(columns, arrow_schema)

    return placed.mapInArrow(apply_kernel, schema)


def lookup_per_tile(
    tiled_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join each tile's distinct keys to `lookup_df`, returning matches once per tile instead of once per row."""
    return tiled_df.select(TILE, key).distinct().join(lookup_df, key, how)


def sum_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    zero_value: np.ndarray,
    num_partitions: int,
) -> np.ndarray:
    """Map each batch to a fixed-size array and sum the arrays by tree aggregation, with a fan-in of at most `FAN`.

    `num_partitions` is the partition count of `df`, and `zero_value` is the additive identity.
    """
    shape, dtype = zero_value.shape, zero_value.dtype

    def encode_sum(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"total": [sum(arrays, np.zeros(shape, dtype)).astype(dtype).tobytes()]}
        )

    def decode(encoded: pa.BinaryScalar) -> np.ndarray:
        return np.frombuffer(encoded.as_buffer(), dtype).reshape(shape)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_sum(
            decode(value) for batch in batches for value in batch["total"]
        )

    partials = df.mapInArrow(
        lambda batches: encode_sum(batch_fn(b) for b in batches if b.num_rows),
        "total binary",
    )
    fan_in = min(max(2 * BROADCAST_BYTES // max(zero_value.nbytes, 1), 2), FAN)
    while num_partitions > fan_in:
        num_partitions = num_blocks(num_partitions, fan_in)
        tiled_df = partials.withColumn(TILE, F.spark_partition_id() % num_partitions)
        partials = tiled_df.repartitionById(num_partitions, TILE).mapInArrow(
            merge_partials, "total binary"
        )
    return sum(map(decode, partials.toArrow()["total"]), zero_value)
