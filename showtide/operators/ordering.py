"""Ranks, row numbers and running totals that avoid shuffling an entire table or hot key to a single task."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showtide.operators.tiles import shuffle_partitions
from showtide.settings import SEED
from showtide.sources.scratch import materialize

BLOCK = "_block"
SAMPLE_PER_BLOCK = 100

# `monotonically_increasing_id` stores a row's offset within its partition in the lower 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1

SortOrder = Sequence[Column | str]


def score_desc_order(
    score_col: str, tie_break_col: str, decimals: int | None = 6
) -> list[Column]:
    """Order by score descending, then `tie_break_col` ascending. Rounding stops summation order from breaking ties."""
    return [
        (
            F.col(score_col) if decimals is None else round_double(score_col, decimals)
        ).desc(),
        F.col(tie_break_col),
    ]


def round_double(column: str, decimals: int) -> Column:
    """Round like `F.round`, avoiding its per-row decimal conversion except for near-halfway or very large values."""
    scaled = F.col(column) * 10.0**decimals
    can_use_rint = (F.abs(scaled - F.rint(scaled)) < 0.499) & (F.abs(scaled) < 1e12)
    return F.when(can_use_rint, F.rint(scaled) / 10.0**decimals).otherwise(
        F.round(column, decimals)
    )


def top_k(
    df: DataFrame,
    per: Sequence[str],
    order: SortOrder,
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based rank in `rank_col`.

    Spark limits each group to `k` rows per task before the shuffle, so a hot key costs no more than any other.
    Pass None to keep all rows, but only when groups are known to be small.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    )
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)


def range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition the rows evenly by `order`, adding the partition id as column `BLOCK`.

    A hot key can span several partitions. The input partition id breaks ties, so exact duplicates are spread as well.
    Range bounds are sampled, so materialize the result before reusing it.
    """
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    return partitioned.drop("_origin").withColumn(BLOCK, F.spark_partition_id())


def range_partition_for_window(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition a materialized DataFrame by ascending `order` columns, for use with windows over `BLOCK`.

    A window over `range_partition` output would trigger a second shuffle. Instead, each row is assigned its block
    before a single shuffle, using a binary search over sampled range bounds.
    """
    blocks = shuffle_partitions(df.sparkSession)
    key = F.struct(*order, F.spark_partition_id().alias("_origin"))
    sample = df.select(key.alias("place")).sample(
        min(SAMPLE_PER_BLOCK * blocks / max(df.count(), 1), 1.0), SEED
    )
    ordered = sample.agg(F.sort_array(F.collect_list("place")).alias("places"))
    splits = F.expr(
        f"transform(sequence(0, {blocks - 1}), block -> get(places, int(size(places) / {blocks} * block)))"
    )
    bounds = F.from_json(
        F.lit(ordered.select(F.to_json(splits)).first()[0]),
        ordered.schema["places"].dataType,
    )

    def advance_search(block: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, block + step) <= F.col("_place"), block + step
        ).otherwise(block)

    steps = F.lit([1 << bit for bit in reversed(range(blocks.bit_length()))])
    with_block = df.withColumn("_place", key).withColumn(
        BLOCK, F.aggregate(steps, F.lit(0), advance_search)
    )
    return with_block.drop("_place").repartitionById(blocks, BLOCK)


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 0-based row numbers as `output_col`.

    Numbering restarts for each value of `per`, which should be a small fixed set of categories, not a data key.
    """
    order = [*per, *order]
    row_offset = F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    numbered = (
        range_partition(df, order)
        .sortWithinPartitions(*order)
        .withColumn(output_col, row_offset)
    )
    return _add_block_offsets(materialize(numbered), output_col, F.lit(1), per)


def running_total(
    df: DataFrame, order: Sequence[str], amount: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column `amount` as `output_col`, excluding the current row."""
    window = (
        Window.partitionBy(BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = range_partition_for_window(df, order).withColumn(
        output_col, F.sum(amount).over(window) - F.col(amount)
    )
    return _add_block_offsets(materialize(sums), output_col, F.col(amount), per=())


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _add_block_offsets(
    df: DataFrame, column: str, amount: Column, per: Sequence[str]
) -> DataFrame:
    """Offset block-local running totals by the totals of preceding blocks. Collects one row per partition and group."""
    totals = df.groupBy(BLOCK, *per).agg(
        F.min(column).alias("_shift"), F.sum(amount).alias("_amount")
    )
    cumulative: Counter = Counter()
    offsets = []
    for block, *group, local_start, total in sorted(
        totals.collect(), key=lambda row: row[BLOCK]
    ):
        offsets.append((block, *group, cumulative[tuple(group)] - local_start))
        cumulative[tuple(group)] += total
    offset_table = create_local_table(
        df.sparkSession, offsets, totals.drop("_amount").schema
    )
    adjusted = df.join(F.broadcast(offset_table), [BLOCK, *per]).withColumn(
        column, F.col(column) + F.col("_shift")
    )
    return adjusted.select(*df.drop(BLOCK).columns)
