"""Helpers for materializing intermediate tables and joining on skewed keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtide.sources import scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_BYTES = 1 << 20


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch space and clean up its shuffle files immediately.

    The shuffle files are as large as the corpus and would otherwise accumulate until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return scratch.materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(
    table: DataFrame, max_bytes: int = _BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size is at most `max_bytes`."""
    return (
        F.broadcast(table) if scratch.materialized_bytes(table) <= max_bytes else table
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    spread: list[str],
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed `rows` to a materialized `lookup` table that is unique on `join_keys`.

    A small lookup table is broadcast. Otherwise `rows` is salted by its `spread` columns, and each lookup row is
    replicated only for the salts that occur with its key. This reads `rows` twice, so it should be cheap to compute.
    """
    if scratch.materialized_bytes(lookup) <= _BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), join_keys, how)
    salted = rows.withColumn(
        "salt",
        F.pmod(
            F.xxhash64(*spread), F.lit(4 * get_shuffle_partitions(rows.sparkSession))
        ),
    )
    salted_lookup = salted.select(*join_keys, "salt").distinct().join(lookup, join_keys)
    return salted.join(salted_lookup, [*join_keys, "salt"], how).drop("salt")
