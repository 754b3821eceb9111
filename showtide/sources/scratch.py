"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

A materialized DataFrame has truncated lineage, survives executor loss and gives the optimizer accurate size statistics.
Each application creates its own subdirectory under `spark.checkpoint.dir`; nothing outside it is ever deleted.
"""

import tempfile
import uuid
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from showtide.concurrency import run_concurrently
from showtide.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_FOLDER = "scratch_folder"


class BucketSpec(NamedTuple):
    """Bucket count and bucketing key. Tables with the same spec join on `key` without a shuffle."""

    number: int
    key: str | tuple[str, ...]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="showtide-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return files.join_path(
        _get_application_folder(spark, get_shared_folder(spark)),
        f"{prefix}-{uuid.uuid4().hex}",
    )


def materialize(df: DataFrame, buckets: BucketSpec | None = None) -> DataFrame:
    """Write `df` to scratch space and return a DataFrame that reads it back.

    Parquet dictionary encoding is disabled because it slows writes and makes Spark greatly underestimate table size.
    """
    spark = df.sparkSession
    writer = df.write.option("parquet.enable.dictionary", False)
    path = new_scratch_path(spark, "table")
    if buckets is None:
        writer.parquet(path)
        materialized_df = spark.read.schema(df.schema).parquet(path)
    else:
        # Bucketing metadata is only available through the catalog. The entry can be dropped once the DataFrame exists.
        table_name = f"showtide_{uuid.uuid4().hex}"
        writer.bucketBy(*buckets).saveAsTable(table_name, "parquet", path=path)
        materialized_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
    vars(materialized_df)[_FOLDER] = path
    return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def is_materialized(df: DataFrame) -> bool:
    """Return whether this DataFrame instance came from `materialize` and has not been released."""
    return _FOLDER in vars(df)


def materialized_bytes(df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by `materialize`."""
    file_system, hadoop_path = files.resolve_hadoop_path(
        df.sparkSession, vars(df)[_FOLDER]
    )
    return file_system.getContentSummary(hadoop_path).getLength()


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, making them unreadable. Other DataFrames are ignored."""
    for df in dfs:
        if path := vars(df).pop(_FOLDER, None):
            file_system, hadoop_path = files.resolve_hadoop_path(df.sparkSession, path)
            file_system.delete(hadoop_path, True)


class LoopState:
    """Materialized state carried between iterations of a job. Only the latest state is kept on disk."""

    def __init__(self, buckets: BucketSpec | None = None) -> None:
        self._buckets = buckets
        self._state: DataFrame | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as the new state, invalidating the DataFrame returned by the previous call."""
        previous_df, self._state = self._state, materialize(df, self._buckets)
        if previous_df is not None:
            release(previous_df)
        return self._state


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    app_dir = files.join_path(parent, f"showtide-{uuid.uuid4().hex}")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return app_dir
