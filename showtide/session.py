"""SparkSession builder tuned for this package's jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The jobs repeatedly run the same few short queries, so keep planning and codegen overhead low.
_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.python.sql.dataFrameDebugging.enabled": False,
}

# In local mode, shuffles are small and Spark's defaults would coalesce them into fewer partitions than there are cores.
# Each sort and aggregation would also allocate a 64 MB memory page per task, regardless of row count.
_LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.driver.memory": "8g",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set and on the `spark-submit` master otherwise."""
    builder = SparkSession.builder.appName("showtide").config(map=_SETTINGS)
    if local_cores:
        local_conf = {**_LOCAL_SETTINGS, "spark.sql.shuffle.partitions": local_cores}
        builder = builder.master(f"local[{local_cores}]").config(map=local_conf)
    return builder.config(map=dict(settings or {})).getOrCreate()
