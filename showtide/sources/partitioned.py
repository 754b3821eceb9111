"""A Parquet table with atomic multi-partition overwrites and tracking of applied batches.

Each partition has two directories (slots), and the table metadata points to the active one. An update overwrites the
inactive slots and then commits the metadata, so it is atomic and storage never exceeds twice the table size.
Only one writer at a time is supported. A DataFrame read from the table stays valid until the second subsequent update.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showtide.sources import files
from showtide.sources.stages import MissingStageError

# A batch name or a streaming micro-batch ID. IDs increase monotonically, so a table stores only the highest.
BatchId = str | int


def distinct_partitions(df: DataFrame, partition_expr: Column) -> list[int]:
    """Return the distinct partition values in `df`."""
    return df.agg(F.collect_set(partition_expr)).first()[0]


class PartitionedTable:
    """A table stored at `path`, partitioned by a low-cardinality integer expression such as the week number."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @property
    def exists(self) -> bool:
        return self._record()["updates"] > 0

    @property
    def parts(self) -> list[int]:
        """The non-empty partitions, in ascending order."""
        return sorted(map(int, self._record()["live"]))

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        metadata = self._record()
        return (
            batch_id <= metadata.get("streamed", -1)
            if isinstance(batch_id, int)
            else batch_id in metadata["batches"]
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions, or of the whole table by default."""
        metadata = self._record()
        if not metadata["updates"]:
            raise MissingStageError(f"Nothing has been stored at {self.path} yet")
        schema = StructType.fromJson(metadata["schema"])
        paths = self._live_folders(metadata, partitions)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self.spark.createDataFrame([], schema)
        )

    def size(self, partitions: Iterable[int]) -> int:
        """Return the total size of the given partitions in bytes."""
        resolved = [
            files.resolve_hadoop_path(self.spark, path)
            for path in self._live_folders(self._record(), partitions)
        ]
        return sum(
            file_system.getContentSummary(hadoop_path).getLength()
            for file_system, hadoop_path in resolved
        )

    def replace(
        self,
        partitions: Iterable[int],
        df: DataFrame,
        partition_expr: Column | int,
        batch_id: BatchId | None = None,
    ) -> None:
        """Overwrite `partitions` and any other partitions present in `df`, and mark `batch_id` as applied.

        An integer `partition_expr` writes all rows to that partition and skips the rebalance shuffle.
        """
        metadata = self._record()
        active_in_slot_0 = [
            int(partition) for partition, slot in metadata["live"].items() if slot == 0
        ]
        output_df = df.withColumn("part", F.lit(partition_expr)).withColumn(
            "slot", F.col("part").isin(active_in_slot_0).cast("int")
        )
        if isinstance(partition_expr, Column):
            output_df = output_df.hint("rebalance", "part")
        observation = Observation()
        observed_df = output_df.observe(
            observation, F.collect_set("part").alias("parts")
        )
        observed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", ["part", "slot"]
        )

        replaced = set(partitions)
        active_slots = {
            partition: slot
            for partition, slot in metadata["live"].items()
            if int(partition) not in replaced
        }
        active_slots.update(
            {
                str(partition): int(partition in active_in_slot_0)
                for partition in observation.get["parts"]
            }
        )
        version = metadata["updates"] + 1
        metadata |= {
            "updates": version,
            "live": active_slots,
            "schema": df.schema.jsonValue(),
        }
        if batch_id is not None:
            metadata |= (
                {"streamed": batch_id}
                if isinstance(batch_id, int)
                else {"batches": [*metadata["batches"], batch_id]}
            )
        files.write_json(self.spark, self._record_path(version % 2), metadata)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], partition_expr: Column
    ) -> None:
        """Upsert the materialized DataFrame `df` by `keys`, rewriting only the partitions it contains."""
        partitions = distinct_partitions(df, partition_expr)
        if self.exists:
            join_key = F.struct(*keys).alias("_key")
            unchanged_df = (
                self.read(partitions)
                .select("*", join_key)
                .join(df.select(join_key), "_key", "left_anti")
            )
            df = df.unionByName(unchanged_df.drop("_key"))
        self.replace(partitions, df, partition_expr)

    def _record(self) -> dict:
        """Load the latest metadata. Commits alternate between two files so that one survives an interrupted write."""
        snapshots = [
            files.read_json(self.spark, self._record_path(slot)) for slot in (0, 1)
        ]
        empty_metadata = {"updates": 0, "live": {}, "batches": []}
        return max(
            filter(None, snapshots),
            key=lambda metadata: metadata["updates"],
            default=empty_metadata,
        )

    def _record_path(self, slot: int) -> str:
        return files.join_path(self.path, f"_table-{slot}.json")

    def _live_folders(
        self, metadata: dict, partitions: Iterable[int] | None
    ) -> list[str]:
        active_slots = metadata["live"]
        selected = (
            active_slots
            if partitions is None
            else [
                str(partition)
                for partition in partitions
                if str(partition) in active_slots
            ]
        )
        return [
            files.join_path(
                self.path, f"part={partition}", f"slot={active_slots[partition]}"
            )
            for partition in selected
        ]
