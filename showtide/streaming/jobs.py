"""Incrementally update matches, sessions, interactions, popularity and coverage as log files arrive.

There is no watermark, because log rows can arrive many days late and none may be dropped. Counts per channel and day
are kept in Spark's state store. All other state is kept in the output tables.
Each job checkpoints to the workspace and can be stopped and restarted. Writes are idempotent, so replaying a batch
has no effect.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtide.columns import MATCHED_COLUMNS, START, VIEW_CHANNEL
from showtide.operators import cleaning, matching
from showtide.operators.timeline import AsOfIndex
from showtide.plans.updates import InteractionStore, PopularityStore, SessionStore
from showtide.sources import files
from showtide.sources.partitioned import PartitionedTable
from showtide.sources.scratch import LoopState
from showtide.sources.stages import Workspace


class LostCheckpointError(RuntimeError):
    """Raised when a job's original checkpoint is lost, so new batches would be mistaken for already processed ones."""


class LogStream:
    """Starts streaming jobs on `raw_log` (e.g. from `raw_csv.stream_view_log`) against a complete, static schedule.

    With a trigger `interval` such as "5 minutes", a job keeps running. Otherwise it processes available data and stops.
    """

    def __init__(
        self,
        raw_log: DataFrame,
        airings: DataFrame,
        workspace: Workspace,
        interval: str | None = None,
    ) -> None:
        self.raw_log = raw_log
        self.airings = airings
        self.workspace = workspace
        self.interval = interval
        self.sessions = SessionStore(workspace)
        self.interactions = InteractionStore(workspace)
        self.popularity = PopularityStore(workspace)
        self.coverage = PartitionedTable(
            workspace.spark, workspace.path("tables/coverage")
        )

    def start_matching(self) -> StreamingQuery:
        """Start a query that appends matched views to Parquet and quarantines malformed rows, partitioned by batch."""
        batch_state = LoopState()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            parsed_df = batch_state.advance(cleaning.parse_views(batch_df))
            matched_df = matching.filter_matched(self._labelled(parsed_df))
            for name, df in (
                ("matched", matched_df),
                ("unreadable", cleaning.filter_unreadable_rows(parsed_df)),
            ):
                df.write.mode("overwrite").parquet(
                    self.workspace.path(f"streamed/{name}/batch={batch_id}")
                )

        return self._start("matching", self.raw_log, write_batch)

    def matched_views(self) -> DataFrame:
        """Read all matched views written by `start_matching`."""
        return self.workspace.spark.read.parquet(
            self.workspace.path("streamed/matched")
        ).select(*MATCHED_COLUMNS)

    def unreadable_views(self) -> DataFrame:
        """Read all rows quarantined by `start_matching`, including the `batch` partition column."""
        return self.workspace.spark.read.parquet(
            self.workspace.path("streamed/unreadable")
        )

    def start_sessions(self) -> StreamingQuery:
        """Start streaming upserts into the `sessions` table."""
        return self._start_upserts("sessions", self.sessions)

    def start_interactions(self) -> StreamingQuery:
        """Start streaming upserts into the `interactions` table."""
        return self._start_upserts("interactions", self.interactions)

    def start_popularity(self) -> StreamingQuery:
        """Start streaming upserts into the `popularity` table."""
        return self._start_upserts("popularity", self.popularity)

    def start_coverage(self) -> StreamingQuery:
        """Start streaming upserts into the `coverage` table. Each batch rewrites only the affected month partitions."""
        batch_state = LoopState()

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            month = F.year("day") * 100 + F.month("day")
            self.coverage.upsert(
                batch_state.advance(batch_df), ["day", VIEW_CHANNEL], month
            )

        labelled_df = self._labelled(cleaning.parse_views(self.raw_log))
        daily_coverage_df = matching.coverage(
            labelled_df, [F.to_date(START).alias("day"), VIEW_CHANNEL]
        )
        return self._start("coverage", daily_coverage_df, upsert_batch, "update")

    @cached_property
    def _index(self) -> AsOfIndex:
        return matching.index_airings(self.airings).for_many_lookups()

    def _labelled(self, parsed_df: DataFrame) -> DataFrame:
        return matching.label_views(cleaning.clean_views(parsed_df), self._index)

    def _start_upserts(
        self, name: str, store: SessionStore | InteractionStore | PopularityStore
    ) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            store.upsert(
                batch_id,
                matching.filter_matched(self._labelled(cleaning.parse_views(batch_df))),
            )

        return self._start(name, self.raw_log, upsert_batch)

    def _start(
        self,
        name: str,
        stream_df: DataFrame,
        sink: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        checkpoint = self.workspace.path(f"checkpoints/{name}")
        query_id_path = self.workspace.path(f"tables/_{name}.json")
        previous_query = files.read_json(self.workspace.spark, query_id_path)
        if previous_query not in (
            None,
            files.read_json(
                self.workspace.spark, files.join_path(checkpoint, "metadata")
            ),
        ):
            raise LostCheckpointError(
                f"Restore {checkpoint}, or start the job {name!r} in a new workspace"
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(sink)
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", checkpoint).start()
        files.write_json(self.workspace.spark, query_id_path, {"id": query.id})
        return query
