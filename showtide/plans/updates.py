"""Persistent tables that are updated incrementally in batches.

Each batch is identified by a name or a number. Updates are idempotent and atomic: an already applied batch is skipped
and an interrupted one commits nothing, so they are safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import CHANNEL, END, SHOW, START, USER, VIEW_CHANNEL, VIEW_COLUMNS
from showtide.functions.times import add_seconds, epoch_week
from showtide.operators import interactions, matching, popularity, sessions
from showtide.sources.partitioned import BatchId, PartitionedTable, distinct_partitions
from showtide.sources.scratch import materialize, release
from showtide.sources.stages import Workspace

# Compact when pending batches exceed this fraction of the data a merge would rewrite, or reach the batch limit.
MAX_WAITING_SHARE = 0.25
MAX_PENDING_BATCHES = 64


class MatchStore:
    """Matched views, partitioned by week and updated as new schedule exports arrive."""

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.table = PartitionedTable(workspace.spark, workspace.path("tables/matched"))

    def read(self) -> DataFrame:
        """Return the current matches, reflecting all exports ingested so far."""
        return self.table.read()

    def build(self, export_id: str, views: DataFrame, airings: DataFrame) -> None:
        """Match all views against the initial schedule export."""
        if not self.table.has_applied(export_id):
            self.table.replace(
                self.table.parts,
                matching.match_views(views, airings),
                epoch_week(START),
                export_id,
            )

    def take_in(
        self,
        export_id: str,
        views: DataFrame,
        known_airings: DataFrame,
        new_airings: DataFrame,
    ) -> DataFrame:
        """Insert, update or delete matches based on `new_airings`, and return the views whose show changed.

        An airing can only affect views on its channel that extend to or past its start time. Only those views are
        rematched, and only week partitions with a changed match are rewritten.
        """
        changes_stage = self.workspace.stage(f"match_changes/{export_id}")
        if self.table.has_applied(export_id):
            return changes_stage.read()

        by_channel = new_airings.groupBy(F.col(CHANNEL).alias("_channel"))
        min_starts = materialize(by_channel.agg(F.min("start_time").alias("_first")))
        is_affected = (F.col(VIEW_CHANNEL) == F.col("_channel")) & (
            F.greatest(START, END) >= F.col("_first")
        )
        index = matching.index_airings(known_airings.unionByName(new_airings))
        relabelled = materialize(
            matching.label_views(
                views.join(min_starts, is_affected, "left_semi"), index
            )
        )
        changed = changes_stage.write(
            _find_changed_matches(
                self.read().join(min_starts, is_affected, "left_semi"), relabelled
            )
        )

        weeks = distinct_partitions(changed, epoch_week(START))
        unaffected = self.table.read(weeks).join(min_starts, is_affected, "left_anti")
        rematched = matching.filter_matched(relabelled).filter(
            epoch_week(START).isin(weeks)
        )
        self.table.replace(
            weeks, unaffected.unionByName(rematched), epoch_week(START), export_id
        )
        release(min_starts, index.entries, relabelled)
        return changed


class InteractionStore:
    """A merge-on-read table of user-show interactions.

    A batch affects users across the whole table, so merging it immediately would require a full rewrite each time.
    Small batches are instead appended as pending partitions and merged on read. They are compacted once they
    exceed a quarter of the base table's size or reach the batch limit.
    """

    MERGED = 0

    def __init__(self, workspace: Workspace) -> None:
        self.table = PartitionedTable(
            workspace.spark, workspace.path("tables/interactions")
        )

    def read(self) -> DataFrame:
        """Return one row per user and show, aggregated over all applied batches."""
        df = self.table.read()
        return interactions.merge_interaction_totals(df) if self._waiting() else df

    def upsert(self, batch_id: BatchId, views: DataFrame) -> None:
        """Upsert a batch of matched views, updating existing user-show pairs and inserting new ones."""
        if self.table.has_applied(batch_id):
            return
        next_part = max(self.table.parts, default=-1) + 1
        self.table.replace(
            [], interactions.aggregate_interactions(views), next_part, batch_id
        )
        if _needs_compaction(self.table, self._waiting(), [self.MERGED]):
            self.merge()

    def merge(self) -> None:
        """Compact pending batches into the base partition."""
        if self._waiting():
            self.table.replace(self.table.parts, self.read(), self.MERGED)

    def _waiting(self) -> list[int]:
        return [part for part in self.table.parts if part != self.MERGED]


class SessionStore:
    """Current user sessions, partitioned by the week in which their last view started.

    Late-arriving rows would force rewrites of whole weeks, so batches are stored as partial sessions in pending
    partitions and merged on read, as in `InteractionStore`. Partial sessions cannot affect sessions that end more
    than the session gap before them, so earlier week partitions are pruned when looking for affected sessions.
    """

    # First pending partition ID, chosen to be greater than any week number.
    FIRST_WAITING = 1_000_000

    def __init__(
        self, workspace: Workspace, gap_seconds: int = sessions.SESSION_GAP_SECONDS
    ) -> None:
        self.table = PartitionedTable(
            workspace.spark, workspace.path("tables/sessions")
        )
        self.gap_seconds = gap_seconds

    def read(self) -> DataFrame:
        """Return one row per session across all applied batches, including sessions that are still open."""
        if not self._waiting():
            return self.table.read()
        pending, affected = self._changes()
        return self._with_changes(
            [part for part in self.table.parts if part < self.FIRST_WAITING],
            pending,
            affected,
        )

    def upsert(self, batch_id: BatchId, views: DataFrame) -> None:
        """Upsert a batch of matched views, replacing sessions they extend or merge. Views may be arbitrarily late."""
        if self.table.has_applied(batch_id):
            return
        next_part = self.FIRST_WAITING + len(self._waiting())
        self.table.replace(
            [],
            sessions.build_partial_sessions(views, self.gap_seconds),
            F.lit(next_part),
            batch_id,
        )
        weeks = distinct_partitions(
            self.table.read(self._waiting()), epoch_week("last_start")
        )
        if _needs_compaction(self.table, self._waiting(), weeks):
            self.merge()

    def merge(self) -> None:
        """Compact pending batches, rewriting only the week partitions with changed sessions."""
        if pending_parts := self._waiting():
            pending, affected = self._changes()
            affected = materialize(affected)
            weeks = distinct_partitions(
                pending.unionByName(affected), epoch_week("last_start")
            )
            self.table.replace(
                weeks + pending_parts,
                self._with_changes(weeks, pending, affected),
                epoch_week("last_start"),
            )
            release(affected)

    def _waiting(self) -> list[int]:
        return [part for part in self.table.parts if part >= self.FIRST_WAITING]

    def _changes(self) -> tuple[DataFrame, DataFrame]:
        """Return the pending partial sessions and the same users' stored sessions that may merge with them."""
        pending = self.table.read(self._waiting())
        time_bounds = pending.groupBy(F.col(USER).alias("_user")).agg(
            add_seconds(F.min("session_start"), F.lit(-self.gap_seconds)).alias(
                "_from"
            ),
            add_seconds(F.max("last_start"), F.lit(self.gap_seconds)).alias("_to"),
        )
        min_week = time_bounds.agg(F.min(epoch_week("_from"))).first()[0]
        recent_sessions = self.table.read(
            [part for part in self.table.parts if min_week <= part < self.FIRST_WAITING]
        )
        overlaps_bounds = F.expr(
            f"{USER} = _user AND last_start >= _from AND session_start <= _to"
        )
        return pending, recent_sessions.join(time_bounds, overlaps_bounds, "left_semi")

    def _with_changes(
        self, weeks: list[int], pending: DataFrame, affected: DataFrame
    ) -> DataFrame:
        unaffected = self.table.read(weeks).join(
            affected, [USER, "session_start"], "left_anti"
        )
        return sessions.merge_sessions(
            pending.unionByName(affected), self.gap_seconds
        ).unionByName(unaffected)


class PopularityStore:
    """View count and time-decayed score per show, as of the latest view across all shows."""

    def __init__(
        self, workspace: Workspace, decay_days: float = popularity.DECAY_DAYS
    ) -> None:
        self.table = PartitionedTable(
            workspace.spark, workspace.path("tables/popularity")
        )
        self.decay_days = decay_days

    def read(self) -> DataFrame:
        return popularity.current_popularity(self.table.read(), self.decay_days)

    def upsert(self, batch_id: BatchId, views: DataFrame) -> None:
        """Upsert a batch of matched views, which may be arbitrarily late. Shows without new views also decay."""
        if self.table.has_applied(batch_id):
            return
        batch_totals = materialize(popularity.daily_popularity(views, self.decay_days))
        totals = (
            batch_totals.unionByName(self.table.read())
            if self.table.exists
            else batch_totals
        )
        self.table.replace(
            [0], popularity.aged_popularity(totals, self.decay_days), F.lit(0), batch_id
        )
        release(batch_totals)


def _needs_compaction(
    table: PartitionedTable, pending: list[int], to_rewrite: list[int]
) -> bool:
    return (
        table.size(pending) > MAX_WAITING_SHARE * table.size(to_rewrite)
        or len(pending) >= MAX_PENDING_BATCHES
    )


def _find_changed_matches(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the views whose matched show changed, with the old and new show IDs.

    Duplicate views always match the same show, so the view columns serve as the join key. Wrapping them in a struct
    makes the join null-safe.
    """
    view_key = F.struct(*VIEW_COLUMNS).alias("view")
    old_matches = before.select(view_key, F.col(SHOW).alias("old_show_id")).distinct()
    joined = after.select(view_key, F.col(SHOW).alias("new_show_id")).join(
        old_matches, "view", "left"
    )
    return joined.filter("old_show_id IS DISTINCT FROM new_show_id").select(
        "view.*", "old_show_id", "new_show_id"
    )
