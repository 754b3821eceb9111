"""As-of and interval joins against keyed events, implemented as equi-joins.

Joining on the key alone would compare every probe with every event of its key and send a hot key to a single task.
Time is therefore binned into cells, and the join uses both key and cell. Each key has its own grid, sized to its
event count, so a hot key costs no more per probe than a sparse one. Grids affect performance, never results.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtide.functions.projections import with_pushdown_barrier
from showtide.operators.tiles import (
    broadcast_if_small,
    can_broadcast,
    shuffle_partitions,
    tiles_for,
)
from showtide.sources.scratch import BucketSpec, materialize

EVENTS_PER_CELL = 2

# Maximum number of cells that one row is exploded into.
MAX_CELLS = 2**20

# Estimated size of one entry in a join's hash table.
_ENTRY_BYTES = 64

_ENTRIES_PER_BUCKET = 250_000

# About twelve days. Event durations are capped at this value when computing their average.
_LONG_SECONDS = 2**20

_MAX_TIME = 2**62
_GRID_COLUMNS = ("_origin", "_width", "_cells")
_ENTRY_COLUMNS = ("_key", "_cell", "_from", "_until")

# True for exactly one entry per key.
_IS_LAST_ENTRY_SQL = f"_until = {_MAX_TIME} AND _cell = _cells - 1"


@dataclass(frozen=True)
class AsOfIndex:
    """Index for finding a key's most recently started event as of a given time, in seconds.

    An event is valid from its start until the key's next start, and is indexed under every cell of that interval.
    A key's validity intervals do not overlap, so the index has at most about two entries per event.
    """

    entries: DataFrame
    size: int
    keys: int
    stored_cells: DataFrame | None = None

    @classmethod
    def build(
        cls, events: DataFrame, key: str, start: Column, event: Column
    ) -> "AsOfIndex":
        """Index the value `event` by `key` and `start`, in seconds. Ties on `start` keep the lowest value.

        Start times are deduplicated before sorting, so each key sorts at most one row per second.
        """
        deduped_df = events.groupBy(F.col(key).alias("_key"), start.alias("_from")).agg(
            F.min(event).alias("_event")
        )
        key_window = Window.partitionBy("_key")
        until = (
            F.lead("_from", default=_MAX_TIME)
            .over(key_window.orderBy("_from"))
            .alias("_until")
        )
        stats = [
            stat.over(key_window).alias(name)
            for name, stat in _grid_stats("_from").items()
        ]
        intervals = _with_grid(
            deduped_df.select(
                "*", until, F.min("_from").over(key_window).alias("_first"), *stats
            )
        )
        entries = materialize(
            intervals.withColumn("_cell", _explode_cells("_from", "_until"))
        )
        return cls(
            entries,
            *entries.selectExpr("count(*)", f"count_if({_IS_LAST_ENTRY_SQL})").first(),
        )

    def for_many_lookups(self) -> "AsOfIndex":
        """Return an equivalent index, bucketed if it is too large to broadcast so that lookups do not shuffle it."""
        if can_broadcast(self.size * _ENTRY_BYTES):
            return self
        spark = self.entries.sparkSession
        bucket_cols = ("_key", "_cell")
        num_buckets = max(
            tiles_for(spark, self.size, _ENTRIES_PER_BUCKET), shuffle_partitions(spark)
        )
        cells = _group_by_cell(self._lent().repartition(num_buckets, *bucket_cols))
        return replace(
            self, stored_cells=materialize(cells, BucketSpec(num_buckets, bucket_cols))
        )

    def look_up(self, probes: DataFrame, key: str, **time_cols: str) -> DataFrame:
        """For each `name=column`, add column `name` with the key's latest event as of the time in `column`, or null.

        The key's last entry resolves times outside its range of start times and provides the grid for all others.
        """
        last_entries = (
            self.entries.filter(_IS_LAST_ENTRY_SQL)
            .withColumnRenamed("_key", key)
            .drop("_cell", "_until")
        )
        joined_df = probes.join(
            broadcast_if_small(last_entries, self.keys * 2 * _ENTRY_BYTES), key, "left"
        )
        last_event_exprs = [
            f"if({ts} >= _from, _event, NULL) AS {name}"
            for name, ts in time_cols.items()
        ]
        cell_exprs = [
            f"if(_first <= {ts} AND {ts} < _from, {_cell(ts)}, NULL) AS {ts}_cell"
            for ts in time_cols.values()
        ]
        result_df = joined_df.select(
            *probes.columns, *map(F.expr, last_event_exprs + cell_exprs)
        )
        if can_broadcast(self.size * _ENTRY_BYTES):
            for name, time_col in time_cols.items():
                result_df = _fill_from_entries(
                    result_df, F.broadcast(self.entries), key, name, time_col
                )
        else:
            result_df = self._answered_by_shuffle(result_df, key, time_cols)
        return result_df.select(*probes.columns, *time_cols)

    def _answered_by_shuffle(
        self, probes: DataFrame, key: str, time_cols: dict[str, str]
    ) -> DataFrame:
        """Resolve lookups with one shuffle join that covers the cell of a probe's first timestamp and the next cell.

        Only the few probes with a timestamp outside those cells need another shuffle.
        """
        cells = (
            _group_by_cell(self._lent())
            if self.stored_cells is None
            else self.stored_cells
        )
        (_, first_time_col), *remaining = time_cols.items()
        joined_df = _join_cell_entries(probes, cells, key, first_time_col)

        result_cols = {
            name: _lookup_in_cell(name, ts) for name, ts in time_cols.items()
        }
        # No part of the two filters below may be pushed past the shuffle, or each branch would get its own shuffle.
        result_cols |= {f"{ts}_cell": F.col(f"{ts}_cell") for _, ts in remaining}
        probes = joined_df.select(
            *probes.drop(*result_cols).columns, with_pushdown_barrier(**result_cols)
        )
        is_pending = " OR ".join(
            [
                "false",
                *(
                    f"({ts}_cell IS NOT NULL AND {name} IS NULL)"
                    for name, ts in remaining
                ),
            ]
        )
        pending_df = probes.filter(is_pending)
        for name, time_col in remaining:
            if self.stored_cells is None:
                pending_df = _fill_from_entries(
                    pending_df, self.entries, key, name, time_col
                )
            else:
                filled_df = _join_cell_entries(
                    pending_df, cells, key, time_col
                ).withColumn(name, _lookup_in_cell(name, time_col))
                pending_df = filled_df.select(*probes.columns)
        return probes.filter(f"NOT ({is_pending})").unionByName(pending_df)

    def _lent(self) -> DataFrame:
        """Return every entry under both its own cell and the preceding cell."""
        return self.entries.withColumn(
            "_cell", F.expr("explode(array(_cell - 1, _cell))")
        ).filter("_cell >= 0")


def _group_by_cell(entries: DataFrame) -> DataFrame:
    return entries.groupBy("_key", "_cell").agg(
        F.expr("collect_list(struct(_from, _until, _event)) AS _near")
    )


def _join_cell_entries(
    probes: DataFrame, cells: DataFrame, key: str, time_col: str
) -> DataFrame:
    return probes.join(
        cells, F.expr(f"{key} = _key AND {_salted_cell_sql(time_col)} = _cell"), "left"
    )


def _lookup_in_cell(name: str, ts: str) -> Column:
    return F.expr(
        f"coalesce({name}, get(filter(_near, e -> e._from <= {ts} AND {ts} < e._until), 0)._event)"
    )


def _fill_from_entries(
    probes: DataFrame, entries: DataFrame, key: str, name: str, time_col: str
) -> DataFrame:
    condition = f"{key} = _key AND {_salted_cell_sql(time_col)} = _cell AND _from <= {time_col} AND {time_col} < _until"
    joined_df = probes.join(
        entries.select(*_ENTRY_COLUMNS, "_event"), F.expr(condition), "left"
    )
    return joined_df.withColumn(name, F.coalesce(name, "_event")).select(
        *probes.columns
    )


def _salted_cell_sql(time_col: str) -> str:
    """Return SQL for the cell join key. Null cells are salted by time into unused negative ids to avoid a hot key."""
    return f"coalesce({time_col}_cell, -1 - pmod({time_col}, {MAX_CELLS}))"


@dataclass(frozen=True)
class Intervals:
    """Keyed rows that each cover the half-open interval [`start`, `end`), in seconds."""

    rows: DataFrame
    key: str
    start: Column
    end: Column

    def spans(self, start_col: str, end_col: str) -> DataFrame:
        """Return the rows with a positive duration, adding their bounds as `start_col` and `end_col`."""
        spans = self.rows.withColumns(
            {"_key": F.col(self.key), start_col: self.start, end_col: self.end}
        )
        return spans.filter(f"{start_col} < {end_col}")


def overlap_join(probes: Intervals, events: Intervals, name: str) -> DataFrame:
    """Return one row per overlapping probe and event of the same key, with the overlap in seconds in column `name`.

    Two intervals match in every cell they share, so pairs are deduplicated by keeping the cell where overlap starts.
    """
    probe_df = probes.spans("_start", "_end")
    event_df = materialize(events.spans("_from", "_until"))
    stats = [stat.alias(stat_name) for stat_name, stat in _grid_stats("_from").items()]

    # Cells shorter than the events would only replicate each event many times. The grids are based on estimates, so
    # they are materialized to give both sides of the join the same ones.
    avg_duration = F.expr(
        f"ceil(avg(least(_until - _from, {_LONG_SECONDS}))) AS _length"
    )
    grids = _with_grid(
        event_df.groupBy("_key").agg(*stats, avg_duration), least_width="_length"
    )
    grids = materialize(grids.drop("_length"))

    probe_df = probe_df.join(grids, "_key").withColumn(
        "_cell", _explode_cells("_start", "_end")
    )
    event_df = (
        event_df.join(grids, "_key")
        .withColumn("_cell", _explode_cells("_from", "_until"))
        .drop(*_GRID_COLUMNS)
    )
    start_sql = "greatest(_start, _from)"
    pairs = probe_df.join(event_df, ["_key", "_cell"]).withColumn(
        name, F.expr(f"least(_end, _until) - {start_sql}")
    )
    deduped_df = pairs.filter(f"{name} > 0 AND {_cell(start_sql)} = _cell")
    return deduped_df.select(*probes.rows.columns, *events.rows.columns, name)


def _grid_stats(start_col: str) -> dict[str, Column]:
    """Return aggregates for a key's event count and time range. The range uses percentiles to exclude outliers."""
    return {
        "_events": F.count("*"),
        "_period": F.expr(f"percentile_approx({start_col}, array(0.01, 0.99), 400)"),
    }


def _with_grid(stats_df: DataFrame, least_width: str = "1") -> DataFrame:
    """Replace the `_grid_stats` columns with a grid of equal-width cells. The first and last cells are unbounded."""
    span = "(_period[1] - _period[0])"
    target_cells = f"least(_events DIV {EVENTS_PER_CELL} + 1, {MAX_CELLS})"
    width = f"greatest({span} DIV {target_cells} + 1, {least_width})"

    # Pad both ends to cover the events that the percentiles excluded.
    margin = f"({span} DIV 50)"
    grid = {
        "_origin": f"_period[0] - {margin}",
        "_width": width,
        "_cells": f"({span} + 2 * {margin}) DIV {width} + 1",
    }
    return stats_df.withColumns({name: F.expr(sql) for name, sql in grid.items()}).drop(
        "_events", "_period"
    )


def _cell(time_sql: str) -> str:
    return f"least(greatest(({time_sql} - _origin) DIV _width, 0), _cells - 1)"


def _explode_cells(start_col: str, end_col: str) -> Column:
    """Explode the non-empty, half-open interval [`start_col`, `end_col`) into one row per cell."""
    return F.expr(f"explode(sequence({_cell(start_col)}, {_cell(f'{end_col} - 1')}))")
