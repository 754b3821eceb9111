"""Attribution of channel views to the shows that were on air."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtide.columns import (
    CHANNEL,
    END,
    MATCHED_COLUMNS,
    SHOW,
    START,
    VIEW_CHANNEL,
    VIEW_COLUMNS,
)
from showtide.functions.projections import with_pushdown_barrier
from showtide.functions.times import epoch_seconds, from_epoch_seconds
from showtide.operators.timeline import AsOfIndex, Intervals, overlap_join
from showtide.settings import COVERAGE_TARGET


def index_airings(airings: DataFrame) -> AsOfIndex:
    """Build an as-of index of cleaned airings. Start time ties go to the longest airing, then the lowest show id."""
    with_epoch = airings.withColumn("begin", epoch_seconds("start_time"))
    airing = F.struct((-epoch_seconds("prog_end")).alias("negated_end"), SHOW, "begin")
    return AsOfIndex.build(with_epoch, CHANNEL, F.col("begin"), airing)


def lookup_boundary_airings(views: DataFrame, index: AsOfIndex) -> DataFrame:
    """Add the channel's latest airing as of each view's start and end time, with no lookback limit."""
    return _with_boundary_airings(views, index).select(
        *views.columns,
        F.col(f"at_start.{SHOW}").alias("start_show_id"),
        from_epoch_seconds(F.col("at_start.begin")).alias("start_airing_time"),
        F.col(f"at_end.{SHOW}").alias("end_show_id"),
        from_epoch_seconds(F.col("at_end.begin")).alias("end_airing_time"),
    )


def label_views(views: DataFrame, index: AsOfIndex) -> DataFrame:
    """Label each view with its attributed show, or null if unmatched. Supports streaming DataFrames.

    Compares the airings at the view's start and end and picks the larger overlap. Ties go to the start airing.
    """
    start_sql = _overlap_seconds_sql("at_start")
    end_sql = _overlap_seconds_sql("at_end")
    show = f"CASE WHEN {end_sql} > {start_sql} THEN at_end.{SHOW} WHEN {start_sql} > 0 THEN at_start.{SHOW} END"
    return _with_boundary_airings(views, index).select(
        *views.columns, with_pushdown_barrier(**{SHOW: F.expr(show)})
    )


def filter_matched(labelled_views: DataFrame) -> DataFrame:
    """Filter the output of `label_views` to the views that matched a show."""
    return labelled_views.filter(F.col(SHOW).isNotNull()).select(*MATCHED_COLUMNS)


def match_views(views: DataFrame, airings: DataFrame) -> DataFrame:
    """Return the views that `label_views` matches to a show. A view's full duration is attributed to that show."""
    return filter_matched(label_views(views, index_airings(airings)))


def join_overlapping_airings(views: DataFrame, airings: DataFrame) -> DataFrame:
    """Join each view to the distinct airings it overlaps, with the overlap in seconds in `overlap_s`."""
    time_cols = F.col("start_time").alias("airing_start"), F.col("prog_end").alias(
        "airing_end"
    )
    distinct_airings = airings.select(CHANNEL, SHOW, *time_cols).distinct()
    view_intervals = Intervals(
        views, VIEW_CHANNEL, epoch_seconds(START), epoch_seconds(END)
    )
    airing_intervals = Intervals(
        distinct_airings,
        CHANNEL,
        epoch_seconds("airing_start"),
        epoch_seconds("airing_end"),
    )
    return overlap_join(view_intervals, airing_intervals, "overlap_s").drop(CHANNEL)


def match_views_exact(views: DataFrame, airings: DataFrame) -> DataFrame:
    """Attribute each view to the airing with the largest overlap, which may be in the middle of a long view.

    Ties go to the earlier airing, then the longer one, then the lower show id. Views have no unique key, so duplicates
    within each input partition are counted, matched once and exploded back to their original count.
    """
    keys = [*VIEW_COLUMNS, "_input"]
    deduped = (
        views.withColumn("_input", F.spark_partition_id())
        .groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
    )
    sort_key = F.struct(
        (-F.col("overlap_s")).alias("negated_overlap"),
        "airing_start",
        -epoch_seconds("airing_end"),
        SHOW,
    )
    matches = (
        join_overlapping_airings(deduped, airings)
        .groupBy(*keys, "_copies")
        .agg(F.min(sort_key).alias("best"))
    )
    exploded = matches.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    flattened = exploded.withColumns(
        {SHOW: F.col(f"best.{SHOW}"), "overlap_s": -F.col("best.negated_overlap")}
    )
    return flattened.select(*MATCHED_COLUMNS, "overlap_s")


def coverage(
    labelled_views: DataFrame,
    per: Sequence[Column | str],
    target: float = COVERAGE_TARGET,
) -> DataFrame:
    """Compute the match rate of `label_views` output per group. Supports streaming DataFrames."""
    counts = labelled_views.groupBy(*per).agg(
        F.count("*").alias("views"), F.count(SHOW).alias("matched_views")
    )
    match_rate = F.col("matched_views") / F.col("views")
    return counts.withColumns(
        {"coverage": match_rate, "coverage_ok": match_rate > target}
    )


def channel_coverage(
    views: DataFrame, airings: DataFrame, target: float = COVERAGE_TARGET
) -> DataFrame:
    """Compute coverage per watched channel, with an airing count to distinguish missing schedules from poor ones."""
    view_coverage = coverage(
        label_views(views, index_airings(airings)), [VIEW_CHANNEL], target
    )
    airing_counts = airings.groupBy(F.col(CHANNEL).alias(VIEW_CHANNEL)).agg(
        F.count("*").alias("airings")
    )
    joined = view_coverage.join(airing_counts, VIEW_CHANNEL, "left").fillna(
        0, "airings"
    )
    return joined.select(
        VIEW_CHANNEL, "views", "matched_views", "airings", "coverage", "coverage_ok"
    )


def _with_boundary_airings(views: DataFrame, index: AsOfIndex) -> DataFrame:
    with_epoch = views.withColumns(
        {"_start": epoch_seconds(START), "_end": epoch_seconds(END)}
    )
    return index.look_up(with_epoch, VIEW_CHANNEL, at_start="_start", at_end="_end")


def _overlap_seconds_sql(airing_col: str) -> str:
    """Build SQL for a view's overlap with `airing_col` in seconds; 0 if they are disjoint or the airing is null."""
    overlap = (
        f"least(_end, -{airing_col}.negated_end) - greatest(_start, {airing_col}.begin)"
    )
    return f"if({airing_col} IS NULL, 0, greatest({overlap}, 0))"
