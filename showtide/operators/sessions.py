"""Sessionization of views, and the train/validation split by week."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtide.columns import (
    DURATION,
    END,
    SESSION,
    SHOW,
    START,
    USER,
    VIEW_CHANNEL,
    VIEW_ORDER,
)
from showtide.functions.times import epoch_seconds
from showtide.operators.ordering import (
    BLOCK,
    range_partition_for_window,
    create_local_table,
)
from showtide.settings import Calendar, WeekRange
from showtide.sources.scratch import materialize

# Session timeout: a longer gap between the start times of consecutive views begins a new session.
SESSION_GAP_SECONDS = 45 * 60

TRAIN = "train"
VALIDATION = "val"


class Sessions(NamedTuple):
    """The sessionized views, the number of session ids, and the scratch table backing the views."""

    views: DataFrame
    total: int
    stored: DataFrame


def sessionize(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, split_users: bool = True
) -> DataFrame:
    """Return only the sessionized views from `build_sessions`."""
    return build_sessions(views, gap_seconds, split_users).views


def build_sessions(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, split_users: bool = True
) -> Sessions:
    """Add `time_gap`, the seconds since the user's previous view started, and `session_id`.

    Session ids start at 0 and are ordered by user and then time. Both columns are null for views without a user. With
    `split_users=False` only timeouts increment the id, so a user's first session shares it with the previous session.

    The windows are partitioned by evenly sized range blocks of the sorted views rather than by user, so a heavily
    skewed user is spread over many tasks. Only the first row of each block depends on another block.
    """
    block_window = Window.partitionBy(BLOCK).orderBy(USER, *VIEW_ORDER)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    time_gap = (F.col(START) - F.lag(START).over(block_window)).cast("long")
    with_gaps = range_partition_for_window(views, [USER, *VIEW_ORDER]).withColumns(
        {
            "time_gap": F.when(F.lag(USER).over(block_window) == F.col(USER), time_gap),
            "_head": F.lag(BLOCK).over(block_window).isNull(),
            "_tail": F.lead(BLOCK).over(block_window).isNull(),
        }
    )
    split_on_new_user = F.col(USER).isNotNull() & F.lit(split_users)
    is_new_session = ~F.col("_head") & F.coalesce(
        F.col("time_gap") > gap_seconds, split_on_new_user
    )
    block_sessions = materialize(
        with_gaps.withColumn("_opened", F.count_if(is_new_session).over(running_window))
    )

    boundaries, num_sessions = _resolve_block_boundaries(
        block_sessions, gap_seconds, split_users
    )
    sessionized = block_sessions.join(F.broadcast(boundaries), BLOCK).select(
        *views.columns,
        F.when(F.col("_head"), F.col("_head_gap"))
        .otherwise(F.col("time_gap"))
        .alias("time_gap"),
        F.when(
            F.col(USER).isNotNull(), F.col("_head_session") + F.col("_opened")
        ).alias(SESSION),
    )
    return Sessions(sessionized, num_sessions, block_sessions)


def in_weeks(weeks: WeekRange) -> Column:
    """Return a predicate for views that start in the given ISO weeks of any year."""
    return F.weekofyear(START).between(*weeks)


def split_by_week(
    views: DataFrame, calendar: Calendar = Calendar(), any_year: bool = True
) -> DataFrame:
    """Add `week` and `split`, and drop the views that belong to neither split.

    Week numbers match in every year by default. Set `any_year=False` to match only `calendar.year`.
    """
    if not any_year:
        views = views.filter(F.extract(F.lit("yearofweek"), START) == calendar.year)
    split = F.when(in_weeks(calendar.train), TRAIN).when(
        in_weeks(calendar.validation), VALIDATION
    )
    return views.withColumns({"week": F.weekofyear(START), "split": split}).filter(
        F.col("split").isNotNull()
    )


def summarize_sessions(views: DataFrame) -> DataFrame:
    """Aggregate the time span, counts and watch time of each session. `views` must have a `split` column."""
    sessions = views.filter(F.col(SESSION).isNotNull()).groupBy(SESSION, USER)
    return sessions.agg(
        F.min(START).alias("session_start"),
        F.max(END).alias("session_end"),
        F.count("*").alias("views"),
        F.count_distinct(SHOW).alias("shows"),
        F.count_distinct(VIEW_CHANNEL).alias("channels"),
        F.try_sum(DURATION).alias("watched_seconds"),
        (
            F.bool_or(F.col("split") == TRAIN) & F.bool_or(F.col("split") == VALIDATION)
        ).alias("crosses_split"),
    )


def weekly_reach(views: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Compute exact view counts and approximate distinct user and session counts per week and show.

    The estimates use fixed-size HyperLogLog sketches that are merged before the shuffle. Their relative standard
    error is 1.04 / sqrt(2 ** `sketch_bits`), about 1 percent by default.
    """

    def approx_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_bits))

    return views.groupBy("week", SHOW).agg(
        F.count("*").alias("views"),
        approx_distinct(USER).alias("users"),
        approx_distinct(SESSION).alias("sessions"),
    )


def build_partial_sessions(
    views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate views to one row per user and time bucket, in the schema that `merge_sessions` expects.

    A bucket is `gap_seconds` long, so its views always belong to the same session. Each user has at most one row
    per bucket, regardless of view count.
    """
    time_bucket = F.floor(epoch_seconds(START) / gap_seconds).alias("_slot")
    buckets = views.filter(F.col(USER).isNotNull()).groupBy(USER, time_bucket)
    return buckets.agg(
        F.min(START).alias("session_start"),
        F.max(START).alias("last_start"),
        F.count("*").alias("views"),
        F.try_sum(DURATION).alias("watched_seconds"),
    ).drop("_slot")


def merge_sessions(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each user's full or partial sessions that overlap or are within `gap_seconds` of each other."""
    user_window = Window.partitionBy(USER).orderBy("session_start")
    prev_last_start = F.max("last_start").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "_opens", (F.col("session_start") - prev_last_start).cast("long") > gap_seconds
    )
    sessions = flagged.withColumn(
        "_session", F.count_if("_opens").over(user_window)
    ).groupBy(USER, "_session")
    return sessions.agg(
        F.min("session_start").alias("session_start"),
        F.max("last_start").alias("last_start"),
        F.sum("views").alias("views"),
        F.try_sum("watched_seconds").alias("watched_seconds"),
    ).drop("_session")


def _resolve_block_boundaries(
    block_sessions: DataFrame, gap_seconds: int, split_users: bool
) -> tuple[DataFrame, int]:
    """Return the time gap and session id of each block's first row, and the total number of sessions.

    Only the first and last row of each block are collected to the driver.
    """
    boundary_views = block_sessions.filter("_head OR _tail").withColumn(
        "_second", epoch_seconds(START)
    )
    rows = boundary_views.select(
        BLOCK, USER, "_second", "_head", "_tail", "_opened"
    ).collect()
    first_rows, last_rows = (
        {row[BLOCK]: row for row in rows if row[flag]} for flag in ("_head", "_tail")
    )
    boundaries, prev_row = [], None
    session_id = -1 if split_users else 0
    for block, first_row in sorted(first_rows.items()):
        gap = None
        if (
            first_row[USER] is not None
            and prev_row is not None
            and prev_row[USER] == first_row[USER]
        ):
            gap = first_row["_second"] - prev_row["_second"]
            session_id += gap > gap_seconds
        elif first_row[USER] is not None and split_users:
            session_id += 1
        boundaries.append((block, gap, session_id))
        prev_row = last_rows[block]
        session_id += prev_row["_opened"]
    return (
        create_local_table(
            block_sessions.sparkSession,
            boundaries,
            f"{BLOCK} int, _head_gap long, _head_session long",
        ),
        session_id + 1,
    )
