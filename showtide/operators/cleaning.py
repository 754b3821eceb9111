"""Parse and clean raw log and schedule rows into typed views and airings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import (
    CHANNEL,
    DURATION,
    END,
    SHOW,
    START,
    USER,
    VIEW_CHANNEL,
    VIEW_COLUMNS,
)
from showtide.functions.projections import with_pushdown_barrier
from showtide.functions.times import add_seconds, parse_time

# Shorter views are treated as channel surfing.
MIN_VIEW_SECONDS = 180

# The show id that the schedules use for filler between shows.
FILLER_SHOW = 0


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def parse_views(raw: DataFrame) -> DataFrame:
    """Parse the timestamps of raw log rows and standardise the column names.

    `unreadable` holds both raw timestamp strings if either fails to parse, and is null otherwise.
    """
    parsed = _with_parsed_times(raw, {START: "start_time", END: "stop_time"})
    return parsed.select(
        USER, VIEW_CHANNEL, START, END, F.col("duraton").alias(DURATION), "unreadable"
    )


def parse_airings(raw: DataFrame) -> DataFrame:
    """Parse each schedule row's start time and derive its end time. `unreadable` is as in `parse_views`."""
    return _with_parsed_times(raw, {"parsed_start": "start_time"}).select(
        CHANNEL,
        SHOW,
        F.col("parsed_start").alias("start_time"),
        F.col("duration").alias("duration_prog"),
        add_seconds("parsed_start", "duration").alias("prog_end"),
        "unreadable",
    )


def filter_unreadable_rows(parsed: DataFrame) -> DataFrame:
    """Return the views or airings with unparseable timestamps, to quarantine for inspection."""
    return parsed.filter(F.col("unreadable").isNotNull())


def clean_views(parsed: DataFrame, min_seconds: int = MIN_VIEW_SECONDS) -> DataFrame:
    """Keep views with valid timestamps and a logged duration (not stop minus start) of at least `min_seconds`."""
    has_valid_times = F.col(START).isNotNull() & F.col(END).isNotNull()
    return parsed.filter(has_valid_times & (F.col(DURATION) >= min_seconds)).select(
        *VIEW_COLUMNS
    )


def clean_airings(parsed: DataFrame) -> DataFrame:
    """Drop incomplete and filler airings. Duplicates and zero or negative durations are kept."""
    is_complete = (
        F.col(CHANNEL).isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("duration_prog").isNotNull()
    )
    return parsed.filter(is_complete & (F.col(SHOW) != FILLER_SHOW)).drop("unreadable")


def _with_parsed_times(raw: DataFrame, time_cols: dict[str, str]) -> DataFrame:
    """Add parsed timestamp columns and `unreadable`. `time_cols` maps each output column to its source column."""
    times = with_pushdown_barrier(
        **{name: parse_time(source_col) for name, source_col in time_cols.items()}
    )
    parse_failed = reduce(
        lambda acc, is_null: acc | is_null, [F.col(name).isNull() for name in time_cols]
    )
    return raw.select("*", times).withColumn(
        "unreadable", F.when(parse_failed, F.struct(*time_cols.values()))
    )
