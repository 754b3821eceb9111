"""Builders for small test DataFrames of views, airings and interactions."""

import csv
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from showtide.operators.ordering import create_local_table

LOGGED_SECONDS = 600

_TIME_COLUMNS_DDL = (
    "start_time_view timestamp_ntz, end_time_view timestamp_ntz, duration_view long"
)


def at(time_of_day: str, day: str = "2020-04-03") -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def views(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of cleaned views from (user, channel, start, end) tuples."""
    return create_local_table(
        spark,
        [(*row, LOGGED_SECONDS) for row in rows],
        f"user_id long, vsetv_id long, {_TIME_COLUMNS_DDL}",
    )


def airings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of cleaned airings from (channel, show, start, end) tuples."""
    records = [
        (channel, show, start, int((end - start).total_seconds()), end)
        for channel, show, start, end in rows
    ]
    schema = "channel_id long, tv_show_id long, start_time timestamp_ntz, duration_prog long, prog_end timestamp_ntz"
    return create_local_table(spark, records, schema)


def matched(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build three-minute matched views from (user, show, start) tuples, using the show ID as the channel ID."""
    records = [
        (user, show, show, start, start + timedelta(minutes=3), 180)
        for user, show, start in rows
    ]
    return create_local_table(
        spark,
        records,
        f"user_id long, tv_show_id long, vsetv_id long, {_TIME_COLUMNS_DDL}",
    )


def matrix(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """Build interactions from a dense weight matrix, using row and column indices as user and show IDs."""
    records = [
        (user, show, weight, int(weight) + 1)
        for (user, show), weight in np.ndenumerate(weights)
        if weight
    ]
    return create_local_table(
        spark, records, "user_id long, tv_show_id long, weight double, views long"
    )


def vectors(
    spark: SparkSession, id_col: str, values: np.ndarray | Mapping[int, Sequence[float]]
) -> DataFrame:
    """Build a vector DataFrame from an ID-to-vector mapping, or from a matrix using row indices as IDs."""
    pairs = (
        values.items() if isinstance(values, Mapping) else enumerate(values.tolist())
    )
    return create_local_table(spark, list(pairs), f"{id_col} long, vec array<double>")


def skewed_weights(users: int = 40, shows: int = 25) -> np.ndarray:
    """Generate random weights where the first user has watched every show and every user has watched the first show."""
    rng = np.random.default_rng(3)
    watched = rng.random((users, shows)) < 0.2
    watched[0] = watched[:, 0] = True
    return watched * rng.uniform(0.5, 4, (users, shows))


def write_csv(path: Path, header: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header.split(","), *rows])
