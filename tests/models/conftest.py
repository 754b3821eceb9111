"""Fixtures providing a small feature table and a helper to inspect shuffles in physical plans."""

import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from showtide.sources.scratch import materialize


@pytest.fixture
def shuffled_columns(
    spark: SparkSession, capsys
) -> Iterator[Callable[[DataFrame], set[str]]]:
    """Yield a function that returns the columns a DataFrame shuffles, with automatic broadcast joins disabled."""

    def get_shuffled_columns(df: DataFrame) -> set[str]:
        df.explain("formatted")
        return set(
            re.findall(
                r"(\w+)#",
                " ".join(re.findall(r"\) Exchange\n(.*)", capsys.readouterr().out)),
            )
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield get_shuffled_columns
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def pooled(spark: SparkSession) -> DataFrame:
    """Return features for 200 users with two candidates each. Show 0 is a candidate for every user."""
    return materialize(
        spark.range(400).selectExpr(
            "id DIV 2 AS user_id",
            "id % 2 * (1 + id % 5) AS tv_show_id",
            *(
                f"id / 400 AS {name}"
                for name in (
                    "pool_score",
                    "hour_sin",
                    "hour_cos",
                    "near_airtime",
                    "recency",
                )
            ),
            *(
                f"int(id % 3) AS {name}"
                for name in ("channel_id", "day_of_week", "category_idx")
            ),
            "array(int(id % 4)) AS genre_idx",
        )
    )
