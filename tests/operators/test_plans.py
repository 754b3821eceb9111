"""Test physical plan properties that affect performance on a cluster."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.operators import (
    cleaning,
    matching,
    ordering,
    pooling,
    sequences,
    sessions,
    tiles,
)
from showtide.operators.interactions import build_interaction_matrix
from showtide.queries.dataset import Dataset
from showtide.sources.scratch import BucketSpec, materialize
from tests.support import rows
from tests.support.comparison import assert_tables_equal, to_tuples
from tests.support.rows import at


@pytest.fixture(scope="module")
def data(spark, made_up_tables) -> Dataset:
    return Dataset(spark, made_up_tables)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_schedule_is_broadcast_only_below_size_threshold(data, plan_of, monkeypatch):
    index = matching.index_airings(data.airings)
    views_df = materialize(data.views)
    assert "hashpartitioning" not in plan_of(matching.label_views(views_df, index))
    monkeypatch.setattr(tiles, "BROADCAST_BYTES", 0)
    shuffle_plan = plan_of(matching.label_views(views_df, index))
    assert "Broadcast" not in shuffle_plan and "Cartesian" not in shuffle_plan


def test_large_schedule_shuffles_view_log_once_and_matches_broadcast_result(
    data, plan_of, monkeypatch
):
    index = matching.index_airings(data.airings)
    views_df = materialize(data.views)
    with_broadcast = matching.label_views(views_df, index).toArrow()
    monkeypatch.setattr(tiles, "BROADCAST_BYTES", 2000)
    shuffled_df = matching.label_views(views_df, index)
    assert_tables_equal(shuffled_df, with_broadcast)

    # Views that end hours later reuse the same exchange, and only those views need a second shuffle.
    plan = plan_of(shuffled_df)
    view_log_scan_ids = re.findall(r"\((\d+)\) Scan parquet.*\n.*user_id", plan)
    executed_scan_ids = re.findall(
        r"Scan parquet +\((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    assert sum(scan_id in view_log_scan_ids for scan_id in executed_scan_ids) == 1


@pytest.mark.usefixtures("plan_of", "separate_partitions")
@pytest.mark.parametrize(
    "channel, year", [(1, 2021), (1, 2019), (2, 2020), (None, 2020)]
)
def test_views_outside_schedule_do_not_create_hot_key(
    spark, monkeypatch, channel, year
):
    day = f"{year}-04-03"
    offsets = [timedelta(minutes=minute) for minute in range(800)]
    airing_rows = [
        (1, 5, at("00:00") + offset, at("00:01") + offset) for offset in offsets
    ]
    views_df = rows.views(
        spark,
        [
            (7, channel, at("00:00", day) + offset, at("00:05", day) + offset)
            for offset in offsets
        ],
    )
    monkeypatch.setattr(tiles, "BROADCAST_BYTES", 2000)
    labelled_df = matching.label_views(
        views_df, matching.index_airings(rows.airings(spark, airing_rows))
    )
    assert (
        max(
            count
            for _, count in to_tuples(
                labelled_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 200
    )


def test_views_are_shuffled_once_for_sessionization(data, plan_of):
    partitioned_df = ordering.range_partition_for_window(
        materialize(data.matched), ["user_id", "start_time_view"]
    )
    assert len(re.findall(r"\) Exchange", plan_of(partitioned_df))) == 1
    sizes = [
        count for _, count in to_tuples(partitioned_df.groupBy(ordering.BLOCK).count())
    ]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)


def test_identically_bucketed_tables_join_without_shuffle(spark, plan_of):
    left_df, right_df = (
        materialize(spark.range(100), BucketSpec(4, "id")) for _ in range(2)
    )
    assert (
        "Exchange" not in plan_of(left_df.join(right_df, "id"))
        and left_df.join(right_df, "id").count() == 100
    )


def test_sessions_and_sequences_avoid_single_partition_exchange(data, plan_of):
    for result_df in (
        sessions.summarize_sessions(data.split_sessions),
        sequences.build_next_show_examples(data.train_sessions),
    ):
        assert "SinglePartition" not in plan_of(result_df)


def test_top_k_limit_is_applied_before_shuffle(data, plan_of):
    plan = plan_of(pooling.top_k_per_source(data.feed, 5))
    assert "row_number(), 5, Partial" in plan and "score" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(data, plan_of):
    views_df = cleaning.clean_views(cleaning.parse_views(data.table("view_log")))
    assert "GreaterThanOrEqual(duraton,180)" in plan_of(views_df)
    read_schema = (
        "ReadSchema: struct<user_id:bigint,tv_show_id:bigint,duration_view:bigint>"
    )
    assert read_schema in plan_of(build_interaction_matrix(materialize(data.train)))
