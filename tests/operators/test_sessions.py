"""Tests for sessionization, the train/validation split by week and session sequences."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from showtide.operators import markov, ordering, sequences, sessions
from tests.support import rows
from tests.support.comparison import to_tuples
from tests.support.rows import at

pytestmark = pytest.mark.usefixtures("separate_partitions")


@pytest.mark.parametrize(
    "split_users, numbers",
    [(True, [0, 0, 1, 2, 3, None]), (False, [0, 0, 1, 1, 2, None])],
)
def test_gap_must_exceed_45_minutes_to_start_new_session(spark, split_users, numbers):
    starts = [
        (1, "10:00:00"),
        (1, "10:45:00"),
        (1, "11:30:01"),
        (2, "09:00:00"),
        (2, "12:00:00"),
        (None, "10:00:00"),
    ]
    views = rows.matched(
        spark,
        [
            (user, index, at(time_of_day))
            for index, (user, time_of_day) in enumerate(starts)
        ],
    )
    sessionized = (
        sessions.sessionize(views, split_users=split_users)
        .toArrow()
        .sort_by("tv_show_id")
    )
    assert sessionized["time_gap"].to_pylist() == [None, 2700, 2701, None, 10800, None]
    assert sessionized["session_id"].to_pylist() == numbers


def test_session_ids_continue_across_partitions_for_skewed_user(spark):
    gaps = random.Random(2).choices([0, 60, 2700, 2701, 9000], k=400)
    starts = [
        at("00:00") + timedelta(seconds=offset)
        for offset in accumulate(gaps, initial=0)
    ]
    views = rows.matched(
        spark,
        [
            (1, 5, at("10:00")),
            *((2, 5, start) for start in starts),
            (3, 5, at("10:00")),
        ],
    )
    expected_ids = list(accumulate((gap > 2700 for gap in gaps), initial=1))
    sessionized = sorted(
        to_tuples(
            sessions.sessionize(views.repartition(5)),
            "user_id",
            "start_time_view",
            "session_id",
        )
    )
    assert [session for *_, session in sessionized] == [
        0,
        *expected_ids,
        expected_ids[-1] + 1,
    ]


def test_weeks_are_split_at_monday_midnight(spark):
    expected_splits = {
        "03-08": None,
        "03-09": "train",
        "06-14": "train",
        "06-15": "val",
        "07-26": "val",
        "07-27": None,
    }
    views = rows.matched(
        spark,
        [
            (1, index, at("00:00", f"2020-{day}"))
            for index, day in enumerate(expected_splits)
        ],
    )
    splits = dict(to_tuples(sessions.split_by_week(views), "tv_show_id", "split"))
    assert [splits.get(index) for index in range(len(expected_splits))] == list(
        expected_splits.values()
    )


def test_split_by_week_can_exclude_other_years(spark):
    views = rows.matched(
        spark, [(1, year, at("10:00", f"{year}-04-03")) for year in (2020, 2021)]
    )
    assert to_tuples(sessions.split_by_week(views), "tv_show_id") == [(2020,), (2021,)]
    assert to_tuples(sessions.split_by_week(views, any_year=False), "tv_show_id") == [
        (2020,)
    ]


def test_range_partition_spreads_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(0, 8000, 1, 8).selectExpr("if(id % 2 = 0, -1, id) AS key")
    partition_sizes = (
        ordering.range_partition(skewed_df, ["key"]).groupBy(ordering.BLOCK).count()
    )
    assert max(count for _, count in to_tuples(partition_sizes)) < 2000


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    df = spark.range(100).withColumn("kind", F.col("id") % 3).repartition(4)
    numbered = ordering.number_rows(df, ["id"], "number", per=["kind"])
    assert sorted(to_tuples(numbered, "id", "number")) == [
        (key, key // 3) for key in range(100)
    ]
    totals = ordering.running_total(df, ["id"], "id", "before")
    assert sorted(to_tuples(totals, "id", "before")) == [
        (key, sum(range(key))) for key in range(100)
    ]


def make_sessions_df(spark, *shows_per_session: list[int]):
    """Build one session per list of shows, using the list's index as both the user ID and the session ID."""
    records = [
        (user, show, at("00:00") + timedelta(minutes=position))
        for user, shows in enumerate(shows_per_session)
        for position, show in enumerate(shows)
    ]
    return rows.matched(spark, records).withColumn("session_id", F.col("user_id"))


@pytest.mark.parametrize("stretch", [7, 1000])
def test_sequences_are_independent_of_chunk_size(spark, monkeypatch, stretch):
    monkeypatch.setattr(sequences, "VIEWS_PER_STRETCH", stretch)
    histories = [[4], random.Random(3).choices(range(9), k=40), [1, 2]]
    views = make_sessions_df(spark, *histories)
    assert sorted(
        to_tuples(sequences.user_histories(views), "user_id", "shows")
    ) == list(enumerate(histories))

    examples = sequences.build_next_show_examples(views, max_length=5)
    assert sorted(
        to_tuples(examples, "session_id", "position", "prefix", "next_show_id")
    ) == [
        (session, position + 1, shows[:position][-5:], shows[position])
        for session, shows in enumerate(histories)
        for position in range(1, len(shows))
    ]
    assert sorted(
        to_tuples(sequences.build_sequence_windows(views, "user_id", 6, overlap=1))
    ) == [
        (user, window_index, shows[:end][-7:])
        for user, shows in enumerate(histories)
        for window_index, end in enumerate(range(len(shows), 0, -6))
    ]


def test_markov_backs_off_from_second_order_to_first_order(spark):
    views = make_sessions_df(spark, [1, 2, 3], [2, 4], [1, 2], [5, 2])
    recommendations = markov.recommend(views, markov.estimate_transitions(views))
    expected = [(2, 3, 1, 2), (3, 3, 1, 1), (3, 4, 2, 1)]
    assert (
        sorted(
            to_tuples(recommendations, "user_id", "tv_show_id", "rank", "markov_order")
        )
        == expected
    )
