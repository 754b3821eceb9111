"""Test view-to-show attribution on a worked example and against brute force."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from showtide.operators import matching, tiles
from tests.support import rows
from tests.support.comparison import to_tuples
from tests.support.rows import at

MORNING_SCHEDULE = [
    (10, "10:00", "10:30"),
    (20, "10:30", "11:30"),
    (30, "11:30", "12:00"),
    (40, "12:30", "13:00"),
]

# (channel, view start, view end, expected show by endpoint matching, expected show by largest overall overlap)
CASES = {
    "starts with the airing": (1, "10:00", "10:10", 10, 10),
    "the larger overlap wins": (1, "10:25", "10:50", 20, 20),
    "a tie goes to the start": (1, "10:20", "10:40", 10, 10),
    "the best airing lies in the middle": (1, "10:20", "11:35", 10, 20),
    "ends as the next airing starts": (1, "10:20", "11:30", 10, 20),
    "lies in a gap": (1, "12:05", "12:20", None, None),
    "starts before the first airing": (1, "09:50", "10:05", 10, 10),
    "only touches an airing": (1, "09:00", "10:00", None, None),
    "ends before it starts": (1, "10:20", "10:10", None, None),
    "has no schedule": (2, "10:00", "10:10", None, None),
    "has no channel": (None, "10:00", "10:10", None, None),
}


def test_endpoint_and_exact_matching_return_expected_shows(spark):
    airings_df = rows.airings(
        spark, [(1, show, at(start), at(end)) for show, start, end in MORNING_SCHEDULE]
    )
    views_df = rows.views(
        spark,
        [
            (user, case[0], at(case[1]), at(case[2]))
            for user, case in enumerate(CASES.values())
        ],
    )
    endpoint_matches = dict(
        to_tuples(matching.match_views(views_df, airings_df), "user_id", "tv_show_id")
    )
    exact_matches = dict(
        to_tuples(
            matching.match_views_exact(views_df, airings_df), "user_id", "tv_show_id"
        )
    )
    actual = {
        name: (endpoint_matches.get(user), exact_matches.get(user))
        for user, name in enumerate(CASES)
    }
    assert actual == {name: case[3:] for name, case in CASES.items()}


def random_intervals(rng: random.Random, count: int) -> list[tuple]:
    """Generate intervals of widely varying length, skewed towards one channel.

    A third are duplicates, and two are outliers centuries away from the rest.
    """
    starts = [
        at("00:00") + timedelta(minutes=rng.randrange(3000)) for _ in range(count)
    ]
    starts += [datetime(1800, 1, 1), datetime(9000, 1, 1)]
    durations = [
        timedelta(minutes=minutes) for minutes in (-5, 0, 3, 10, 10, 30, 90, 4000)
    ]
    intervals = [
        (rng.choice([1, 1, 1, 2, 3]), start, start + rng.choice(durations))
        for start in starts
    ]
    return intervals + [intervals[0]] * (count // 2)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_airing_lookups_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tiles, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    airing_rows = [
        (channel, rng.randrange(1, 9), start, end)
        for channel, start, end in random_intervals(rng, 300)
    ]
    view_rows = [(7, *interval) for interval in random_intervals(rng, 200)]
    views_df = rows.views(spark, view_rows).repartition(3)
    airings_df = rows.airings(spark, airing_rows)

    def get_airing_as_of(channel: int, timestamp: datetime) -> tuple:
        candidates = [
            (start, end, -show)
            for airing_channel, show, start, end in airing_rows
            if airing_channel == channel and start <= timestamp
        ]
        return (-max(candidates)[2], max(candidates)[0]) if candidates else (None, None)

    actual_df = matching.lookup_boundary_airings(
        views_df, matching.index_airings(airings_df)
    )
    expected = [
        (
            *view,
            rows.LOGGED_SECONDS,
            *get_airing_as_of(view[1], view[2]),
            *get_airing_as_of(view[1], view[3]),
        )
        for view in view_rows
    ]
    assert Counter(to_tuples(actual_df)) == Counter(expected)

    expected_overlaps = [
        (*view, rows.LOGGED_SECONDS, show, start, end, overlap_seconds)
        for view in view_rows
        for channel, show, start, end in set(airing_rows)
        if channel == view[1]
        and (
            overlap_seconds := (min(end, view[3]) - max(start, view[2])).total_seconds()
        )
        > 0
    ]
    assert Counter(
        to_tuples(matching.join_overlapping_airings(views_df, airings_df))
    ) == Counter(expected_overlaps)


def test_index_uses_finer_time_bins_for_dense_channel(spark):
    def make_schedule(slot_minutes: int, channel: int) -> list[tuple]:
        starts = [
            at("00:00") + timedelta(minutes=minute)
            for minute in range(0, 3000, slot_minutes)
        ]
        return [
            (channel, 1, start, start + timedelta(minutes=slot_minutes))
            for start in starts
        ]

    airing_rows = make_schedule(1, 0) + [
        airing for channel in range(1, 60) for airing in make_schedule(30, channel)
    ]
    index = matching.index_airings(rows.airings(spark, airing_rows))
    assert index.size < 2 * len(airing_rows)
    assert (
        index.entries.groupBy("_key", "_cell").count().agg({"count": "max"}).first()[0]
        <= 4
    )
