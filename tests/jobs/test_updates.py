"""Tests for incremental table updates in batch and streaming jobs."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pytest
from showtide.operators import interactions, matching
from showtide.plans import updates
from showtide.plans.updates import InteractionStore, MatchStore, SessionStore
from tests.support import rows
from tests.support.comparison import assert_tables_equal, to_tuples
from tests.support.rows import at

# Consecutive days on either side of a week boundary.
SUNDAY, MONDAY = "2020-04-05", "2020-04-06"


def test_new_export_inserts_updates_and_deletes_matches_idempotently(spark, workspace):
    existing_airings_df = rows.airings(spark, [(1, 10, at("08:00"), at("14:00"))])
    new_airings_df = rows.airings(
        spark, [(1, 20, at("10:00"), at("11:00")), (2, 30, at("10:00"), at("11:00"))]
    )
    spans = [
        (1, 1, "09:00", "09:10"),
        (2, 1, "10:10", "10:20"),
        (3, 1, "12:00", "12:10"),
        (4, 2, "10:10", "10:20"),
    ]
    views_df = rows.views(
        spark,
        [
            (user, channel, at(start), at(end))
            for user, channel, start, end in spans + spans[-1:]
        ],
    )
    store = MatchStore(workspace)
    store.build("first", views_df, existing_airings_df)
    for _ in range(2):
        changes = to_tuples(
            store.take_in("second", views_df, existing_airings_df, new_airings_df),
            "user_id",
            "old_show_id",
            "new_show_id",
        )
        assert sorted(changes) == [
            (2, 10, 20),
            (3, 10, None),
            (4, None, 30),
            (4, None, 30),
        ]
    assert_tables_equal(
        store.read(),
        matching.match_views(views_df, existing_airings_df.union(new_airings_df)),
    )


@pytest.mark.parametrize(
    "waiting_share", [0, 100], ids=["merged at once", "merged on reading"]
)
def test_upsert_is_idempotent_for_replayed_batches(
    spark, workspace, monkeypatch, waiting_share
):
    monkeypatch.setattr(updates, "MAX_WAITING_SHARE", waiting_share)
    batches = {
        "later": rows.matched(spark, [(1, 7, at("12:00")), (2, 7, at("12:00"))]),
        "earlier": rows.matched(
            spark, [(1, 7, at("09:00")), (1, 8, at("09:00")), (None, 8, at("09:00"))]
        ),
        "empty": rows.matched(spark, []),
    }
    for batch_id in ("later", "empty", "earlier", "later"):
        InteractionStore(workspace).upsert(batch_id, batches[batch_id])
    expected_df = interactions.aggregate_interactions(
        batches["later"].union(batches["earlier"])
    )
    assert_tables_equal(InteractionStore(workspace).read(), expected_df)


def test_late_row_is_merged_on_read_without_rewriting_partitions(spark, workspace):
    rng = random.Random(0)
    start_times = [
        at("00:00", SUNDAY) + timedelta(seconds=rng.randrange(86_400))
        for _ in range(5000)
    ]
    filler_rows = [(rng.getrandbits(62), 7, start) for start in start_times]
    first_ts = at("23:00", SUNDAY)
    late_ts = at("23:45", SUNDAY)
    last_ts = at("00:30", MONDAY)
    store = SessionStore(workspace)
    store.upsert(
        0, rows.matched(spark, [*filler_rows, (5, 7, first_ts), (5, 7, last_ts)])
    )
    base_files = set(store.table.read().inputFiles())

    store.upsert(1, rows.matched(spark, [(5, 7, late_ts)]))
    assert base_files < set(store.table.read().inputFiles())
    before_merge = store.read().toArrow()
    assert [row for row in to_tuples(before_merge) if row[0] == 5] == [
        (5, first_ts, last_ts, 3, 540)
    ]
    store.merge()
    assert_tables_equal(store.table.read(), before_merge)
