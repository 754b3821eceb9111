"""Tests for CSV ingestion into stages. All rows, including the malformed ones, are synthetic."""

import logging
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from showtide.plans import candidates, prepare
from showtide.sources.stages import MissingStageError

LOG_HEADER = "duraton,remark,stop_time,start_time,vsetv_id,user_id"
LOG = [
    (600, "train", "03.04.2020 10:10:00", "2020-04-03 10:00:00", 1, 5),
    (600, "validation", "2020-06-20 10:10:00", " 20.06.2020 10:00:00 ", 1, 5),
    (600, "no schedule", "2020-04-03 10:10:00", "2020-04-03 10:00:00", 2, 6),
    (100, "too short", "2020-04-03 10:10:00", "2020-04-03 10:00:00", 1, 6),
    (600, "unreadable", 'at ten, "or so"', "2020-04-03 10:00:00", 1, 7),
]


@pytest.mark.parametrize(
    "job",
    [
        prepare.store_splits,
        candidates.store_popularity,
        partial(candidates.make_candidates, sources=["bpr"]),
    ],
)
def test_missing_stage_raises(workspace, job):
    with pytest.raises(MissingStageError):
        job(workspace)
