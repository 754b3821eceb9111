"""Test that analyses return exactly the same rows as their SQL definitions."""

import inspect

import pytest

from showtide.queries import collaborative, content, definitions, ranking, viewing
from tests.support.comparison import assert_tables_equal, run_sql


@pytest.mark.parametrize(
    "job",
    [
        viewing.sessionize_and_split,
        collaborative.itemknn_candidates,
        ranking.genre_quota,
    ],
)
def test_main_pipeline_matches_sql_on_sample_data(spark, sample_root, job):
    data_dir = str(sample_root / "sf0.001")
    assert_tables_equal(
        job(spark, data_dir), run_sql(definitions.build_query(job.__name__), data_dir)
    )
