"""Fixtures that run the analyses concurrently, once per session, and share the results across tests."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support.brute_force import ReferenceData


@pytest.fixture(scope="session")
def facts(request: pytest.FixtureRequest) -> ReferenceData:
    dataset_name = request.config.getoption("--tables")
    if dataset_name:
        return ReferenceData(str(request.getfixturevalue("sample_root") / dataset_name))
    return ReferenceData(request.getfixturevalue("made_up_tables"))


@pytest.fixture(scope="session")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, facts: ReferenceData
) -> dict[Callable, Future]:
    """Run the analyses required by the selected tests and return a future for each."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    analyses = dict.fromkeys(
        params["analysis"] for params in test_params if "analysis" in params
    )

    def run_analysis(analysis: Callable) -> pa.Table:
        return analysis(spark, facts.data_dir).toArrow()

    with ThreadPoolExecutor(8) as executor:
        return {
            analysis: executor.submit(run_analysis, analysis) for analysis in analyses
        }


@pytest.fixture
def rows(analysis: Callable, results: dict[Callable, Future]) -> pa.Table:
    return results[analysis].result()
