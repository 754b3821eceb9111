"""Helpers for comparing Spark results with DuckDB or other Spark results, and for validating ranked lists."""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Table = DataFrame | pa.Table


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run `query` in DuckDB with every Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET enable_progress_bar = false")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_tuples(table: Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples of the given columns, or of all columns if none are given."""
    table = _to_arrow(table)
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_tables_equal(
    actual: Table, expected: Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by `tolerance`."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [_describe_field(field) for field in actual.schema] == [
        _describe_field(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exact_type(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), tolerance, tolerance, err_msg=name
            )
        else:
            assert left.equals(right), name


def to_ranked_lists(table: Table, decimals: int | None = None) -> dict[int, list[int]]:
    """Group (key, item, rank, score) rows into a list of items per key, asserting that each ranking is valid."""
    table = _to_arrow(table)
    assert table.schema.types[:4] == [pa.int64(), pa.int64(), pa.int32(), pa.float64()]
    rows_by_key = defaultdict(list)
    for key, item, rank, score in to_tuples(table, *table.column_names[:4]):
        assert math.isfinite(score)
        rows_by_key[key].append(
            (rank, -(score if decimals is None else round(score, decimals)), item)
        )
    ranked_lists = {}
    for key, rows in rows_by_key.items():
        ranks, scores, items = zip(*sorted(rows))
        assert list(ranks) == list(range(1, len(rows) + 1))
        assert list(zip(scores, items)) == sorted(zip(scores, items))
        assert len(set(items)) == len(items)
        ranked_lists[key] = list(items)
    return ranked_lists


def assert_matches_distribution(
    observed: Counter, expected: Mapping[Hashable, float]
) -> None:
    """Assert that at least 99% of outcome counts are within five standard deviations of their expected values.

    Rare outcomes are binned together until their expected count reaches 30.
    """
    within_bounds = []
    observed_count = 0
    expected_count = 0.0
    for outcome in sorted(expected, key=expected.get, reverse=True):
        observed_count = observed_count + observed[outcome]
        expected_count = expected_count + expected[outcome]
        if expected_count >= 30:
            within_bounds.append(
                abs(observed_count - expected_count) <= 5 * math.sqrt(expected_count)
            )
            observed_count, expected_count = 0, 0.0
    assert within_bounds and sum(within_bounds) >= 0.99 * len(within_bounds)


def _to_arrow(table: Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _is_exact_type(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_nested(data_type))


def _describe_field(field: pa.Field) -> tuple[str, str]:
    return field.name, (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )
