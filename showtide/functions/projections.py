"""Projection helpers that avoid evaluating expensive columns more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns for a `select` in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a regular projection by inlining the column's whole expression into the predicate.
    It does not do this for generator output.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )
