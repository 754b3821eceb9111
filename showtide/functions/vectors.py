"""Arithmetic on numeric columns and on vectors stored in array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that `value` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def deterministic_sum(value: Column) -> Column:
    """Compute an order-independent aggregate sum of up to a million values of similar magnitude.

    The high-order and low-order parts are summed separately, so both sums have enough precision to avoid rounding.
    """
    high_part = value.cast("float").cast("double")
    return F.sum(high_part) + F.sum(value - high_part)


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def is_finite_vector(vector: Column | str, dim: int) -> Column:
    """Check that `vector` has exactly `dim` finite elements. A null element makes the `array_contains` check null."""
    return (
        (F.size(vector) == dim)
        & is_finite(F.array_max(vector))
        & ~F.array_contains(vector, -float("inf"))
    )


def is_valid_nonzero_vector(vector: Column | str, dim: int) -> Column:
    """Check that `vector` has exactly `dim` finite elements and is not all zeros."""
    return is_finite_vector(vector, dim) & (
        (F.array_min(vector) < 0) | (F.array_max(vector) > 0)
    )


def zeros(dim: int) -> Column:
    """Return a zero vector of length `dim`."""
    return F.array_repeat(F.lit(0.0), dim)


def scale_vector(vector: Column | str, factor: Column | float) -> Column:
    """Multiply each element of `vector` by `factor`."""
    return F.transform(vector, lambda x: x * factor)


def array_sum(values: Column) -> Column:
    """Sum the elements of an array, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    return array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def vector_sum(vector_col: str, dim: int, weight_col: str | None = None) -> Column:
    """Aggregate a vector column by element-wise sum, optionally weighted by `weight_col`.

    Using one built-in sum per dimension lets Spark apply partial aggregation before the shuffle.
    """
    factor = f"`{weight_col}` * " if weight_col else ""
    sum_exprs = ", ".join(
        f"sum({factor}`{vector_col}`[{index}])" for index in range(dim)
    )
    return F.expr(f"array({sum_exprs})")
