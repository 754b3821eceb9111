"""Column expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating the value once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def word_array_literal(words: list[str]) -> Column:
    """Build an array of words, which must not contain spaces. Spark constant-folds it to one plan node, not many."""
    return F.split(F.lit(" ".join(words)), " ")
