"""Deterministic, hash-based random values.

Each value is derived from a hash of a seed and its identifying keys. Unlike `rand`, it does not change when rows are
reordered, repartitioned or recomputed after an executor is lost. `salt` keeps different draws for the same keys
independent.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_key(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a 64-bit sort key for random ordering."""
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *keys)


def random_int(
    bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Sample an integer from [0, `bound`)."""
    return F.pmod(random_key(seed, salt, *keys), F.lit(bound))


def random_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(random_key(seed, salt, *keys), 12).cast("double") + 0.5
    ) / float(2**52)


def random_exponential(
    weight: Column, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Sample an exponential variate. A row has its group's minimum with probability proportional to `weight`."""
    return -F.log(random_uniform(seed, salt, *keys)) / weight


def random_normal_vector(
    dim: int, stddev: float, seed: int, *keys: Column | str
) -> Column:
    """Sample `dim` independent zero-mean normal values using the Box-Muller transform."""

    def sample_normal(index: Column) -> Column:
        radius = F.sqrt(-2 * F.log(random_uniform(seed, "radius", *keys, index)))
        return (
            stddev
            * radius
            * F.cos(math.tau * random_uniform(seed, "angle", *keys, index))
        )

    return F.transform(F.sequence(F.lit(1), F.lit(dim)), sample_normal)
