"""Test that arithmetic rounding of scores exactly matches Spark's decimal rounding."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showtide.operators import ordering


@pytest.mark.parametrize("decimals", [0, 6, 9])
def test_rounding_matches_spark_including_midpoints_and_extremes(spark, decimals):
    rng = np.random.default_rng(1)
    random_values = rng.normal(size=3000) * 10.0 ** rng.integers(-12, 18, 3000)
    midpoints = (np.rint(random_values) + 0.5) / 10**decimals
    near_midpoints = [
        np.nextafter(midpoints, direction) for direction in (-np.inf, np.inf)
    ]
    extremes = [None, 0.0, math.nan, math.inf, -math.inf, 1.7e308, 5e-324]
    scores_df = spark.createDataFrame(
        pa.table(
            {
                "score": [
                    *np.concatenate([random_values, midpoints, *near_midpoints]),
                    *extremes,
                ]
            }
        )
    )
    assert scores_df.filter(
        ~ordering.round_double("score", decimals).eqNullSafe(F.round("score", decimals))
    ).isEmpty()
