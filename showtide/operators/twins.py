"""Deduplicate users with identical model inputs. One user per group is scored, and the rest reuse the result."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import USER
from showtide.sources.scratch import materialize


@dataclass(frozen=True)
class Twins:
    """`members` maps each user to a representative (`stand_in`): the lowest id among users with identical input."""

    members: DataFrame

    @classmethod
    def find(cls, df: DataFrame, column: str) -> "Twins":
        """Group users by a 128-bit hash of their `column` values, which must be distinct per user."""
        hash_cols = [
            F.bit_xor(F.xxhash64(F.lit(salt), column)).alias(f"half_{salt}")
            for salt in (0, 1)
        ]
        digests = df.groupBy(USER).agg(*hash_cols)
        representatives = digests.groupBy("half_0", "half_1").agg(
            F.min(USER).alias("stand_in")
        )
        return cls(
            materialize(
                digests.join(representatives, ["half_0", "half_1"]).select(
                    USER, "stand_in"
                )
            )
        )

    def one_of_each(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows of representative users."""
        return df.join(
            self.members.filter(F.col(USER) == F.col("stand_in")), USER, "left_semi"
        )

    def share(self, results: DataFrame) -> DataFrame:
        """Copy each representative's rows to every user in its group."""
        return self.members.join(
            results.withColumnRenamed(USER, "stand_in"), "stand_in"
        ).select(*results.columns)
