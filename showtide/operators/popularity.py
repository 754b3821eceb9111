"""Time-decayed popularity. Each view contributes ln(1 + seconds), weighted by exp(-age / `decay_days`).

Age is measured in days from the latest view in the input, not from wall-clock time, so scores are reproducible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtide.columns import DURATION, LIST_COLUMNS, SHOW, START, USER
from showtide.functions.times import days_between
from showtide.operators.ordering import score_desc_order, number_rows, top_k

DECAY_DAYS = 15.0
SCORE = "popularity_score"


def popularity_ranking(views: DataFrame, decay_days: float = DECAY_DAYS) -> DataFrame:
    """Return every watched show with its popularity score and 1-based rank."""
    scores = (
        _with_age(views)
        .groupBy(SHOW)
        .agg(_decayed_sum(F.col("age"), decay_days).alias(SCORE))
    )
    ranked = number_rows(scores, score_desc_order(SCORE, SHOW), "rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def top_shows(
    views: DataFrame, decays: Sequence[int] = (7, 15, 30), n: int = 5
) -> DataFrame:
    """Return the `n` most popular shows for each decay constant, using a single aggregation."""
    age = F.col("age")
    scores = [
        F.struct(F.lit(days).alias("alpha_days"), _decayed_sum(age, days).alias(SCORE))
        for days in decays
    ]
    scored = (
        _with_age(views)
        .groupBy(SHOW)
        .agg(F.array(*scores).alias("scores"))
        .select(SHOW, F.inline("scores"))
    )
    return top_k(scored, ["alpha_days"], score_desc_order(SCORE, SHOW), n).select(
        "alpha_days", "rank", SHOW, SCORE
    )


def top_n_array(ranking: DataFrame, n: int) -> Column:
    """Return a scalar subquery with the top `n` rows of a popularity ranking as an array of (rank, show, score)."""
    entry = F.struct("rank", SHOW, F.col(SCORE).alias("score"))
    return (
        ranking.filter(F.col("rank") <= n)
        .agg(F.sort_array(F.collect_list(entry)))
        .scalar()
    )


def recommend(users: DataFrame, ranking: DataFrame, n: int = 100) -> DataFrame:
    """Recommend the same `n` most popular shows to every user. Seen shows are not excluded."""
    recommendations = (
        users.select(USER).distinct().withColumn("head", top_n_array(ranking, n))
    )
    return recommendations.select(USER, F.inline("head")).select(*LIST_COLUMNS)


def daily_popularity(views: DataFrame, decay_days: float = DECAY_DAYS) -> DataFrame:
    """Score each show per day relative to the start of that day (`as_of`), so the latest view time is not needed."""
    day_start = F.to_date(START).cast("timestamp_ntz")
    return views.groupBy(SHOW, day_start.alias("as_of")).agg(
        F.count("*").alias("views"),
        _decayed_sum(days_between(START, day_start), decay_days).alias(SCORE),
        F.max(START).alias("last_view"),
    )


def current_popularity(
    partial_scores: DataFrame, decay_days: float = DECAY_DAYS
) -> DataFrame:
    """Return each show's views and score as of the latest view overall, from `daily_popularity` or `aged_popularity`."""
    return aged_popularity(partial_scores, decay_days).drop("as_of", "last_view")


def aged_popularity(
    partial_scores: DataFrame, decay_days: float = DECAY_DAYS
) -> DataFrame:
    """Decay `daily_popularity` rows, or an earlier result, to the latest view time overall and sum them per show."""
    with_latest = partial_scores.withColumn(
        "latest", partial_scores.agg(F.max("last_view")).scalar()
    )
    return with_latest.groupBy(SHOW).agg(
        F.max("latest").alias("as_of"),
        F.sum("views").alias("views"),
        F.sum(
            F.exp(-days_between("as_of", "latest") / decay_days) * F.col(SCORE)
        ).alias(SCORE),
        F.max("last_view").alias("last_view"),
    )


def _with_age(views: DataFrame) -> DataFrame:
    return views.withColumn(
        "age", days_between(START, views.agg(F.max(START)).scalar())
    )


def _decayed_sum(age: Column, decay_days: float) -> Column:
    return F.sum(F.exp(-age / decay_days) * F.log1p(DURATION))
