"""Build ranker features and training labels for pooled candidates."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtide.columns import CHANNEL, SHOW, START, USER
from showtide.functions.draws import random_key
from showtide.functions.text import normalize_label, labels, extract_people
from showtide.functions.times import days_between, time_literal
from showtide.operators.ordering import number_rows
from showtide.operators.pooling import FUSION_OFFSET, normalized_by_source
from showtide.operators.tiles import broadcast_if_small
from showtide.settings import SEED
from showtide.sources.scratch import materialize

TIME_FEATURES = (
    CHANNEL,
    "hour_sin",
    "hour_cos",
    "day_of_week",
    "near_airtime",
    "recency",
)
SCORE_PREFIX = "score_"

# The number of days at which the closeness score decays to 0.5.
CLOSENESS_DAYS = 7

# Estimated size of one show's features in a join's hash table.
_SHOW_BYTES = 512


def get_next_airings(airings: DataFrame, as_of: datetime) -> DataFrame:
    """Return each show's first airing at or after `as_of`, with fractional `days_ahead`. Ties go to the lower channel.

    The result is materialised so that Spark knows its size and can join it without shuffling all candidates by show.
    """
    upcoming = airings.filter(F.col("start_time") >= time_literal(as_of))
    next_airings = (
        upcoming.groupBy(SHOW)
        .agg(F.min(F.struct("start_time", CHANNEL)).alias("airing"))
        .select(SHOW, "airing.*")
    )
    return materialize(
        next_airings.withColumn(
            "days_ahead", days_between(time_literal(as_of), "start_time")
        )
    )


def with_time_features(
    candidates: DataFrame, history: DataFrame, airings: DataFrame, as_of: datetime
) -> DataFrame:
    """Add each candidate's next-airing features and the days since the user last watched it. Missing values are null.

    Views at or after `as_of` are ignored to prevent data leakage from the prediction period.
    """
    angle = math.tau * F.hour("start_time") / 24
    upcoming = get_next_airings(airings, as_of).select(
        SHOW,
        CHANNEL,
        F.round(F.sin(angle), 6).alias("hour_sin"),
        F.round(F.cos(angle), 6).alias("hour_cos"),
        F.weekday("start_time").alias("day_of_week"),
        F.col("days_ahead").alias("near_airtime"),
    )
    past_views = history.filter(F.col(START) < time_literal(as_of)).groupBy(USER, SHOW)
    recency = past_views.agg(
        days_between(F.max(START), time_literal(as_of)).alias("recency")
    )
    joined = candidates.join(recency, [USER, SHOW], "left").join(
        _broadcast_show_features(upcoming), SHOW, "left"
    )
    return joined.select(*candidates.columns, *TIME_FEATURES)


def encode_multi_hot(catalog: DataFrame) -> DataFrame:
    """Return each show's normalised genres and category, with their indices in the respective vocabularies."""
    shows = catalog.select(
        SHOW,
        F.sort_array(labels("genres")).alias("genres"),
        normalize_label("category").alias("category"),
    )
    genres = shows.select(
        SHOW, F.lit("genre").alias("field"), F.explode("genres").alias("value")
    )
    values = genres.union(shows.select(SHOW, F.lit("category"), "category")).dropna(
        subset="value"
    )
    vocabulary = number_rows(
        values.select("field", "value").distinct(), ["value"], "idx", per=["field"]
    )

    def get_index(field: str) -> Column:
        return F.when(F.col("field") == field, F.col("idx").cast("int"))

    indices = (
        values.join(vocabulary, ["field", "value"])
        .groupBy(SHOW)
        .agg(
            F.sort_array(F.collect_list(get_index("genre"))).alias("genre_idx"),
            F.max(get_index("category")).alias("category_idx"),
        )
    )
    return _with_multi_hot_indices(shows, indices)


def ranker_features(
    pool: DataFrame,
    feed: DataFrame,
    sources: Sequence[str],
    history: DataFrame,
    airings: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build one row per candidate: pool score, normalised source scores (0 if missing), time and content features."""
    score_cols = {source: SCORE_PREFIX + source for source in sources}
    candidates = pool.select(USER, SHOW, F.col("score").alias("pool_score"))
    scored = candidates.join(
        normalized_by_source(feed, score_cols), [USER, SHOW], "left"
    ).fillna(0.0, list(score_cols.values()))
    features = with_time_features(scored, history, airings, as_of)
    return _with_multi_hot_indices(
        features, _broadcast_show_features(materialize(encode_multi_hot(catalog)))
    )


def with_people(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `people`: the actors and the director of each candidate's show, or an empty array."""
    show_people = catalog.select(SHOW, extract_people().alias("people"))
    joined = candidates.join(_broadcast_show_features(show_people), SHOW, "left")
    return joined.select(
        *candidates.columns,
        F.coalesce("people", F.array().cast("array<string>")).alias("people")
    )


def dense_features(features: DataFrame) -> dict[str, Column]:
    """Return the numeric columns of `ranker_features` by name, with nulls filled and roughly unit scale.

    Day counts become closeness scores between 0 and 1, with 0 for a show that was never watched or will not air.
    """

    def to_closeness(days_col: str) -> Column:
        return F.coalesce(1 / (1 + F.col(days_col) / CLOSENESS_DAYS), F.lit(0.0))

    return {
        "pool_score": F.col("pool_score") * FUSION_OFFSET,
        **{
            name: F.col(name)
            for name in features.columns
            if name.startswith(SCORE_PREFIX)
        },
        **{name: F.coalesce(name, F.lit(0.0)) for name in ("hour_sin", "hour_cos")},
        **{name: to_closeness(name) for name in ("near_airtime", "recency")},
        "airs": F.col("near_airtime").isNotNull().cast("double"),
        "seen": F.col("recency").isNotNull().cast("double"),
    }


def build_ranker_labels(
    pool: DataFrame, watched: DataFrame, num_negatives: int = 5, seed: int = SEED
) -> DataFrame:
    """Label candidates in `watched` 1, and sample up to `num_negatives` of the user's others per positive as 0."""
    ground_truth = watched.select(USER, SHOW).distinct().withColumn("label", F.lit(1))
    labelled = (
        pool.select(USER, SHOW)
        .join(ground_truth, [USER, SHOW], "left")
        .fillna(0, "label")
    )
    user_window = Window.partitionBy(USER)
    positives_first = user_window.orderBy(
        F.col("label").desc(), random_key(seed, "label", USER, SHOW), SHOW
    )
    is_sampled = F.row_number().over(positives_first) <= (num_negatives + 1) * F.sum(
        "label"
    ).over(user_window)
    return labelled.withColumn("_kept", is_sampled).filter("_kept").drop("_kept")


def _broadcast_show_features(show_features: DataFrame) -> DataFrame:
    """Broadcast a show feature table if it is small, to avoid shuffling the candidates by show for each such join."""
    return broadcast_if_small(show_features, show_features.count() * _SHOW_BYTES)


def _with_multi_hot_indices(df: DataFrame, indices: DataFrame) -> DataFrame:
    genre_idx = F.coalesce("genre_idx", F.array().cast("array<int>")).alias("genre_idx")
    joined = df.join(indices.select(SHOW, "genre_idx", "category_idx"), SHOW, "left")
    return joined.select(*df.columns, genre_idx, "category_idx")
