"""Training samples for pairwise ranking. Results are deterministic for a given seed, regardless of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtide.columns import SHOW, USER
from showtide.functions.draws import random_exponential, random_int, random_key
from showtide.operators.interactions import encode_ids
from showtide.operators.ordering import number_rows
from showtide.settings import SEED
from showtide.sources.scratch import materialize


def user_triples(
    matrix: DataFrame, epochs: int = 10, batch_size: int = 2048, seed: int = SEED
) -> DataFrame:
    """Sample one watched and one unwatched show per user and epoch, and assign each epoch's users to random batches.

    The watched show is sampled in proportion to its views. Users who have seen every show get no rows.
    """

    def sample_positive(epoch: int) -> Column:
        sampling_key = random_exponential(
            F.col("views"), seed, f"positive {epoch}", USER, SHOW
        )
        return F.struct(
            F.lit(epoch).alias("epoch"),
            F.min_by(SHOW, sampling_key).alias("positive_id"),
        )

    positives = matrix.groupBy(USER).agg(
        F.array(*map(sample_positive, range(1, epochs + 1))).alias("winners")
    )
    triples = with_negative_sample(
        positives.select(USER, F.inline("winners")), matrix, ["epoch"], seed
    )
    keyed = triples.withColumn("_key", random_key(seed, "batch", "epoch", USER))
    numbered = number_rows(materialize(keyed), ["_key", USER], "_place", per=["epoch"])
    batch_id = F.floor(F.col("_place") / batch_size).cast("int")
    return numbered.select(
        "epoch", USER, "positive_id", "negative_id", batch_id.alias("batch")
    )


def interaction_negatives(
    matrix: DataFrame, num_negatives: int = 5, seed: int = SEED
) -> DataFrame:
    """Sample `num_negatives` unwatched shows, with replacement, for every user-show interaction."""
    draw_number = F.explode(F.sequence(F.lit(1), F.lit(num_negatives)))
    requests = matrix.select(
        USER, F.col(SHOW).alias("positive_id"), draw_number.alias("draw")
    )
    return with_negative_sample(requests, matrix, ["positive_id", "draw"], seed)


def with_negative_sample(
    requests: DataFrame, matrix: DataFrame, key_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add `negative_id`, sampled uniformly from the shows in `matrix` that the row's user has not watched.

    `key_cols` uniquely identify a request within a user.

    There is no rejection sampling, so a user with a single unwatched show costs the same as any other. Each request
    samples a position among the unwatched shows, and the show's index is that position plus the number of watched
    shows before it. Each window partition holds one user's distinct shows and requests, so it scales with the
    catalogue rather than the view log.
    """
    show_index = encode_ids(matrix, SHOW, "_number")
    combined = (
        matrix.join(show_index, SHOW)
        .select(USER, "_number")
        .unionByName(requests, allowMissingColumns=True)
    )
    user_window = Window.partitionBy(USER)
    num_unwatched = F.nullif(
        show_index.count() - F.count("_number").over(user_window), F.lit(0)
    )
    num_unwatched_before = (
        F.col("_number") + 1 - F.count("_number").over(user_window.orderBy("_number"))
    )
    sampled_position = random_int(num_unwatched, seed, "negative", USER, *key_cols)
    positioned = combined.withColumn(
        "_place", F.coalesce(num_unwatched_before, sampled_position)
    )
    sampled = positioned.withColumn(
        "_drawn",
        F.col("_place") + F.count("_number").over(user_window.orderBy("_place")),
    )
    negatives = show_index.select(
        F.col("_number").alias("_drawn"), F.col(SHOW).alias("negative_id")
    )
    return (
        sampled.filter(F.col("_number").isNull())
        .join(negatives, "_drawn")
        .select(*requests.columns, "negative_id")
    )
