"""The sparse user-show implicit feedback matrix, and dense index encoding for its ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import DURATION, SHOW, START, USER, VIEW_ORDER
from showtide.operators.ordering import number_rows


def aggregate_interactions(views: DataFrame) -> DataFrame:
    """Aggregate views per user and show into `weight`, `views` (count) and `last_view` (latest start time).

    Each view adds ln(1 + seconds) to the weight, so repeat views count for more than one long view.
    """
    grouped = views.dropna(subset=[USER, SHOW, DURATION]).groupBy(USER, SHOW)
    return grouped.agg(
        F.sum(F.log1p(DURATION)).alias("weight"),
        F.count("*").alias("views"),
        F.max(START).alias("last_view"),
    )


def build_interaction_matrix(views: DataFrame) -> DataFrame:
    """Return one row per user and watched show, with `weight` and `views`. Any pair in the matrix counts as seen."""
    return aggregate_interactions(views).drop("last_view")


def merge_interaction_totals(totals: DataFrame) -> DataFrame:
    """Merge `aggregate_interactions` results from different batches of views."""
    return totals.groupBy(USER, SHOW).agg(
        F.sum("weight").alias("weight"),
        F.sum("views").alias("views"),
        F.max("last_view").alias("last_view"),
    )


def exclude_seen(candidates: DataFrame, matrix: DataFrame) -> DataFrame:
    """Filter out candidate shows that the user has already watched."""
    return candidates.join(matrix.select(USER, SHOW), [USER, SHOW], "left_anti").select(
        *candidates.columns
    )


def encode_ids(df: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Map distinct `id_col` values to 0-based indices in ascending order. Join on either column to encode or decode."""
    return number_rows(df.select(id_col).distinct(), [id_col], index_col)


def build_id_dictionaries(views: DataFrame) -> DataFrame:
    """Build dense user and show indices, both by ascending id and by first appearance in the views sorted by user."""
    valid_views = views.filter(F.col(USER).isNotNull())
    users = encode_ids(valid_views, USER, "sorted_idx").withColumn(
        "first_seen_idx", F.col("sorted_idx")
    )
    first_views = valid_views.groupBy(SHOW).agg(
        F.min(F.struct(USER, *VIEW_ORDER)).alias("debut")
    )
    shows = number_rows(
        number_rows(first_views, ["debut", SHOW], "first_seen_idx").drop("debut"),
        [SHOW],
        "sorted_idx",
    )

    def to_entries(kind: str, df: DataFrame, id_col: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            F.col(id_col).alias("id"),
            "sorted_idx",
            "first_seen_idx",
        )

    return to_entries("user", users, USER).unionByName(to_entries("show", shows, SHOW))


def collect_member_lists(
    pairs: DataFrame, group_col: str, member_col: str, output_col: str
) -> DataFrame:
    """Collect each group's distinct members into a sorted array. Intended for member sets bounded by a catalogue."""
    return pairs.groupBy(group_col).agg(
        F.sort_array(F.collect_set(member_col)).alias(output_col)
    )
