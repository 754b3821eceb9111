"""View sequences per session or user: histories, training windows and the shows preceding each view.

An always-on device produces one unbounded session, which skews partitions. Window functions therefore run over whole
sessions or users only after checking that the largest is small enough. Otherwise the views are numbered with a
balanced sort and processed in chunks. The views are read more than once, so they should be materialized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtide.columns import SESSION, SHOW, USER, VIEW_ORDER
from showtide.operators.ordering import number_rows

VIEWS_PER_STRETCH = 16_384


def number_views(views: DataFrame, group_col: str) -> DataFrame:
    """Number the views in view order within `group_col` (a user or session column), dropping rows where it is null.

    `view_no` counts the earlier views in the group and `views_after` the later ones.
    """
    valid_views = views.filter(F.col(group_col).isNotNull()).select(
        *dict.fromkeys([USER, group_col, SHOW, *VIEW_ORDER])
    )
    window = Window.partitionBy(group_col)
    if (
        valid_views.groupBy(group_col)
        .count()
        .filter(F.col("count") > VIEWS_PER_STRETCH)
        .isEmpty()
    ):
        numbered = valid_views.withColumn(
            "view_no", F.row_number().over(window.orderBy(*VIEW_ORDER)).cast("long") - 1
        )
        return numbered.withColumn(
            "views_after", F.max("view_no").over(window) - F.col("view_no")
        )

    indexed = number_rows(valid_views, [group_col, *VIEW_ORDER], "_place")
    bounds = indexed.groupBy(group_col).agg(
        F.min("_place").alias("_first"), F.max("_place").alias("_last")
    )

    # Replicate each group's bounds to all of its chunks and add the chunk to the join key to avoid a skewed join.
    chunk_id = F.expr(
        f"explode(sequence(_first DIV {VIEWS_PER_STRETCH}, _last DIV {VIEWS_PER_STRETCH}))"
    )
    chunked = indexed.withColumn("_stretch", F.expr(f"_place DIV {VIEWS_PER_STRETCH}"))
    with_bounds = chunked.join(
        bounds.withColumn("_stretch", chunk_id), [group_col, "_stretch"]
    )
    return with_bounds.selectExpr(
        *valid_views.columns,
        "_place - _first AS view_no",
        "_last - _place AS views_after",
    )


def with_preceding(
    numbered_views: DataFrame, group_col: str, value_col: str, depth: int
) -> DataFrame:
    """Add `preceding`: the `value_col` values of up to `depth` previous views in the same group, oldest first.

    The last `depth` views of each chunk are replicated to the next, which covers the lookback of its first views.
    """
    chunk_size = max(VIEWS_PER_STRETCH, depth)
    source_chunk = F.floor(F.col("view_no") / chunk_size)
    target_chunk = F.explode(
        F.sequence(source_chunk, F.floor((F.col("view_no") + depth) / chunk_size))
    )
    lookback_window = (
        Window.partitionBy(group_col, "_stretch")
        .orderBy("view_no")
        .rowsBetween(-depth, -1)
    )
    chunked = numbered_views.withColumn("_stretch", target_chunk)
    with_lookback = chunked.withColumn(
        "preceding", F.collect_list(value_col).over(lookback_window)
    )
    return with_lookback.filter(F.col("_stretch") == source_chunk).drop("_stretch")


def build_next_show_examples(views: DataFrame, max_length: int = 100) -> DataFrame:
    """Pair the show of every view except a session's first with a prefix of up to `max_length` preceding shows."""
    examples = with_preceding(number_views(views, SESSION), SESSION, SHOW, max_length)
    return examples.filter(F.size("preceding") > 0).select(
        USER,
        SESSION,
        (F.col("view_no") + 1).cast("int").alias("position"),
        F.col("preceding").alias("prefix"),
        F.col(SHOW).alias("next_show_id"),
    )


def build_sequence_windows(
    views: DataFrame, group_col: str, window_size: int, overlap: int = 0
) -> DataFrame:
    """Split each group's full sequence into `shows` arrays of `window_size`, counting back from the end.

    `age` is 0 for the latest window, 1 for the one before, and so on. Each window is also prefixed with the last
    `overlap` shows of the previous window.
    """
    from_end = F.col("views_after")
    ages = F.sequence(
        F.floor(F.greatest(from_end - overlap, F.lit(0)) / window_size),
        F.floor(from_end / window_size),
    )
    windowed = number_views(views, group_col).withColumn("age", F.explode(ages))
    return windowed.groupBy(*dict.fromkeys([USER, group_col]), "age").agg(
        _listed(SHOW, F.col("view_no")).alias("shows")
    )


def user_histories(views: DataFrame) -> DataFrame:
    """Return each user's shows in view order, without deduplication or truncation.

    The result is one array per user by definition. It is concatenated from pre-sorted chunks, so the final
    aggregation handles only the ids. The sequence models use `build_sequence_windows`, whose rows are bounded in size.
    """
    numbered = number_views(views, USER)
    chunk_id = F.floor(F.col("view_no") / VIEWS_PER_STRETCH).alias("_stretch")
    chunks = numbered.groupBy(USER, chunk_id).agg(
        _listed(SHOW, F.col("view_no")).alias("shows")
    )
    histories = chunks.groupBy(USER).agg(
        F.flatten(_listed("shows", F.col("_stretch"))).alias("shows")
    )
    return histories.withColumns(
        {
            "views": F.size("shows").cast("long"),
            "distinct_shows": F.size(F.array_distinct("shows")).cast("long"),
        }
    )


def _listed(value_col: str, sort_key: Column) -> Column:
    """Aggregate the values of `value_col` into an array ordered by `sort_key`."""
    return F.sort_array(
        F.collect_list(
            F.struct(sort_key.alias("place"), F.col(value_col).alias("value"))
        )
    )["value"]
