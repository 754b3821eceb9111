"""First- and second-order Markov models of show or channel transitions within a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import LIST_COLUMNS, SESSION, SHOW, USER, VIEW_ORDER
from showtide.operators.ordering import score_desc_order, top_k
from showtide.operators.sequences import number_views, with_preceding
from showtide.sources.scratch import materialize


def estimate_transitions(
    views: DataFrame, state_col: str = SHOW, smoothing: float = 1e-3
) -> DataFrame:
    """Estimate first- and second-order transition probabilities between the values of `state_col`.

    Additive smoothing gives every (context, state) pair `smoothing` pseudocounts, but only observed pairs are returned.
    """
    steps = with_preceding(
        number_views(views, SESSION), SESSION, state_col, depth=2
    ).select(
        F.try_element_at("preceding", F.lit(-2)).alias("prev2_id"),
        F.try_element_at("preceding", F.lit(-1)).alias("prev_id"),
        F.col(state_col).alias("next_id"),
    )
    observed = materialize(
        steps.groupBy(*steps.columns).agg(F.count("*").alias("transitions"))
    )
    num_states = observed.select("next_id").distinct().count()

    def estimate_for_order(order: int) -> DataFrame:
        context_cols = ["prev2_id", "prev_id"][-order:]
        with_context = observed.dropna(subset=context_cols)
        counts = with_context.groupBy(*context_cols, "next_id").agg(
            F.sum("transitions").alias("transitions")
        )
        totals = with_context.groupBy(*context_cols).agg(
            F.sum("transitions").alias("_total")
        )
        probability = (F.col("transitions") + smoothing) / (
            F.col("_total") + smoothing * num_states
        )
        return counts.join(totals, context_cols).withColumns(
            {"markov_order": F.lit(order), "probability": probability}
        )

    transitions = estimate_for_order(2).unionByName(
        estimate_for_order(1), allowMissingColumns=True
    )
    return transitions.select(
        "markov_order", "prev2_id", "prev_id", "next_id", "transitions", "probability"
    )


def recommend(views: DataFrame, show_transitions: DataFrame, n: int = 100) -> DataFrame:
    """Recommend the `n` most likely next shows after each user's last session. Seen shows are not excluded.

    Uses the last two shows as context if that pair has an observed transition, and backs off to the last show if not.
    """
    context_cols = ["markov_order", "prev2_id", "prev_id"]
    scored = show_transitions.select(
        *context_cols, F.col("next_id").alias(SHOW), F.col("probability").alias("score")
    )
    top_transitions = materialize(
        top_k(scored, context_cols, score_desc_order("score", SHOW, decimals=None), n)
    )
    known_pairs = top_transitions.filter(
        (F.col("markov_order") == 2) & (F.col("rank") == 1)
    ).select(*context_cols)
    last_shows = _get_last_session_context(views).join(
        known_pairs, ["prev2_id", "prev_id"], "left"
    )
    earlier_show = F.when(F.col("markov_order") == 2, F.col("prev2_id"))
    contexts = last_shows.select(
        USER, earlier_show.alias("_earlier"), F.col("prev_id").alias("_latest")
    )
    join_condition = F.col("_earlier").eqNullSafe(F.col("prev2_id")) & (
        F.col("_latest") == F.col("prev_id")
    )
    return contexts.join(top_transitions, join_condition).select(
        *LIST_COLUMNS, "markov_order"
    )


def _get_last_session_context(views: DataFrame) -> DataFrame:
    """Return each user's last show, plus the previous one if both are in the same session."""
    latest_first = [F.col(column).desc() for column in VIEW_ORDER]
    last_two = top_k(views.filter(F.col(SESSION).isNotNull()), [USER], latest_first, 2)
    last_show, previous_show = (
        F.max(F.when(F.col("rank") == rank, F.col(SHOW))) for rank in (1, 2)
    )
    return last_two.groupBy(USER).agg(
        F.when(F.min(SESSION) == F.max(SESSION), previous_show).alias("prev2_id"),
        last_show.alias("prev_id"),
    )
