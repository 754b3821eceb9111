"""Test that candidate pool recall shuffles only candidates ranked within the largest k."""

from showtide.operators import evaluation
from showtide.sources.scratch import materialize
from tests.support.comparison import to_tuples


def test_max_rank_filter_is_pushed_down_to_scan(spark, capsys):
    pool_df = materialize(
        spark.range(1, 10).selectExpr(
            "1L AS user_id", "id AS tv_show_id", "int(id) AS rank"
        )
    )
    ground_truth_df = spark.range(2, 10, 2).selectExpr(
        "1L AS user_id", "id AS tv_show_id"
    )
    recall_df = evaluation.pool_recall(pool_df, ground_truth_df, [2, 5])
    recall_df.explain("formatted")
    assert "LessThanOrEqual(rank,5)" in capsys.readouterr().out
    assert sorted(to_tuples(recall_df, "k", "hits", "recall")) == [
        (2, 1, 0.25),
        (5, 2, 0.5),
    ]
