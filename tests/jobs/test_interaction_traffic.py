"""Test that writing interactions reuses the aggregation shuffle."""

from pyspark.sql import DataFrameWriter

from showtide.plans.updates import InteractionStore
from tests.support import rows
from tests.support.comparison import to_tuples
from tests.support.rows import at


def test_batches_and_merges_are_shuffled_once(spark, workspace, monkeypatch, capsys):
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_shuffles_and_write(writer, *args):
        writer._df.explain()
        shuffle_counts.append(capsys.readouterr().out.count("Exchange"))
        original_write(writer, *args)

    store = InteractionStore(workspace)
    views_df = rows.matched(spark, [(1, 7, at("10:00")), (2, 7, at("11:00"))])
    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    for batch_id in range(2):
        store.upsert(batch_id, views_df)
    assert shuffle_counts == [1, 1, 1]
    assert sorted(to_tuples(store.read(), "user_id", "views")) == [(1, 2), (2, 2)]
