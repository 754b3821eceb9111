"""Tests that a schedule index reused across batches is shuffled once, not once per batch."""

import re

from showtide.operators import matching, tiles
from showtide.queries.dataset import Dataset
from showtide.sources.scratch import materialize
from tests.support.comparison import assert_tables_equal


def test_stored_index_lookup_shuffles_only_views(
    spark, made_up_tables, monkeypatch, capsys
):
    dataset = Dataset(spark, made_up_tables)
    index = matching.index_airings(dataset.airings)
    views = materialize(dataset.views)
    broadcast_result = matching.label_views(views, index).toArrow()
    monkeypatch.setattr(tiles, "BROADCAST_BYTES", 2000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        labelled = matching.label_views(views, index.for_many_lookups())
        labelled.explain("formatted")
        assert_tables_equal(labelled, broadcast_result)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchange_inputs = re.findall(r"\) Exchange\n(.*)", capsys.readouterr().out)
    assert exchange_inputs and all("user_id" in columns for columns in exchange_inputs)
