"""Tests for distributed union-find and key collision detection on packed records."""

import random
from collections import Counter

import numpy as np

from showtide.llm import collisions, components, tables
from showtide.operators.ordering import create_local_table
from tests.support.comparison import to_tuples


def test_chains_stars_and_cycles_resolve_to_min_node_id(
    spark, separate_partitions, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 7)
    nodes = random.Random(0).sample(range(-(2**40), 2**40), 150)
    chain = nodes[:80]
    star = sorted(nodes[80:148])
    pair = nodes[148:]
    rows = [(src, [dst]) for src, dst in zip(chain, chain[1:])]
    rows += [(star[-1], star), (pair[0], pair), (pair[1], pair), (7, [7]), (8, [])]
    adjacency_df = create_local_table(
        spark, rows, "node long, partners array<long>"
    ).repartition(4)
    expected = [
        (node, min(group))
        for group in (chain, star, pair)
        for node in group
        if node != min(group)
    ]
    assert sorted(
        to_tuples(
            components.connected_components(components.merge_partners(adjacency_df))
        )
    ) == sorted(expected)


def test_collisions_require_distinct_records_and_hot_keys_are_split_across_buckets(
    spark,
):
    dtype = np.dtype([("key", "i8"), ("value", "i4")])
    records = [(5, value) for value in range(5000)] + [
        (6, 1),
        (6, 1),
        (7, 1),
        (7, 2),
        (8, 1),
    ]

    def to_record_arrays(batches):
        return (np.array(to_tuples(batch), dtype) for batch in batches)

    records_df = create_local_table(spark, records, "key long, value int").repartition(
        3
    )
    collisions_df = collisions.find_colliding_records(
        records_df, to_record_arrays, dtype, len(records)
    )
    assert sorted(to_tuples(collisions_df)) == [
        record for record in records if record[0] in (5, 7)
    ]

    bucket_sizes = Counter()
    for batch in collisions._pack_into_buckets(
        np.array(records[:5000], dtype), buckets=1000
    ):
        bucket_sizes.update(
            {
                bucket: len(value) // dtype.itemsize
                for bucket, _, value in to_tuples(batch)
            }
        )
    assert bucket_sizes.total() == 5000 and max(bucket_sizes.values()) <= 1024


def test_salted_join_matches_plain_left_join(spark, monkeypatch):
    monkeypatch.setattr(tables, "_BROADCAST_BYTES", 0)
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN 0 WHEN id < 290 THEN id END AS key"
    )
    lookup_df = tables.store(
        spark.range(0, 300, 2).selectExpr("id AS key", "-id AS value")
    )
    joined_df = tables.skew_aware_join(skewed_df, lookup_df, ["key"], spread=["id"])
    assert Counter(to_tuples(joined_df)) == Counter(
        to_tuples(skewed_df.join(lookup_df, "key", "left"))
    )
