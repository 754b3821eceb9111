"""Test SimHash fingerprints, the covering code and clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from showtide.llm import covering, simhash
from showtide.operators.ordering import create_local_table
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_edge_case_ids,
)
from tests.support.comparison import to_tuples

ORIGINAL = generate_text("original", 600)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "two words",
    generate_text("long", 40_000),
    *(replace_random_words(ORIGINAL, n, n % 7) for n in range(30)),
    ORIGINAL,
]


def flip_random_bits(value: int, num_bits: int, rng: random.Random) -> int:
    flipped = (value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))) % 2**64
    return flipped - (flipped >> 63 << 64)


def expected_groups() -> tuple[list[int], list[int]]:
    fingerprints = list(map(brute_force.simhash, TEXTS))
    return fingerprints, brute_force.find_connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 3
    )


def test_fingerprint_maps_to_exactly_the_anchors_within_radius_plus_threshold():
    codewords = covering.golay_words().astype(np.int64)
    tables = covering.build_syndrome_tables(9)
    fingerprints = np.array(
        [0, -1, 1, 3 << 23, *np.random.default_rng(0).integers(-(2**63), 2**63, 4)]
    )
    for group, anchors in covering.anchors_within(fingerprints, 9, *tables):
        for fingerprint, actual, nearest_anchor in zip(
            group, anchors, covering.nearest_anchors(group, tables[0])
        ):
            high, low = (
                np.bitwise_count(codewords ^ (fingerprint >> shift) % 2**23)
                for shift in (23, 0)
            )
            distances = np.add.outer(high, low).ravel()
            assert sorted(actual) == np.flatnonzero(distances <= 9).tolist()
            assert (
                distances[nearest_anchor] == distances.min() <= covering.COVERING_RADIUS
            )


def test_finds_each_similar_pair_once_even_with_hot_anchor(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_RESIDENTS_PER_BLOCK", 8)
    rng = random.Random(2)
    centres = [0, *(flip_random_bits(0, 32, rng) for _ in range(60))]
    fingerprints = {
        flip_random_bits(centre, rng.randrange(5), rng)
        for centre in centres + centres[:1] * 30
        for _ in range(8)
    }
    fingerprints_df = create_local_table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = [
        (neighbor, node)
        for node, neighbors in to_tuples(
            simhash.find_similar_fingerprints(fingerprints_df)
        )
        for neighbor in neighbors
    ]
    pairs = combinations(sorted(fingerprints), 2)
    assert sorted(edges) == [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= 3
    ]


def test_clusters_match_brute_force(spark):
    (fingerprints, cluster_ids), rows = expected_groups(), with_edge_case_ids(TEXTS)
    assert len(set(cluster_ids)) < len(set(fingerprints))
    actual = to_tuples(
        simhash.cluster_near_duplicates(
            make_documents_df(spark, [*rows, (None, "without any id")])
        )
    )
    expected = [
        (doc_id, fingerprints[TEXTS.index(text)], cluster_ids[TEXTS.index(text)])
        for doc_id, text in rows
    ]
    expected.append((None, brute_force.simhash("without any id"), None))
    assert Counter(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = with_edge_case_ids(TEXTS)
    docs_df = make_documents_df(
        spark, [*rows, *rows[:5], (3, "another text under the same id")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [rows[cluster_id] for cluster_id in set(expected_groups()[1])] + [
        (3, "another text under the same id")
    ]
    assert Counter(to_tuples(deduplicated_df, "doc_id", "text")) == Counter(expected)
