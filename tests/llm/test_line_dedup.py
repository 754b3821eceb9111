"""Test line deduplication against an all-pairs comparison, and check LSH recall."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from showtide.llm import line_dedup
from showtide.llm.line_signatures import band_keys, rows_per_band
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.comparison import to_tuples


def make_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicates above and below the threshold, and a transitive chain with dissimilar endpoints."""
    rng = random.Random(3)
    chain = [generate_text("chain", 60)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    lines = [
        replace_random_words(generate_text(seed % 4, 40), seed, seed % 6)
        for seed in range(90)
    ] + chain
    lines += [generate_text(seed, 12) for seed in range(40)] + [
        "Hi",
        " Hi ",
        "Hi!",
        "",
        "  ",
    ] * 3
    rng.shuffle(lines)
    long_text = generate_text("long", 20_000)
    return [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 0, 50),
        *("\n".join(lines[start::25]) for start in range(25)),
    ]


@pytest.mark.parametrize(
    "block_lines", [256, 3], ids=["whole buckets", "crowded buckets"]
)
def test_keeps_first_line_of_each_connected_component(spark, block_lines):
    texts = make_near_duplicate_texts()
    result_df = line_dedup.dedup_lines(
        make_documents_df(spark, enumerate(texts)),
        line_dedup.SimilarityConfig(block_lines=block_lines),
    )
    rows = sorted(to_tuples(result_df))
    assert [row[1] for row in rows] == brute_force.remove_repeated_lines(texts)
    for text, (_, deduped_text, n_lines, n_removed, removed) in zip(texts, rows):
        lines = (text or "").split("\n")
        assert n_lines == sum(
            bool(brute_force.WORD_PATTERN.search(line)) for line in lines
        ) and n_removed == len(removed)
        assert "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        ) == (deduped_text or "")


def test_orders_null_and_duplicate_ids_deterministically_and_drops_emptied_documents(
    spark,
):
    line_a, line_b, line_c = (generate_text(seed, 15) for seed in range(3))
    rows = [
        (None, f"{line_a}\n{line_c}"),
        (5, line_a),
        (5, line_a),
        (6, f"{line_a}\n"),
        (6, f"{line_a}\n{line_b}"),
        (7, None),
        (8, " "),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = line_dedup.drop_duplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (None, line_c),
        (5, line_a),
        (5, line_a),
        (6, line_b),
        (7, None),
        (8, " "),
    ]
    assert Counter(to_tuples(deduped_df, "doc_id", "text")) == Counter(expected)


@pytest.mark.parametrize("words", [6, 15, 60, 400])
def test_lsh_matches_pairs_just_above_threshold_but_not_unrelated_lines(words):
    def truncate_to_threshold(line: str) -> str:
        first_offsets = sorted(
            {
                line[start : start + 5]: start
                for start in reversed(range(len(line) - 4))
            }.values()
        )
        return line[: first_offsets[math.ceil(0.8 * len(first_offsets)) - 1] + 5]

    lines = [generate_text(seed, words) for seed in range(1000)]
    band_size = rows_per_band(0.8, 0.995)
    keys, truncated_keys = (
        band_keys(pa.array(texts), 5, band_size)
        for texts in (lines, list(map(truncate_to_threshold, lines)))
    )
    assert np.mean((keys == truncated_keys).any(axis=0)) >= 0.99
    assert not (keys == np.roll(truncated_keys, 1, axis=1)).any()
