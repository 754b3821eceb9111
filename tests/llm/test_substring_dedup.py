"""Test BWT merging against a full suffix sort, and substring deduplication against a brute-force sliding window."""

import random
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest

from showtide.llm.batches import text_bytes
from showtide.llm.burrows_wheeler import merge, build_bwt
from showtide.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.comparison import to_tuples


def test_bwt_matches_textbook_example():
    symbols = build_bwt(*text_bytes(pa.array(["banana"])))
    assert (
        "".join(chr(symbol - 1) if symbol else "$" for symbol in symbols.tolist())
        == "annb$aa"
    )


@pytest.mark.parametrize("depth", [1, 3, 100])
def test_merge_sorts_suffixes_and_computes_lcp_array(depth):
    for rng in map(random.Random, range(60)):
        alphabet = rng.choice([b"a", b"ab", b"\x00\xffabc"])
        shards = [
            [
                bytes(rng.choices(alphabet, k=rng.randrange(25)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(rng.randint(1, 4))
        ]
        strings = [string for shard in shards for string in shard]
        merged = merge(
            [build_bwt(*text_bytes(pa.array(shard))) for shard in shards], depth
        )
        suffixes = list(zip(merged.strings.tolist(), merged.lengths.tolist()))
        assert sorted(suffixes) == [
            (index, length)
            for index, string in enumerate(strings)
            for length in range(len(string) + 1)
        ]
        prefixes = [
            strings[index][len(strings[index]) - length :][:depth]
            for index, length in suffixes
        ]
        assert prefixes == sorted(prefixes)
        assert merged.common.tolist() == [
            0,
            *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
        ]


def assert_matches_brute_force(
    spark, texts: list[str | None], min_length: int, **kwargs
) -> None:
    rows = sorted(
        to_tuples(
            remove_duplicate_substrings(
                make_documents_df(spark, enumerate(texts)), min_length, **kwargs
            )
        )
    )
    assert [n_bytes for _, n_bytes, _, _ in rows] == [
        len((text or "").encode()) for text in texts
    ]
    actual = [
        ([tuple(span.values()) for span in removed_spans], kept_bytes)
        for _, _, removed_spans, kept_bytes in rows
    ]
    assert actual == brute_force.remove_repeated_windows(texts, min_length)


def test_keeps_first_occurrence_of_duplicate_documents_passages_and_periodic_text(
    spark,
):
    long_text = generate_text("long", 15_000)
    digits = "".join(map(str, range(200)))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 0, 300),
        long_text[5000:9000] * 2,
    ]
    texts += [digits, f"x{digits[:99]}y", f"x{digits[7:107]}y"]
    texts += [
        f"{generate_text(seed, 30)} {long_text[: 90 + 5 * seed]} {generate_text(-seed, 30)}"
        for seed in range(1, 30)
    ]
    assert_matches_brute_force(spark, texts, 100, shard_bytes=5000)


def test_resplitting_frequent_phrase_in_varied_contexts_matches_brute_force(spark):
    rng = random.Random(4)
    texts = [
        "".join([*rng.choices("ab", k=12), "the common part", *rng.choices("ab", k=12)])
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, texts, 20, shard_bytes=40)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text("one", 40)
    deduplicated_df = remove_duplicate_substrings(
        make_documents_df(
            spark, [(None, text), (-4, text), (-4, text), (9, text), (9, "short")]
        )
    )
    expected = [
        (None, b""),
        (-4, text.encode()),
        (-4, text.encode()),
        (9, b""),
        (9, b"short"),
    ]
    assert Counter(to_tuples(deduplicated_df, "doc_id", "kept")) == Counter(expected)
