"""Test Block-Max WAND against exhaustive scoring, and detection of injected benchmark items (all synthetic)."""

import math
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from showtide.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    detect_contamination,
    split_items,
)
from showtide.llm.wand import BlockMaxIndex
from showtide.operators.ordering import create_local_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_edge_case_ids,
)
from tests.support.comparison import to_tuples

ITEMS = [(i, generate_text(f"q{i}", 20), generate_text(f"a{i}", 12)) for i in range(30)]
LONG_ITEM = 30, generate_text("long question", 300), generate_text("long answer", 200)


def make_items_df(spark, rows):
    return create_local_table(
        spark, rows, "item_id long, question string, answer string"
    )


def surround_with_text(text: str, offset: int) -> str:
    return f"{generate_text(('before', offset), offset)} {text} {generate_text(('after', offset), 150)}"


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_wand_search_matches_exhaustive_scoring(block):
    rng = np.random.default_rng(0)
    impacts = rng.integers(1, 30, (40, 300)) ** 2 * (
        rng.random((40, 300)) < rng.random((40, 1)) ** 2 + 0.01
    )
    query_term_mask = rng.random((200, 40)) < rng.random((200, 1)) / 2
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], block)
    queries, hashes = np.nonzero(query_term_mask)
    positions, terms = index.known_terms(hashes)
    scores = query_term_mask @ impacts
    for threshold in (1, 841, 3000):
        expected = [
            (query, entry, scores[query, entry])
            for query, entry in zip(*np.nonzero(scores >= threshold))
        ]
        assert sorted(index.search(queries[positions], terms, threshold)) == expected


def test_detects_injected_items_regardless_of_offset_and_shard_count(spark):
    item_texts = [" ".join(item[1:]) for item in ITEMS]
    expected = {
        surround_with_text(item_texts[offset % 30], offset): {offset % 30}
        for offset in range(0, 200, 7)
    }
    expected |= {
        surround_with_text(item_texts[1].upper().replace(" ", " – "), 60): {1},
        surround_with_text(replace_random_words(item_texts[2], 0, 3), 60): {2},
        surround_with_text(ITEMS[3][1], 60): {3},
        surround_with_text(ITEMS[4][2], 60): {4},
        surround_with_text(" ".join(LONG_ITEM[1:]), 60): {30},
        f"{item_texts[5]} {generate_text('far', 50_000)} {item_texts[6]}": {5, 6},
        surround_with_text(" ".join(sorted(item_texts[7].split())), 60): set(),
        surround_with_text(" ".join(item_texts[8].split()[14:26]), 60): set(),
        surround_with_text("yes indeed", 60): set(),
    }
    expected |= {text: set() for text in EDGE_CASE_TEXTS} | {item_texts[9]: {9}}
    rows = with_edge_case_ids(expected)
    items_df = make_items_df(
        spark,
        [
            *ITEMS,
            ITEMS[9],
            LONG_ITEM,
            (31, None, None),
            (None, "", "?"),
            (32, "yes", "indeed"),
        ],
    )
    docs_df = make_documents_df(spark, rows)
    config = DecontaminationConfig()

    actual = to_tuples(detect_contamination(docs_df, items_df, config))
    leaks = [
        (doc_id, flag, *(match["item_id"] for match in matches if match["leaked"]))
        for doc_id, flag, matches in actual
    ]
    assert Counter(leaks) == Counter(
        (doc_id, bool(expected[text]), *sorted(expected[text])) for doc_id, text in rows
    )
    assert sorted(
        map(
            str,
            to_tuples(
                detect_contamination(
                    docs_df, items_df, replace(config, shard_words=500)
                )
            ),
        )
    ) == sorted(map(str, actual))

    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(to_tuples(clean_df, "doc_id", "text")) == Counter(
        row for row in rows if not expected[row[1]]
    )


def test_score_is_bm25_normalized_by_item_self_score(spark):
    texts = ["a b c a b d e f", "a b x y", "c a z"]
    bigram_counts = [Counter(pairwise(re.findall(r"\w+", text))) for text in texts]
    avg_len = sum(counts.total() for counts in bigram_counts) / 3

    def bm25_weight(term: tuple) -> float:
        doc_freq = sum(term in counts for counts in bigram_counts)
        tf = bigram_counts[0][term]
        return (
            math.log(1 + (3.5 - doc_freq) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * 7 / avg_len))
        )

    items_df = make_items_df(
        spark, [(item_id, text, None) for item_id, text in enumerate(texts)]
    )
    ((_, _, matches),) = to_tuples(
        detect_contamination(make_documents_df(spark, [(0, "a b c")]), items_df)
    )
    expected = (bm25_weight(("a", "b")) + bm25_weight(("b", "c"))) / sum(
        map(bm25_weight, bigram_counts[0])
    )
    assert [(match["item_id"], match["score"]) for match in matches] == [
        (0, pytest.approx(expected, abs=1e-6))
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert to_tuples(
        detect_contamination(
            make_documents_df(spark, [(1, "some text")]), make_items_df(spark, [])
        )
    ) == [(1, False, [])]


def test_items_split_after_question_with_midpoint_fallback(spark):
    texts = [
        "Who? Why so? Because.",
        "one two three four",
        "Is it so?",
        "word",
        "",
        None,
    ]
    split_rows = to_tuples(
        split_items(
            create_local_table(
                spark, list(enumerate(texts)), "item_id long, text string"
            )
        )
    )
    assert [question + answer for _, question, answer in split_rows] == [
        text or "" for text in texts
    ]
    assert [answer.strip() for *_, answer in split_rows] == [
        "Because.",
        "four",
        "so?",
        "",
        "",
        "",
    ]
