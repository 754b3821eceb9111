"""Test base counts against a brute-force reference, and quality predictions against held-out labels."""

from collections import Counter

import numpy as np
import pytest

from showtide.llm import quality, queries
from showtide.operators.ordering import create_local_table
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_edge_case_ids,
)
from tests.support.comparison import to_tuples

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_TEXTS = [generate_text(seed, 120) for seed in range(40)] + [
    generate_text("long", 40_000),
    generate_text("fifty", 50),
]

# Deliberately corrupted for the test.
LOW_QUALITY_TEXTS = [
    generate_text("a", 90).replace(" ", "$$$ "),
    generate_text("b", 90).upper().replace(" ", "!! "),
    generate_text("c", 49),
]


def test_base_counts_match_brute_force(spark):
    repetitive_texts = [
        "a b c a b c a",
        "a b\nc a b c",
        "x\n \nx\n \nx y\n<x>",
        "a a a",
        "a a a a",
    ]
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS, *CLEAN_TEXTS[-3:], *repetitive_texts]
    )
    actual = to_tuples(
        quality.score_quality(make_documents_df(spark, rows)), "doc_id", *BASE_COLUMNS
    )
    assert Counter(actual) == Counter(
        (doc_id, *brute_force.base_counts(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "junk", [[], LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS], ids=["clean corpus", "with junk"]
)
def test_drops_only_low_quality_documents_and_preserves_schema(spark, junk):
    rows = with_edge_case_ids([*junk, *CLEAN_TEXTS])
    docs_df = make_documents_df(spark, rows)
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(to_tuples(filtered_df, "doc_id", "text")) == Counter(
        rows[len(junk) :]
    )


def test_label_model_learns_accuracies_unsupervised_and_downweights_noisy_rule(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.8, "d": 0.55}
    labels = np.where(rng.random(8000) < 0.7, 1, -1)
    votes = np.array(
        [
            np.where(rng.random(8000) < accuracy, labels, -labels)
            for accuracy in accuracies.values()
        ]
    )
    votes[rng.random(votes.shape) < 0.2] = 0
    schema = "a int, b int, c int, d int"
    rules = [quality.Rule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    model = quality.fit(
        create_local_table(spark, np.transpose(votes).tolist(), schema), rules
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)

    conflicting_votes_df = create_local_table(
        spark, [(1, 0, 0, -1), (-1, 0, 0, 1)], schema
    )
    (posterior_a_positive,), (posterior_a_negative,) = to_tuples(
        conflicting_votes_df.select(model.posterior())
    )
    assert posterior_a_positive > 0.9 and posterior_a_negative < 0.5


def test_quality_predictions_match_sample_labels(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    labelled_df = queries.quality_verdicts(spark, data_dir).join(labels_df, "doc_id")
    is_correct = [
        kept == label
        for kept, label in to_tuples(
            labelled_df.filter("NOT base_failed"), "kept", "label"
        )
    ]
    assert np.mean(is_correct) >= 0.99
