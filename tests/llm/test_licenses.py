"""Test license detection on injected notices, and LSH retrieval against a brute-force template scan."""

import re
from collections import Counter

from showtide.llm import licenses
from showtide.llm.license_texts import TEMPLATES, Template
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_edge_case_ids,
)
from tests.support.comparison import to_tuples


def test_detects_each_license_without_matching_similar_licenses(spark):
    expected = {
        f"{generate_text(i, i)} {template.text.upper()} {generate_text(-i, i % 3)}": (
            template.license,
        )
        for i, template in enumerate(TEMPLATES)
    }
    expected |= dict.fromkeys(
        [*EDGE_CASE_TEXTS, "All the rights are reserved for a copy of the Software."],
        (),
    )
    expected[
        f"CC BY-SA 4.0 {generate_text('long', 40_000)} CC BY 3.0.\nAll rights\nreserved"
    ] = (
        "All-Rights-Reserved",
        "CC-BY-3.0",
        "CC-BY-SA-4.0",
    )
    expected["All rights reserved."] = ("All-Rights-Reserved",)
    rows = with_edge_case_ids(expected)
    actual = to_tuples(
        licenses.detect_licenses(
            make_documents_df(spark, rows), licenses.create_template_table(spark)
        ),
        "doc_id",
        "licenses",
    )
    assert Counter((doc_id, tuple(names)) for doc_id, names in actual) == Counter(
        (doc_id, expected[text]) for doc_id, text in rows
    )


def test_lsh_retrieves_all_templates_meeting_containment_threshold(spark):
    def shingles(text: str) -> set[tuple[str, ...]]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(words, words[1:], words[2:]))

    # Synthetic licenses of 3 to 120 words, and copies with an increasing number of words replaced.
    templates = [
        Template(f"L{size}", f"L{size}", generate_text(f"template {size}", size))
        for size in (3, 4, 7, 12, 30, 120)
    ]
    texts = [
        f"{generate_text(seed, seed)} {replace_random_words(template.text, seed, len(template.text.split()) * seed // 150)} {generate_text(-seed, seed % 4)}"
        for template in templates
        for seed in range(25)
    ]
    template_table = licenses.create_template_table(
        spark, [*templates, templates[0], Template("tiny", "tiny", "the")]
    )
    matches_by_doc = dict(
        to_tuples(
            licenses.detect_licenses(
                make_documents_df(spark, enumerate(texts)), template_table
            ),
            "doc_id",
            "matches",
        )
    )
    for doc_id, text in enumerate(texts):
        scores = {
            template.license: len(shingles(template.text) & shingles(text))
            / len(shingles(template.text))
            for template in templates
        }
        expected = [
            {"license": name, "containment": score}
            for name, score in sorted(scores.items())
            if score >= 0.8
        ]
        assert matches_by_doc[doc_id] == expected


def test_required_bands_is_minimal_for_target_false_negative_rate():
    for band_size in (1, 2):
        band_miss_prob = 1 - licenses.MIN_SIMILARITY**band_size
        n_bands = licenses.required_bands(band_size, miss=1e-4)
        assert band_miss_prob**n_bands <= 1e-4 < band_miss_prob ** (n_bands - 1)
