"""Test URL rules and word segmentation against brute force, and the classifier on held-out URLs.

All URLs are synthetic.
"""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from showtide.llm import url_filter
from showtide.llm.queries import URL_RULES
from showtide.operators.ordering import create_local_table
from tests.llm import brute_force
from tests.llm.made_up import make_documents_df, with_edge_case_ids
from tests.support.comparison import to_tuples

URLS = [
    *"""http://net/ http://a.net http://a.net/ http://planet/ HTTP://WWW.Example.NET/en/x http://example.net/EN/
    http://example.net/en http://myexample.net/en/ http://example.net?x=/en/ http://example.net:80/en/
    http://x.example.com/de/#a?b https://a.org/fr/é?q=://b.net/ ://org/fr/ http:///de/ http://ÄB.net./x example.net/en/
    http://freecasinobonus.example.com/en/1 http://cheappills.example.net/en/2 https://news.example.com/en/3""".split(),
    *(f"https://site{number}.example.com/en/{number}" for number in range(30)),
    None,
    "",
    "http://a.com/line\nbreak",
    f"http://{'q' * 5000}.com/{'path' * 5000}",
]


def test_applies_rules_first_and_falls_back_to_host_keywords(spark):
    rows = with_edge_case_ids(URLS)
    pages_df = make_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )
    classified = url_filter.classify_urls(
        pages_df, url_filter.count_words(make_documents_df(spark, [])), URL_RULES
    ).toArrow()
    expected = []
    for page_id, url in rows:
        host, path, rule, verdict = brute_force.match_url_rule(url, URL_RULES)
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                verdict or ("block" if "casino" in host else "allow"),
            )
        )
    assert Counter(
        to_tuples(classified, "page_id", "host", "path", "rule", "verdict")
    ) == Counter(expected)
    assert dict(to_tuples(classified, "host", "host_words"))[
        "freecasinobonus.example.com"
    ][:3] == ["free", "casino", "bonus"]


def test_segment_returns_most_likely_segmentation(spark):
    rng = random.Random(5)
    counts = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 10_000)
        for _ in range(25)
    }
    names = {"".join(rng.choices("aabbccx", k=rng.randint(1, 9))) for _ in range(80)}

    def neg_log_likelihood(words: list[str]) -> float:
        return sum(
            -math.log(counts.get(word, 10.0 ** -len(word)) / sum(counts.values()))
            for word in words
        )

    def list_segmentations(name: str) -> list[list[str]]:
        return [
            [name],
            *(
                [name[:split_at], *rest]
                for split_at in range(1, len(name))
                for rest in list_segmentations(name[split_at:])
            ),
        ]

    names_df = create_local_table(
        spark, [(name,) for name in [*names, "", None]], "name string"
    )
    word_counts_df = create_local_table(
        spark, list(counts.items()), "word string, count long"
    )
    actual = dict(to_tuples(url_filter.segment(names_df, word_counts_df)))
    assert actual.keys() == names
    for name, words in actual.items():
        assert "".join(words) == name and math.isclose(
            neg_log_likelihood(words),
            min(map(neg_log_likelihood, list_segmentations(name))),
        )


def test_classifier_generalizes_to_unseen_combinations_of_known_words(spark):
    rng = random.Random(6)
    topic_words = {
        True: "lucky spin wager chips dice".split(),
        False: "garden recipe museum school river".split(),
    }
    neutral_words = "my daily hub city zone".split()

    def generate_url(blocked: bool) -> str:
        words = [rng.choice(topic_words[blocked]), *rng.choices(neutral_words, k=3)]
        rng.shuffle(words)
        return f"https://{words[0]}{words[1]}.example/{words[2]}{words[3]}"

    labelled = list(
        {
            generate_url(blocked): blocked
            for blocked in rng.choices([True, False], [1, 4], k=500)
        }.items()
    )
    train_df = create_local_table(spark, labelled[100:], "url string, blocked boolean")
    held_out = labelled[:100]
    pages_df = create_local_table(
        spark,
        [(page_id, url) for page_id, (url, _) in enumerate(held_out)],
        "page_id long, url string",
    )
    texts_df = spark.range(1).select(
        F.lit(
            " ".join([*topic_words[True], *topic_words[False], *neutral_words])
        ).alias("text")
    )
    classified_df = url_filter.classify_urls(
        pages_df, url_filter.count_words(texts_df), examples=train_df
    )
    is_correct = [
        (verdict == "block") == held_out[page_id][1]
        for page_id, verdict in to_tuples(classified_df, "page_id", "verdict")
    ]
    assert len(is_correct) == 100 and sum(is_correct) >= 98
