"""Classify URLs with explicit rules, falling back to a word-based classifier when no rule matches.

Hostnames often concatenate words, as in `freecasinobonus`. A Viterbi search over a unigram model of the corpus
segments them, and multinomial naive Bayes scores the words in the host and path. Both models are distributed tables,
so neither has to fit on a single machine.
"""

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtide.llm.documents import sanitize_text
from showtide.llm.tables import skew_aware_join, store
from showtide.sources.scratch import release

# Hostname keywords that indicate gambling, adult content, pills, spam, advertising or pirated software.
BLOCK_WORDS = """
    casino casinos bets betting gambling poker jackpot roulette slots
    adult porn xxx escort escorts
    pills viagra cialis
    spam phishing ads adserver clickbait
    warez keygen
""".split()

# Words that are common in URLs but may be missing from the corpus.
COMMON_URL_WORDS = """
    www com org net blog shop news mail web site online index html page home forum wiki example
    free best cheap top buy win bonus play live games track farm deals world
""".split()

_MAX_WORD_LENGTH = 20

# A DNS label has at most 63 characters. Longer runs of letters are split into multiple names.
_NAME_PATTERN = r"\p{L}{1,63}"


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def count_words(
    texts: DataFrame, lexicon: Sequence[str] = (*BLOCK_WORDS, *COMMON_URL_WORDS)
) -> DataFrame:
    """Build the unigram model `(word, count)` from the `text` column, adding one occurrence per `lexicon` word."""
    lexicon_df = texts.sparkSession.range(1, numPartitions=1).select(
        F.lit(" ".join(lexicon)).alias("text")
    )
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(r"\p{L}+"), 0)
    return (
        texts.select("text")
        .unionByName(lexicon_df)
        .select(F.explode(words).alias("word"))
        .groupBy("word")
        .count()
    )


def segment(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return `(name, words)`: the most likely split of each distinct `name` into known words of up to 20 letters.

    Out-of-vocabulary runs of letters are kept together. Null and empty names are dropped.
    """
    counts = store(word_counts.select("word", "count"))
    distinct_names = store(names.select("name").filter(F.col("name") != "").distinct())
    log_total = math.log(max(counts.agg(F.sum("count")).first()[0] or 0, 2))

    starts = distinct_names.select(
        "name", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("start")
    )
    sizes = F.sequence(
        F.lit(1), F.least(F.length("name") - F.col("start"), F.lit(_MAX_WORD_LENGTH))
    )
    spans = starts.withColumn("size", F.explode(sizes))
    spans = spans.withColumn(
        "word", F.substring("name", F.col("start") + 1, F.col("size"))
    )
    known_span = F.when(
        F.col("count") > 0,
        F.struct("start", "size", (log_total - F.log("count")).alias("cost")),
    )
    spans_by_name = skew_aware_join(spans, counts, ["word"], spread=["name"]).groupBy(
        "name"
    )

    def decode_lattices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lattices = zip(batch["name"].to_pylist(), batch["lattice"])
            segmentations = [
                _viterbi(name, lattice.as_py(), log_total) for name, lattice in lattices
            ]
            yield pa.record_batch(
                {
                    "name": batch["name"],
                    "words": pa.array(segmentations, pa.list_(pa.string())),
                }
            )

    lattices = spans_by_name.agg(F.collect_list(known_span).alias("lattice"))
    segmentations = store(
        lattices.mapInArrow(decode_lattices, "name string, words array<string>")
    )
    release(counts, distinct_names)
    return segmentations


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[UrlRule] = (),
    examples: DataFrame | None = None,
    block_words: Sequence[str] = BLOCK_WORDS,
    smoothing: float = 0.01,
) -> DataFrame:
    """Return `(page_id, host, path, rule, verdict, host_words, block_odds)` for every `(page_id, url)` row.

    The longest matching rule determines the verdict. If none matches, a URL is blocked when `block_odds`, the
    classifier's log odds, is positive. The classifier is trained on all `(url, blocked)` rows in `examples`. If
    `examples` is omitted, it is trained on `pages`, labeling those with any of the `block_words` in their host as
    blocked. `smoothing` is the weight of the pooled word distribution when interpolated with each class's own.

    A null URL, or one without `://`, has an empty host and path, and is allowed like any URL without words. Null
    and duplicate ids are passed through, and other columns are ignored.
    """
    urls = pages.select(
        "page_id",
        "url",
        F.lit(True).alias("asked"),
        F.lit(None).cast("boolean").alias("blocked"),
    )
    if examples is not None:
        urls = urls.unionByName(
            examples.select("url", "blocked"), allowMissingColumns=True
        )
    urls = store(
        urls.withColumns(
            {**_parse_host_and_path(), "row": F.monotonically_increasing_id()}
        ).drop("url")
    )
    tokenized_urls = urls.join(_tokenize_urls(urls, word_counts), "row", "left")
    if examples is None:
        tokenized_urls = tokenized_urls.withColumn(
            "blocked", F.arrays_overlap("host_words", F.lit(list(block_words)))
        )
    tokenized_urls = store(tokenized_urls)
    release(urls)

    log_odds = _score_block_odds(tokenized_urls, smoothing)
    rule = _longest_matching_rule(rules)
    verdict = F.coalesce(
        rule["verdict"], F.when(F.col("block_odds") > 0, "block").otherwise("allow")
    )
    classified = (
        tokenized_urls.filter("asked")
        .join(log_odds, "row", "left")
        .withColumns({"rule": rule["name"], "verdict": verdict})
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "host_words", "block_odds"
    )


def _parse_host_and_path() -> dict[str, Column]:
    host, path = (
        F.regexp_extract(sanitize_text("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(
        rules, key=lambda rule: len(rule.host + rule.path), reverse=True
    )
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _tokenize_urls(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return `host_words` and `words` for each `row` with letters. Deduplicate `words` so repeats add no weight."""
    host_names, path_names = (
        F.regexp_extract_all(F.lower(column), F.lit(_NAME_PATTERN), 0)
        for column in ("host", "path")
    )
    name_arrays = urls.select(
        "row",
        F.size(host_names).alias("in_host"),
        F.concat(host_names, path_names).alias("names"),
    )
    names = name_arrays.select(
        "row", "in_host", F.posexplode("names").alias("place", "name")
    )
    segmented = skew_aware_join(
        names, segment(names, word_counts), ["name"], spread=["row"]
    )

    def collect_ordered_words(condition: Column) -> Column:
        return F.flatten(
            F.sort_array(F.collect_list(F.when(condition, F.struct("place", "words"))))[
                "words"
            ]
        )

    host_words = collect_ordered_words(F.col("place") < F.col("in_host"))
    words = F.array_distinct(collect_ordered_words(F.lit(True)))
    return segmented.groupBy("row").agg(
        host_words.alias("host_words"), words.alias("words")
    )


def _score_block_odds(tokenized_urls: DataFrame, smoothing: float) -> DataFrame:
    """Fit naive Bayes on the labeled rows and score every row that has words. Unseen words are ignored."""
    tokens = tokenized_urls.select("row", "blocked", F.explode("words").alias("word"))
    class_filters = {"bad": F.col("blocked"), "good": ~F.col("blocked")}
    class_totals = [
        total
        for in_class in class_filters.values()
        for total in (F.count_if(in_class), F.sum(F.when(in_class, F.size("words"))))
    ]
    n_blocked_urls, n_blocked_words, n_allowed_urls, n_allowed_words = (
        total or 0 for total in tokenized_urls.agg(*class_totals).first()
    )

    labeled_tokens = tokens.filter(F.col("blocked").isNotNull())
    counts = labeled_tokens.groupBy("word").agg(
        *[F.count_if(in_class).alias(name) for name, in_class in class_filters.items()]
    )
    smoothing_term = (
        smoothing
        * (F.col("bad") + F.col("good"))
        / max(n_blocked_words + n_allowed_words, 1)
    )
    blocked_likelihood = (1 - smoothing) * F.col("bad") / max(
        n_blocked_words, 1
    ) + smoothing_term
    allowed_likelihood = (1 - smoothing) * F.col("good") / max(
        n_allowed_words, 1
    ) + smoothing_term
    weights = store(
        counts.select(
            "word", F.log(blocked_likelihood / allowed_likelihood).alias("weight")
        )
    )

    prior_log_odds = math.log((n_blocked_urls + 1) / (n_allowed_urls + 1))
    log_odds = F.round(prior_log_odds + F.coalesce(F.sum("weight"), F.lit(0.0)), 6)
    return (
        skew_aware_join(tokens, weights, ["word"], spread=["row"])
        .groupBy("row")
        .agg(log_odds.alias("block_odds"))
    )


def _viterbi(name: str, lattice: list[dict], log_total: float) -> list[str]:
    """Return the minimum-cost segmentation of `name`.

    An unknown word gets the probability of a word seen once, divided by ten for each of its letters.
    """
    costs = {
        (span["start"], span["start"] + span["size"]): span["cost"] for span in lattice
    }
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        edges = (
            (costs.get((start, end), log_total + (end - start) * math.log(10)), start)
            for start in range(end)
        )
        best.append(min((best[start][0] + cost, start) for cost, start in edges))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
