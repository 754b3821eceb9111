"""Detect license texts and notices in documents using only built-in Spark functions.

A notice is a tiny part of its document, so whole-document similarity to a template is negligible. Instead, MinHash
LSH bands are computed over small overlapping windows of word shingles, and a template becomes a candidate when one
of its windows shares a band with a document window. Candidates are then verified by exact containment: the fraction
of the template's shingles that occur in the document.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtide.functions.projections import with_pushdown_barrier
from showtide.llm.documents import DOC_KEY_COLUMNS, with_doc_keys, sanitize_text
from showtide.llm.expressions import given
from showtide.llm.license_texts import TEMPLATES, Template
from showtide.llm.tables import broadcast_if_small, store
from showtide.sources.scratch import release

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4

# Lower bound on the Jaccard similarity between the best-matching windows of a template and a text containing it.
# A single-shingle template is a quarter of a text window. Any longer template that is mostly present has two
# consecutive shingles intact. Windows overlap by half, so one of them contains both: two shared out of at most six.
MIN_SIMILARITY = 1 / WINDOW_SHINGLES

_BROADCAST_INDEX_BYTES = 32 << 20
_BROADCAST_TEXT_BYTES = 4 << 20


def create_template_table(
    spark: SparkSession, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Create a `(license, family, text)` DataFrame from templates defined in code."""
    rows = [
        F.struct(
            *[F.lit(value).alias(name) for name, value in template._asdict().items()]
        )
        for template in templates
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def required_bands(band_size: int, miss: float) -> int:
    """Return how many bands of `band_size` hashes keep the false negative rate at `MIN_SIMILARITY` within `miss`."""
    return math.ceil(math.log(miss) / math.log1p(-(MIN_SIMILARITY**band_size)))


def detect_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    band_size: int = 1,
    miss: float = 1e-4,
) -> DataFrame:
    """Return `(doc_id, licenses, matches)` for every row: the sorted license names and the best containment of each.

    Case and punctuation are ignored. A match is dropped if another in its family fits the same text better. A larger
    `band_size` yields fewer false positive candidates, but needs more bands for the same false negative rate `miss`.
    Null texts, and texts and templates shorter than three words, match nothing. Rows with null or duplicate ids each
    get the result for their own text. Duplicate templates count once.
    """
    num_bands = required_bands(band_size, miss)
    distinct_templates = templates.select(
        "license", "family", sanitize_text().alias("text")
    ).distinct()
    keyed_templates = store(
        distinct_templates.withColumn("template", F.monotonically_increasing_id())
    )
    index = store(
        _band_keys(keyed_templates, ["template"], 1, num_bands, band_size).distinct()
    )

    keyed_docs = with_doc_keys(docs)
    doc_bands = _band_keys(
        keyed_docs, DOC_KEY_COLUMNS, WINDOW_SHINGLES // 2, num_bands, band_size
    )
    hits = doc_bands.join(broadcast_if_small(index, _BROADCAST_INDEX_BYTES), "key")
    candidates = store(
        hits.groupBy(*DOC_KEY_COLUMNS).agg(F.collect_set("template").alias("templates"))
    )
    verified = store(
        _verify_candidates(
            keyed_docs.join(candidates.hint("shuffle_hash"), DOC_KEY_COLUMNS),
            keyed_templates,
            min_containment,
        )
    )
    release(keyed_templates, index, candidates)

    matches = F.coalesce("matches", F.array())
    joined = keyed_docs.select(*DOC_KEY_COLUMNS, "doc_id").join(
        verified, DOC_KEY_COLUMNS, "left"
    )
    return joined.select(
        "doc_id", matches["license"].alias("licenses"), matches.alias("matches")
    )


def _shingles(combine: Callable[..., Column]) -> Column:
    """Apply `combine` to every sequence of `SHINGLE_WORDS` consecutive words in `text`."""

    def build_shingles(words: Column) -> Column:
        start_words = F.slice(
            words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))
        )
        return F.transform(
            start_words,
            lambda _, start: combine(
                *[F.get(words, start + offset) for offset in range(SHINGLE_WORDS)]
            ),
        )

    return given(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0),
        build_shingles,
    )


def _band_keys(
    texts: DataFrame, id_columns: list[str], stride: int, num_bands: int, band_size: int
) -> DataFrame:
    """Return one `key` per band per window. The last window extends to the end of the text and may be shorter."""

    def build_windows(hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.size(hashes) - WINDOW_SHINGLES, F.lit(0)) + stride,
            F.lit(stride),
        )
        return F.when(
            F.size(hashes) > 0,
            F.transform(starts, lambda start: F.slice(hashes, start, WINDOW_SHINGLES)),
        )

    def compute_minhash(seed_offset: int) -> Column:
        shingle_hashes = (
            F.coalesce(F.get("window", i), F.get("window", 0))
            for i in range(WINDOW_SHINGLES)
        )
        return F.least(
            *[
                F.xxhash64(shingle_hash.bitwiseXOR(F.col("seed") + seed_offset))
                for shingle_hash in shingle_hashes
            ]
        )

    windows = texts.select(
        *id_columns,
        F.explode(given(_shingles(F.xxhash64), build_windows)).alias("window")
    )
    seeded = windows.withColumn(
        "seed", F.explode(F.lit(list(range(0, num_bands * band_size, band_size))))
    )
    return seeded.select(
        *id_columns,
        reduce(Column.bitwiseXOR, map(compute_minhash, range(band_size))).alias("key")
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    shingles = F.array_distinct(_shingles(lambda *words: F.concat_ws(" ", *words)))
    template_shingles = (
        broadcast_if_small(templates, _BROADCAST_TEXT_BYTES)
        .withColumn("wanted", shingles)
        .drop("text")
    )
    doc_shingles = candidates.select(
        *DOC_KEY_COLUMNS, "templates", with_pushdown_barrier(present=shingles)
    )
    pairs = doc_shingles.select(
        *DOC_KEY_COLUMNS, "present", F.explode("templates").alias("template")
    ).join(template_shingles, "template")
    overlap = with_pushdown_barrier(
        shared=F.array_intersect("present", "wanted"), size=F.size("wanted")
    )
    scored = pairs.select(*DOC_KEY_COLUMNS, "license", "family", overlap)
    scored = scored.withColumn("containment", F.try_divide(F.size("shared"), "size"))
    match = F.struct("license", "family", "shared", "size", "containment")
    verified_by_doc = scored.filter(F.col("containment") >= min_containment).groupBy(
        *DOC_KEY_COLUMNS
    )
    doc_matches = verified_by_doc.agg(F.collect_set(match).alias("close"))
    return doc_matches.select(
        *DOC_KEY_COLUMNS,
        given(_drop_dominated_matches(F.col("close")), _best_match_per_license).alias(
            "matches"
        )
    )


def _drop_dominated_matches(matches: Column) -> Column:
    """Drop matches mostly covered by a same-family match with a higher score (matched minus missing shingles)."""

    def score(match: Column) -> Column:
        return 2 * F.size(match["shared"]) - match["size"]

    def dominates(other: Column, match: Column) -> Column:
        covers_majority = 2 * F.size(
            F.array_intersect(other["shared"], match["shared"])
        ) > F.size(match["shared"])
        return (
            other["family"].eqNullSafe(match["family"])
            & (score(other) > score(match))
            & covers_majority
        )

    return F.filter(
        matches, lambda match: ~F.exists(matches, lambda other: dominates(other, match))
    )


def _best_match_per_license(matches: Column) -> Column:
    def get_best_match(license_name: Column) -> Column:
        license_matches = F.filter(
            matches, lambda match: match["license"].eqNullSafe(license_name)
        )
        return F.struct(
            license_name.alias("license"),
            F.array_max(license_matches["containment"]).alias("containment"),
        )

    return F.transform(
        F.sort_array(F.array_distinct(matches["license"])), get_best_match
    )
