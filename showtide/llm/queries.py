"""Entry points that run the corpus operators with production settings on a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtide.llm import (
    decontamination,
    licenses,
    line_dedup,
    pieces,
    quality,
    simhash,
    substring_dedup,
    surrogates,
)
from showtide.llm import token_counts, url_filter
from showtide.llm.url_filter import UrlRule
from showtide.sources import files

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Public placeholder key that lets `replaced_pii` run without configuration. It provides no security.
_DEMO_KEY = "demonstration key"

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?</\1>|<[^<>]*+>|&#?\w+;"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `folder` without enforcing a schema."""
    return spark.read.parquet(files.join_path(folder, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.split_items(read_table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Hostnames are segmented using word counts from the pages."""
    pages = read_table(spark, folder, "pages")
    word_counts = url_filter.count_words(
        pages.select(F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"))
    )
    return url_filter.classify_urls(pages, word_counts, URL_RULES)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents"))


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its SentencePiece ids, decoded text and byte spans."""
    encoded = pieces.encode(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(PIECE_MODEL),
        verify=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.xxhash64("begins", "ends").alias("spans_hash"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic text signals, quality score and filter decision."""
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = quality.score_quality(read_table(spark, folder, "documents"))
    return scored.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality", "votes_against"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect license texts and notices in each document."""
    return licenses.detect_licenses(
        read_table(spark, folder, "documents"), licenses.create_template_table(spark)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and report which items match."""
    return decontamination.detect_contamination(
        read_table(spark, folder, "documents"), read_benchmark_items(spark, folder)
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return per-document removal stats and a hash of the remainder."""
    deduped = substring_dedup.remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    )
    n_removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        n_removed,
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def replaced_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each document with surrogates, using the key configured in `spark.showtide.surrogate.secret`."""
    secret_key = spark.conf.get("spark.showtide.surrogate.secret", _DEMO_KEY)
    return surrogates.replace_pii(
        read_table(spark, folder, "documents"), secret_key.encode()
    )
