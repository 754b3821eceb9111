"""Corpus pipeline: quality filtering, line and document deduplication, decontamination and tokenisation.

Each stage takes `(spark, docs, folder)` and processes the full output of the previous stage. All stages except the
last preserve their input columns. The first stage filters out null, empty and short texts, but later stages still
accept them, along with null ids, duplicate rows and empty tables, as documented by each operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtide.llm import decontamination, line_dedup, pieces, quality, simhash
from showtide.llm.queries import (
    PIECE_MODEL,
    read_benchmark_items,
    read_table,
    resolve_tokenizer_path,
)
from showtide.llm.tables import store
from showtide.sources.scratch import release


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents rejected by the weakly supervised quality model."""
    return quality.drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove duplicate lines, drop documents with no lines left, and recompute `n_chars` if present."""
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(deduped_df.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each SimHash near-duplicate cluster (3-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `folder`."""
    return decontamination.drop_contaminated(docs, read_benchmark_items(spark, folder))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise each document, returning its token ids (with EOS), byte spans, decoded text and token count."""
    encoded_df = pieces.encode(docs, resolve_tokenizer_path(PIECE_MODEL), verify=True)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the `documents` table in `folder`, materialising each stage's output as Parquet."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, folder))
        release(previous_docs)
    return docs
