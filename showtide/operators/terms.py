"""Bag-of-words features for shows: terms from the catalogue, weighted by TF-IDF or BM25."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import SHOW
from showtide.functions.text import word_bigrams, tokenize_words
from showtide.functions.vectors import safe_divide

TEXT_FIELDS = ("title", "actors", "director", "genres", "category")


def count_show_terms(catalog: DataFrame) -> DataFrame:
    """Count the unigrams and bigrams in each show's concatenated text fields."""
    tokenized = catalog.select(
        SHOW, tokenize_words(F.concat_ws(" ", *TEXT_FIELDS)).alias("words")
    )
    terms = tokenized.select(
        SHOW, F.explode(F.concat("words", word_bigrams(F.col("words")))).alias("term")
    )
    return terms.groupBy(SHOW, "term").agg(F.count("*").alias("tf"))


def tfidf(terms: DataFrame, min_df: int = 5) -> DataFrame:
    """Compute smoothed TF-IDF weights, L2-normalized per show, for terms that occur in at least `min_df` shows."""
    num_shows = terms.agg(F.count_distinct(SHOW)).scalar()
    frequent_terms = _with_document_frequency(terms).filter(F.col("df") >= min_df)
    raw_weights = frequent_terms.withColumn(
        "raw", F.col("tf") * F.log((num_shows + 1) / (F.col("df") + 1))
    )
    norms = raw_weights.groupBy(SHOW).agg(
        F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length")
    )
    return raw_weights.join(norms, SHOW).select(
        SHOW, "term", "df", safe_divide("raw", "length").alias("weight")
    )


def bm25(terms: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Compute BM25 weights for all terms. `k1` controls term frequency saturation and `b` length normalization."""
    doc_lengths = terms.groupBy(SHOW).agg(F.sum("tf").alias("length"))
    num_shows, mean_length = doc_lengths.agg(F.count("*"), F.avg("length")).first()
    idf = F.log1p((num_shows - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = k1 * (1 - b + b * F.col("length") / F.lit(mean_length))
    weight = idf * F.col("tf") * (k1 + 1) / (F.col("tf") + length_norm)
    return (
        _with_document_frequency(terms)
        .join(doc_lengths, SHOW)
        .select(SHOW, "term", "df", weight.alias("weight"))
    )


def _with_document_frequency(terms: DataFrame) -> DataFrame:
    """Add `df`, the number of shows that contain each term.

    Uses an aggregation and a join, because a window would send all shows with a common term to one task.
    """
    return terms.join(terms.groupBy("term").agg(F.count("*").alias("df")), "term")
