"""Normalisation and tokenisation for free-text fields in the show catalogue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of Unicode letters and decimal digits.
_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a genre, category or name. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def labels(texts: Column | str) -> Column:
    """Return the distinct, non-empty normalised labels in first-seen order. A null array becomes an empty array."""
    normalized = F.transform(texts, lambda text: F.lower(F.trim(text)))
    distinct_labels = F.array_distinct(F.filter(normalized, lambda text: text != ""))
    return F.coalesce(distinct_labels, F.array().cast("array<string>"))


def extract_people() -> Column:
    """Return the distinct normalised names of a catalogue row's actors and director."""
    return F.array_union(labels("actors"), labels(F.array("director")))


def tokenize_words(text: Column | str) -> Column:
    """Split `text` into lowercase words, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def word_bigrams(words: Column) -> Column:
    """Return each pair of consecutive words, joined by a space."""
    num_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda a, b: F.concat_ws(" ", a, b),
    )
