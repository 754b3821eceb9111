"""Test document generators. All words and edge-case values are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtide.operators.ordering import create_local_table

_SYLLABLES = "ka lo mi ren tu sha vé dor ül pin ba zo qui nex sta gro fy wen".split()
_FUNCTION_WORDS = "the of and to a in is that it for".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row ordinal edition line line_no kept key matches signals quality n_words fingerprint root salt
    contaminated sent ids names host path verdict odd.name""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ΟΔΟΣ 東京 😀 𓀀 ﬁ ① é",
    "no break wide\x1cfile\x00null\x85next line",
    "  <s> </s> <unk> <|endoftext|> a<|startoftext|> b ▁ ▁▁c  ",
    "line\r\nline\r\n\n\nline\n",
    "a" * 3000,
    "la " * 700,
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate a single line of random sentences with a realistic proportion of function words."""
    rng, words = random.Random(str(seed)), []
    for i in range(1, n_words + 1):
        random_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        words.append(
            (rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else random_word)
            + "." * (i % 11 == 0)
        )
    return " ".join(words)


def replace_random_words(text: str, seed: object, n_replacements: int) -> str:
    """Return `text` with `n_replacements` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = "".join(rng.choices(_SYLLABLES, k=2))
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, plus a null column and conflicting column names."""
    df = create_local_table(spark, list(rows), "doc_id long, text string").repartition(
        3
    )
    return df.select(
        "*",
        F.lit(None).cast("string").alias("lang"),
        *[F.lit(-1).alias(name) for name in CONFLICTING_COLUMNS]
    )


def with_edge_case_ids(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign sequential IDs, then append an exact duplicate of the last row and a copy with a null ID."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (None, rows[-1][1])]
