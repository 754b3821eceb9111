"""Text sanitization for all operators, and document keys for those that compare documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ["ordinal", "edition"]

_NULL_ID_ORDINAL = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_doc_keys(docs: DataFrame) -> DataFrame:
    """Return the two non-null `DOC_KEY_COLUMNS`, `doc_id`, `text`, and the full input `row` as a struct.

    The keys order documents by id, nulls last. Rows with the same id and text count as one document and share its
    result. Different texts with the same id are separate documents, ordered by text hash.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_ORDINAL)).alias(
            "ordinal"
        ),
        F.xxhash64(F.col("text").cast("string")).alias("edition"),
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        F.struct("*").alias("row"),
    )
