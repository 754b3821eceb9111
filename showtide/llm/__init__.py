"""Corpus preparation for language-model training: filtering, deduplication, scanning and tokenisation.

Operators read `doc_id` and `text` and ignore all other columns, regardless of name. Unless documented otherwise, an
operator returns one row per input row, treats null text as empty, never truncates text, and returns no rows for
empty input. Functions that filter or rewrite documents preserve their input columns.

The rest of the package never imports this subpackage.
"""
