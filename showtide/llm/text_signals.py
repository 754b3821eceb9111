"""Document-level counts used by the quality rules.

A word is a run of characters other than ASCII whitespace. Only lines that contain a word are counted.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from showtide.functions.arrays import list_lengths
from showtide.llm.batches import (
    lengths_to_offsets,
    text_bytes,
    slice_texts,
    to_binary,
    word_spans,
)

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines equal to an earlier line of the text",
    "n_repeat_words": "words in a window of three that the text has twice or more, the first time included",
    "n_lines": "lines",
    "n_echoes": "words equal to the word before",
    "n_stop_words": "function words of English, German, French or Spanish",
    "n_plain_words": "words of letters, with ordinary punctuation at most",
    "n_capital_words": "words wholly in capitals",
    "n_exclamations": "words that end in an exclamation mark",
    "n_sentence_ends": "words that end in a full stop or a question mark",
}

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from or have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los del se las por con no una su para es al
""".split()
_PLAIN_WORD_PATTERN = (
    r"""^[("'«“‘¿¡]?[\pL\pM]+(?:['’-][\pL\pM]+)*[)"'»”’]?[.,;:?!]?[)"'»”’]?$"""
)
_BYTES_PER_BATCH = 1 << 21


def text_signals(text: Column) -> Column:
    """Return a struct of all `SIGNALS` for `text`, which must not be null."""

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in SIGNALS)}>")
    def compute_signals(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_signals(batch)
                for batch in slice_texts(texts, _BYTES_PER_BATCH)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter on its result.
    return compute_signals.asNondeterministic()(text)


def _compute_batch_signals(texts: pa.Array) -> pa.StructArray:
    data, offsets = text_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends, n_words = word_spans(is_word_byte, offsets)
    words = to_binary(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_ids = words.indices.to_numpy().astype(np.int64)
    text_ids = np.repeat(np.arange(len(texts)), n_words)

    per_word = {
        name: values[word_ids]
        for name, values in _word_features(words.dictionary.cast(pa.string())).items()
    }
    per_word["n_repeat_words"] = _repeated_window_mask(
        word_ids, text_ids, len(words.dictionary)
    )
    per_word["n_echoes"] = np.zeros(len(word_ids), bool)
    per_word["n_echoes"][1:] = (word_ids[1:] == word_ids[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )

    counts = {
        name: np.diff(lengths_to_offsets(values)[lengths_to_offsets(n_words)])
        for name, values in per_word.items()
    }
    counts |= {"n_words": n_words, **_line_counts(texts)}
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in SIGNALS], list(SIGNALS)
    )


def _word_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Compute each distinct word's contribution to the signal counts."""
    data, offsets = text_bytes(vocabulary)
    last_bytes = data[offsets[1:] - 1]
    is_symbol = np.isin(np.arange(256), list(b"#*$%&|<>"))
    features = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)),
        "n_stop_words": pc.is_in(vocabulary, pa.array(_STOP_WORDS)),
        "n_plain_words": pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN),
        "n_capital_words": pc.utf8_is_upper(vocabulary),
        "n_exclamations": last_bytes == ord("!"),
        "n_sentence_ends": (last_bytes == ord(".")) | (last_bytes == ord("?")),
    }
    return {name: np.asarray(values) for name, values in features.items()}


def _dictionary_encode(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer ids below `len(values)`, with equal values sharing an id."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _repeated_window_mask(
    word_ids: np.ndarray, text_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    mask = np.zeros(len(word_ids), bool)
    bigram_ids = _dictionary_encode(
        (text_ids[:-2] * vocab_size + word_ids[:-2]) * vocab_size + word_ids[1:-1]
    )
    candidate_starts = np.flatnonzero(
        (text_ids[:-2] == text_ids[2:]) & (np.bincount(bigram_ids)[bigram_ids] > 1)
    )
    trigram_ids = _dictionary_encode(
        bigram_ids[candidate_starts] * vocab_size + word_ids[candidate_starts + 2]
    )
    repeated_starts = candidate_starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_ids = np.repeat(np.arange(len(texts)), list_lengths(lines))[
        np.asarray(is_nonblank)
    ]
    unique_keys = np.unique(
        _dictionary_encode(lines.flatten().filter(is_nonblank)) * len(texts) + text_ids
    )
    n_lines = np.bincount(text_ids, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(unique_keys % len(texts), minlength=len(texts)),
    }
