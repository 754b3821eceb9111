"""Count tokens without materializing the tokenized corpus.

An Arrow UDF processes texts in batches of equal byte size and splits them at boundaries that no token can cross.
Each distinct chunk in a batch is encoded once and only lengths are returned, so neither a single long text nor a
series of them inflates the tokenizer's memory usage.
"""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from showtide.llm.batches import lengths_to_offsets, text_bytes, slice_texts, to_binary
from showtide.llm.documents import sanitize_text

_BYTES_PER_CALL = 1 << 16

# Matches tokens with a space or newline, in any tokenizer representation, after a non-whitespace character.
_CROSS_WORD_PATTERN = re.compile(r"[^\s▁ĠĊčĉÂł][ \n▁ĠĊ]")
_PROBE_TEXT = (
    "It's 10 o'clock , déjà vu  twice\nover\n\n(see: a b) ½ ΟΔΟΣ 東京 x ́y -1 ?"
)


class _TokenCounter(NamedTuple):
    """A tokenizer's counting function and the separators before which its input can safely be split."""

    lengths: Callable[[list[str]], list[int]]
    separators: bytes
    restores_separator: bool


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = 8 << 20
) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens)` for every row, using a `tokenizers` .json or SentencePiece .model file.

    No special tokens are added, truncation and padding are disabled, and special token strings in the text get the
    library's default handling. Null or empty text has zero tokens. Null and duplicate ids are passed through. The
    file is read on the driver. Texts are not split if the tokenizer has tokens that can span words.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    load_counter = (
        _load_json_counter
        if str(tokenizer_path).endswith(".json")
        else _load_sentencepiece_counter
    )

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or _disable_unsafe_splitting(
                load_counter(model_broadcast.value)
            )
            yield pa.array(
                np.concatenate(
                    [
                        _count_batch_tokens(batch, counter)
                        for batch in slice_texts(texts, batch_bytes)
                    ]
                )
            )

    n_bytes = F.octet_length(sanitize_text()).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        count_tokens_udf(sanitize_text()).alias("n_tokens"),
    )


def _load_json_counter(source: bytes) -> _TokenCounter:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    has_rstrip_tokens = any(
        token.rstrip for token in tokenizer.get_added_tokens_decoder().values()
    )
    unsafe_to_split = has_rstrip_tokens or any(
        map(_CROSS_WORD_PATTERN.search, tokenizer.get_vocab())
    )
    return _TokenCounter(
        get_token_counts, b"" if unsafe_to_split else b" \n", restores_separator=False
    )


def _load_sentencepiece_counter(source: bytes) -> _TokenCounter:
    processor = SentencePieceProcessor(model_proto=source)

    def get_token_counts(texts: list[str]) -> list[int]:
        return [len(ids) for ids in processor.encode(texts, num_threads=1)]

    unsafe_to_split = any(
        map(
            _CROSS_WORD_PATTERN.search,
            processor.id_to_piece(list(range(processor.get_piece_size()))),
        )
    )
    return _TokenCounter(
        get_token_counts,
        b"" if unsafe_to_split else b" ",
        restores_separator=processor.normalize("a") != "a",
    )


def _disable_unsafe_splitting(counter: _TokenCounter) -> _TokenCounter:
    """Disable splitting if it changes the probe text's token count, e.g. when the tokenizer prefixes every input."""
    counts_match = _count_batch_tokens(
        pa.array([_PROBE_TEXT]), counter
    ).tolist() == counter.lengths([_PROBE_TEXT])
    return counter if counts_match else counter._replace(separators=b"")


def _safe_split_mask(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    """Return a mask of single separators that lie between two visible characters of the same text.

    The preceding character must be ASCII or in U+00C0 to U+07FF, a range with no Unicode whitespace.
    """
    split_mask = np.zeros(len(data) + 1, bool)
    for separator in separators:
        split_mask[:-1] |= data == separator
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    split_mask[1:] &= is_visible
    split_mask[:-2] &= data[1:] > 0x20
    split_mask[offsets] = split_mask[offsets - 1] = False
    return split_mask


def _count_batch_tokens(texts: pa.Array, counter: _TokenCounter) -> np.ndarray:
    data, offsets = text_bytes(texts)
    split_mask = _safe_split_mask(data, offsets, counter.separators)
    is_chunk_start = split_mask.copy()
    is_chunk_start[offsets] = True
    starts = np.flatnonzero(is_chunk_start)
    first_chunk_indices = np.searchsorted(starts, offsets)
    if counter.restores_separator:
        data = data[~split_mask[:-1]]
        starts = starts - lengths_to_offsets(split_mask[starts[:-1]])
    chunks = to_binary(data, starts).dictionary_encode()
    batches = slice_texts(chunks.dictionary.cast(pa.string()), _BYTES_PER_CALL)
    token_counts = np.fromiter(
        (count for batch in batches for count in counter.lengths(batch.to_pylist())),
        np.int32,
    )
    return np.diff(
        lengths_to_offsets(token_counts[chunks.indices.to_numpy()])[first_chunk_indices]
    )
