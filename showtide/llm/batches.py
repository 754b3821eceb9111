"""Executor-side text helpers: flat byte buffers for Arrow columns, and batching by size rather than row count."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd 64-bit hash multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets delimiting each text. The input must have no nulls."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary_texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the segments of `data` between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split `texts` into slices of about `target_bytes` each."""
    return (
        texts[rows]
        for rows in slice_by_size(pc.binary_length(texts).to_numpy() + 1, target_bytes)
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int, per_row: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has about `target_bytes` in `column`, counting `per_row` bytes of overhead per row."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch[column]).to_numpy() + per_row, target_bytes
        ):
            yield batch[rows]


def word_spans(
    is_word_byte: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of word bytes, and the word count of each text."""
    mid_word = np.zeros(len(is_word_byte) + 1, bool)
    mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fast, bijective bit mixer to unsigned 64-bit values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    return values
