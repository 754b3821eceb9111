"""Executor-side NumPy helpers: Arrow conversions and vectorised operations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_values(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def to_matrix(column: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Copy a non-empty column of equal-length lists into a matrix with one row per list."""
    return flatten_values(column).astype(dtype).reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of `matrix` to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def stripes(count: int, size: int) -> Iterator[slice]:
    """Split `range(count)` into consecutive slices of at most `size` elements."""
    size = max(size, 1)
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, i.e. the exclusive prefix sum of `lengths`."""
    return np.cumsum(lengths) - lengths


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of indices."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def find_positions(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the index of each of `ids` in `sorted_ids`, or -1 if not found."""
    if len(sorted_ids) == 0:
        return np.full(ids.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return np.where(sorted_ids[indices] == ids, indices, -1)


def unique_with_counts(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique values, inverse indices and counts for integers from 0 up to `upper_bound`.

    Counting is cheaper than sorting unless the value range is much larger than the number of values.
    """
    if upper_bound > 8 * len(values):
        return np.unique(values, return_inverse=True, return_counts=True)
    counts = np.bincount(values)
    unique_values = np.flatnonzero(counts)
    return unique_values, (np.cumsum(counts > 0) - 1)[values], counts[unique_values]


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group `rows` by key and return the sorted unique keys with the sum of each group.

    Groups of three or more rows are summed in double precision. Smaller groups would gain no accuracy from it.
    """
    width = rows.shape[1]
    fits_uint16 = len(keys) and 0 <= keys.min() and keys.max() < 2**16
    order = np.argsort(keys.astype(np.uint16) if fits_uint16 else keys, kind="stable")
    keys, is_boundary = keys[order], np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    offsets = np.flatnonzero(is_boundary)
    starts, counts = offsets[:-1], np.diff(offsets)
    sums = rows.take(order[starts], axis=0)
    pair_groups = np.flatnonzero(counts == 2)
    large_groups = np.flatnonzero(counts > 2)
    sums[pair_groups] += rows.take(order[starts[pair_groups] + 1], axis=0)
    bins = (
        np.arange(len(large_groups) * width)
        .reshape(-1, width)
        .repeat(counts[large_groups], axis=0)
    )
    group_rows = rows.take(order[np.repeat(counts > 2, counts)], axis=0)
    sums[large_groups] = np.bincount(
        bins.ravel(), group_rows.ravel(), len(large_groups) * width
    ).reshape(-1, width)
    return keys[starts], sums


def scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum `values` by index into a float32 array of length `size`, accumulating only the used indices in float64."""
    bin_lookup = np.zeros(size, np.int32)
    bin_lookup[indices] = np.arange(len(indices))
    bins = bin_lookup[indices]
    sums = bin_lookup.view(np.float32)
    sums[indices] = np.bincount(bins, values)[bins]
    return sums


def iter_dense_blocks(
    lengths: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    rows_per_block: int = 32,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split sparse rows into dense blocks so they can use dense matrix multiplication.

    Row r consists of the next `lengths[r]` entries of `columns` and `values`. Each block is yielded as its row slice,
    the distinct columns it uses, and a dense matrix restricted to those columns.
    """
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    width = int(columns.max(initial=0)) + 1
    for rows in stripes(len(lengths), rows_per_block):
        entries = slice(offsets[rows.start], offsets[rows.stop])
        used_columns, local_columns, _ = unique_with_counts(columns[entries], width)
        matrix = np.zeros((rows.stop - rows.start, len(used_columns)), values.dtype)
        matrix[np.repeat(np.arange(len(matrix)), lengths[rows]), local_columns] = (
            values[entries]
        )
        yield rows, used_columns, matrix


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-values)) without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softplus(values: np.ndarray) -> np.ndarray:
    """Compute ln(1 + exp(values)) without overflow. Unlike `np.logaddexp`, this uses SIMD instructions."""
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def round_half_up(values: np.ndarray, decimals: int | None) -> np.ndarray:
    """Round half away from zero, matching Spark. Return `values` unchanged if `decimals` is None."""
    if decimals is None:
        return values
    return (
        np.copysign(np.floor(np.abs(values) * 10**decimals + 0.5), values)
        / 10**decimals
    )


def best_per_row(
    scores: np.ndarray, ids: np.ndarray, k: int, decimals: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and ranks of the top `k` rounded scores in each row.

    Ties go to the lower id. `ids` has one id per column or one per element. Scores of -inf are excluded.
    """
    kth = max(scores.shape[1] - k, 0)
    tolerance = 0.0 if decimals is None else 2 * 10.0**-decimals
    thresholds = np.partition(scores, kth, axis=1)[:, kth, None] - tolerance
    rows, columns = np.nonzero(
        scores >= np.maximum(thresholds, np.finfo(scores.dtype).min)
    )
    tie_break = np.broadcast_to(ids, scores.shape)[rows, columns]
    columns = columns[
        np.lexsort((tie_break, -round_half_up(scores[rows, columns], decimals), rows))
    ]
    ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(np.int32)
    in_top_k = ranks <= k
    return rows[in_top_k], columns[in_top_k], ranks[in_top_k]
