"""Line similarity over character shingles: MinHash LSH bands for candidate generation, and exact Jaccard similarity.

A whole signature is computed with one hash per shingle (one-permutation hashing, Li et al. 2012). Empty bins are
densified by copying the first non-empty bin in a fixed random probe order (Shrivastava 2017), so the probability
that two lines agree on a given bin equals their Jaccard similarity, even for short lines.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showtide.functions.arrays import stripes
from showtide.llm.batches import mix64, run_start_mask, text_bytes

NUM_BINS = 256

_VALUE_BITS = 24
_EMPTY_BIN = np.uint32(0xFFFFFFFF)
_PROBE_OFFSETS = np.concatenate(
    [[0], np.random.default_rng(0).permutation(np.arange(1, NUM_BINS))]
)
_PROBES_PER_BATCH = 4
_SHINGLES_PER_BATCH = 4096

# The multipliers of MurmurHash3's 32-bit finalizer.
_SPREAD = np.uint32(0x85EBCA6B)
_FINISH = np.uint32(0xC2B2AE35)


def collision_probability(similarity: float, band_size: int) -> float:
    """Return the probability that two lines with this similarity share at least one band of `band_size` bins."""
    return 1 - (1 - similarity**band_size) ** (NUM_BINS // band_size)


def rows_per_band(threshold: float, recall: float) -> int:
    """Return the largest band size that finds a pair at `threshold` with probability at least `recall`."""
    return max(
        (
            band_size
            for band_size in range(1, NUM_BINS + 1)
            if collision_probability(threshold, band_size) >= recall
        ),
        default=1,
    )


def band_keys(lines: pa.Array, shingle_size: int, band_size: int) -> np.ndarray:
    """Return 64-bit LSH band keys as an array of shape `(num_bands, num_lines)`."""
    num_bands = NUM_BINS // band_size
    signatures = _densify(_binned_minima(lines, shingle_size))[
        : num_bands * band_size
    ].reshape(band_size, num_bands, len(lines))
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))[:, None]
    for values in signatures:
        keys = mix64(keys ^ values)
    return keys.view(np.int64)


def shingle_codes(lines: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and the line index of every shingle, in line order."""
    code_points, lengths = _code_points(lines, shingle_size)
    hashes = np.zeros(len(code_points) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes = mix64(hashes ^ code_points[offset : offset + len(hashes)])
    within_line = np.ones(len(hashes), bool)
    within_line[np.cumsum(lengths)[:, None] - np.arange(1, shingle_size)] = False
    return hashes[within_line], np.repeat(
        np.arange(len(lines)), lengths - shingle_size + 1
    )


def jaccard_matrix(hashes: np.ndarray, line_indices: np.ndarray) -> np.ndarray:
    """Compute pairwise Jaccard similarity from a few lines' `shingle_codes`. A matrix product counts intersections."""
    num_lines = line_indices[-1] + 1
    order = np.argsort(hashes)
    line_indices = line_indices[order]
    columns = np.cumsum(run_start_mask(hashes[order])) - 1
    intersections = np.zeros((num_lines, num_lines))
    for stripe in stripes(int(columns[-1]) + 1, _SHINGLES_PER_BATCH):
        entries = slice(*columns.searchsorted((stripe.start, stripe.stop)))
        incidence = np.zeros((num_lines, stripe.stop - stripe.start), np.float32)
        incidence[line_indices[entries], columns[entries] - stripe.start] = 1
        intersections += incidence @ incidence.T
    set_sizes = intersections.diagonal()
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _code_points(lines: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all code points with trailing padding, and each line's length. Short lines are padded to one shingle."""
    padded = pc.utf8_rpad(lines, shingle_size, "\n")
    joined = text_bytes(padded)[0].tobytes().decode() + "\n" * shingle_size
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(padded).to_numpy(),
    )


def _binned_minima(lines: pa.Array, shingle_size: int) -> np.ndarray:
    code_points, lengths = _code_points(lines, shingle_size)
    hashes = np.zeros(len(code_points) - shingle_size, np.uint32)
    for offset in range(shingle_size):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _SPREAD
    hashes ^= hashes >> 15
    hashes *= _FINISH

    flat_indices = (hashes >> _VALUE_BITS) * np.uint32(len(lines)) + np.repeat(
        np.arange(len(lines), dtype=np.uint32), lengths
    )
    hashes &= (1 << _VALUE_BITS) - 1
    hashes[np.cumsum(lengths)[:, None] - np.arange(1, shingle_size)] = _EMPTY_BIN
    minima = np.full(NUM_BINS * len(lines), _EMPTY_BIN)
    np.minimum.at(minima, flat_indices, hashes)
    return minima.reshape(NUM_BINS, len(lines))


def _densify(minima: np.ndarray) -> np.ndarray:
    """Fill empty bins by probing. The probe index goes in the high bits, so the minimum selects the first hit."""
    signatures = minima.copy()
    bins = np.arange(NUM_BINS)
    pending_lines = np.arange(minima.shape[1])
    values = minima.copy()
    for probe in range(1, NUM_BINS):
        np.minimum(
            values,
            minima[(bins + _PROBE_OFFSETS[probe]) % NUM_BINS]
            | np.uint32(probe << _VALUE_BITS),
            out=values,
        )
        if probe % _PROBES_PER_BATCH == 0:
            has_empty_bins = values.max(axis=0) == _EMPTY_BIN
            if 2 * has_empty_bins.sum() <= len(has_empty_bins):
                signatures[:, pending_lines] = values
                pending_lines = pending_lines[has_empty_bins]
                values = values.compress(has_empty_bins, 1)
                minima = minima.compress(has_empty_bins, 1)
            if not len(pending_lines):
                break
    signatures[:, pending_lines] = values
    return signatures
