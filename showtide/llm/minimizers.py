"""Minimizers (Roberts et al. 2004): each byte window is keyed by its seed (k-mer) with the smallest hash.

Identical windows get the same key regardless of position, and adjacent windows usually share a key. A text therefore
splits into a few runs of windows, and duplicates of a window can only occur in runs with the same key.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from showtide.functions.arrays import stripes
from showtide.llm.batches import mix64, run_start_mask

_WINDOWS_PER_BATCH = 1 << 15


class MinimizerRuns(NamedTuple):
    """Parallel arrays of each run's text index, half-open range of window start offsets, and minimizer key."""

    texts: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def iter_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, seed_size: int
) -> Iterator[MinimizerRuns]:
    """Yield runs that cover every `window_size`-byte window of the texts delimited by `offsets` exactly once.

    The windows in a run share one occurrence of their seed, each at a different offset, so no two are identical.
    """
    last_starts = offsets[1:] - window_size
    boundaries = np.union1d(offsets, last_starts + 1)
    for stripe in stripes(len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _seed_hashes(
            data[stripe.start : stripe.stop + window_size - 1], seed_size
        )
        minimizer_positions = _sliding_argmin(hashes, window_size - seed_size + 1)
        is_run_start = run_start_mask(minimizer_positions)
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [stripe.start, stripe.stop]))]
            - stripe.start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        begins = run_starts + stripe.start
        ends = np.append(run_starts[1:] + stripe.start, stripe.stop)
        text_indices = np.searchsorted(offsets, begins, "right") - 1
        within_text = begins <= last_starts[text_indices]
        runs = (
            text_indices,
            begins - offsets[text_indices],
            ends - offsets[text_indices],
            hashes[minimizer_positions[run_starts]].view(np.int64),
        )
        yield MinimizerRuns(*(values[within_text] for values in runs))


def joined_repeats(runs: MinimizerRuns) -> MinimizerRuns:
    """Merge consecutive runs with the same text and key into at most two.

    Periodic text produces one run per period, all with the same key. Two runs are enough to detect the repetition.
    """
    is_group_start = run_start_mask(runs.keys) | run_start_mask(runs.texts)
    keep_mask = is_group_start | np.roll(is_group_start, 1)
    return MinimizerRuns(
        runs.texts[keep_mask],
        runs.begins[keep_mask],
        runs.ends[np.roll(keep_mask, -1)],
        runs.keys[keep_mask],
    )


def _seed_hashes(data: np.ndarray, seed_size: int) -> np.ndarray:
    """Hash the `seed_size` bytes at each position by repeatedly combining two possibly overlapping halves."""
    span = 8 if seed_size >= 8 else 1
    hashes = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,)).astype(
        np.uint64
    )
    while span < seed_size:
        step = min(span, seed_size - span)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        span = span + step
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each window of `window_size` hashes, comparing the top 40 bits."""
    position_mask = np.uint64((1 << 24) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & position_mask).view(np.int64)
