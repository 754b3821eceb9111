"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

A BWT lists the symbol preceding each suffix, in sorted suffix order. Symbols are byte values plus one. Each string
ends in its own terminator, encoded as 0, which sorts by string index and never matches another symbol.

The merge follows Holt and McMillan (2014): an interleave maps each merged position to a shard's row, and each stable
sorting pass over the preceding symbols extends the correctly sorted prefix by that many symbols. As in Egidi and
Manzini (2017), the pass in which adjacent rows first differ gives their longest common prefix (LCP), and resolved
rows are skipped.
"""

from typing import NamedTuple

import numpy as np

from showtide.llm.batches import lengths_to_offsets, run_start_mask


class MergedSuffixes(NamedTuple):
    """Per-suffix arrays in merged order: string index, suffix length, and LCP length with the previous suffix."""

    strings: np.ndarray
    lengths: np.ndarray
    common: np.ndarray


def build_bwt(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the BWT of one shard, sorting suffixes by prefix doubling. `offsets` delimits the strings in `data`."""
    num_strings = len(offsets) - 1
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    ranks = symbols.astype(np.int64) + num_strings
    ranks[offsets[1:] + np.arange(num_strings)] = np.arange(num_strings)
    max_rank, prefix_len = num_strings + 256, 1
    while True:
        bits = max_rank.bit_length()
        keys = ranks.copy()
        for step in range(1, 63 // bits):
            keys <<= bits
            next_ranks = ranks[step * prefix_len :]
            keys[: len(next_ranks)] |= next_ranks
        order = np.argsort(keys)
        dense_ranks = np.cumsum(run_start_mask(keys[order]))
        max_rank = int(dense_ranks[-1])
        prefix_len = prefix_len * (63 // bits)
        if max_rank == len(symbols):
            return symbols[order - 1]
        ranks[order] = dense_ranks


def merge(shards: list[np.ndarray], depth: int) -> MergedSuffixes:
    """Merge the suffixes of all shards, sorted by their first `depth` symbols, using only the BWTs.

    Strings are numbered consecutively across shards, and LCP lengths are capped at `depth`.
    """
    symbols = np.concatenate(shards)
    offsets = lengths_to_offsets([len(shard) for shard in shards])
    lf_map = np.concatenate(
        [offset + _lf_mapping(shard) for offset, shard in zip(offsets, shards)]
    )
    empty_rows = np.concatenate(
        [
            offset + np.arange(np.sum(shard == 0))
            for offset, shard in zip(offsets, shards)
        ]
    )
    interleave, lcp = _refine_interleave(symbols, lf_map, depth)
    string_ids, lengths = (
        values.take(interleave)
        for values in _locate_suffixes(symbols, lf_map, empty_rows)
    )
    return MergedSuffixes(string_ids, lengths, np.minimum(lcp, lengths).clip(max=depth))


def _lf_mapping(symbols: np.ndarray) -> np.ndarray:
    """Compute the last-to-first (LF) mapping from each row to the row of the suffix starting one symbol earlier."""
    lf_map = np.empty(len(symbols), np.intp)
    lf_map[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    return lf_map


def _pack_prefixes(
    symbols: np.ndarray, lf_map: np.ndarray, stride: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first `stride` symbols packed into an integer, and the LF mapping applied `stride` times."""
    prefixes = np.zeros(len(symbols), np.int64)
    strided_lf = np.arange(len(symbols))
    shifted_symbols = symbols.astype(np.int64) << (stride - 1) * bits
    empty_rows = lf_map[symbols == 0]
    for _ in range(stride):
        prefixes[lf_map], strided_lf = shifted_symbols | prefixes >> bits, lf_map.take(
            strided_lf
        )
        prefixes[empty_rows] = 0
    return prefixes, strided_lf


def _refine_interleave(
    symbols: np.ndarray, lf_map: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleave and the LCP array, with LCPs computed as if terminators matched each other.

    Each pass handles as many symbols as fit in a machine word alongside a row position. Rows with the same prefix so
    far form a block, and `keys` holds the symbols following that prefix. Rows only move within their block, so the
    `targets` of a block's extended suffixes never change. A singleton block propagates its suffix one last time and
    then becomes inactive.
    """
    bits = max(int(symbols.max()).bit_length(), 8)
    pos_bits = len(symbols).bit_length()
    stride = (63 - pos_bits) // bits
    symbol_mask = (1 << bits) - 1
    prefixes, strided_lf = _pack_prefixes(symbols, lf_map, stride, bits)
    preceding_keys = np.where(prefixes & symbol_mask, prefixes << pos_bits, 0).take(
        strided_lf
    )

    # Each shard is already sorted, so this sort only merges them.
    rows = np.argsort(prefixes, kind="stable")
    keys = prefixes.take(rows)
    pos = np.arange(len(rows))
    targets = np.argsort(keys & symbol_mask > 0, kind="stable")
    is_start = pos == 0
    unresolved = np.ones(len(rows), bool)
    interleave = np.empty_like(rows)
    lcp = np.where(is_start, 0, depth)
    for prefix_len in range(stride, depth + stride, stride):
        splits = np.flatnonzero(
            (run_start_mask(keys) | (keys & symbol_mask == 0)) > is_start
        )
        differing_bits = np.frexp(keys.take(splits) ^ keys.take(splits - 1))[1]
        lcp[pos.take(splits)], is_start[splits] = (
            prefix_len - (differing_bits + bits - 1) // bits,
            True,
        )

        active = ~(is_start & np.append(is_start[1:], True))
        interleave[pos], unresolved[pos] = rows, active
        if not active.any():
            break
        order = (
            np.sort(preceding_keys.take(rows) | np.arange(len(rows)))
            & (1 << pos_bits) - 1
        )
        sources = order.compress(unresolved.take(targets))
        targets = targets.compress(active.take(order))
        rows = strided_lf.take(rows.take(sources))
        keys = keys.take(sources)
        pos = pos[active]
        is_start = is_start[active]
    return interleave, lcp


def _locate_suffixes(
    symbols: np.ndarray, lf_map: np.ndarray, empty_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index and suffix length by traversing every string backwards from its empty suffix."""
    string_ids, lengths = np.empty((2, len(symbols)), np.int32)
    rows = empty_rows
    active_ids = np.arange(len(empty_rows))
    length = 0
    while len(rows):
        string_ids[rows], lengths[rows] = active_ids, length
        has_previous = symbols[rows] != 0
        rows = lf_map[rows[has_previous]]
        active_ids = active_ids[has_previous]
        length = length + 1
    return string_ids, lengths
