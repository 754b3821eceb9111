"""An inverted index with block-max WAND search (Ding and Suel 2011), vectorized across queries."""

from collections.abc import Iterator

import numpy as np

from showtide.functions.arrays import find_positions
from showtide.llm.batches import run_start_mask

_FILTER_MASK = (1 << 22) - 1


class BlockMaxIndex:
    """Posting lists of entries with integer impact scores, plus the maximum impact per list and per block.

    All lists are stored in one array, sorted by term and entry. Each ends with a sentinel posting past the last
    entry, so a cursor never runs off the end of its list.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ) -> None:
        self._hashes, terms = np.unique(hashes, return_inverse=True)
        self._maybe_known = np.zeros(_FILTER_MASK + 1, bool)
        self._maybe_known[self._hashes & _FILTER_MASK] = True
        self._end = int(entries.max(initial=-1)) + 1

        unique_terms = np.arange(len(self._hashes))
        keys = np.concatenate(
            [self._key(terms, entries), self._key(unique_terms, self._end)]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.concatenate([impacts, np.zeros_like(unique_terms)])[order]
        terms, self._entries = np.divmod(self._keys, self._end + 1)

        list_starts = np.flatnonzero(run_start_mask(terms))
        is_block_start = (np.arange(len(terms)) - list_starts[terms]) % block_size == 0
        self._list_max = np.maximum.reduceat(self._impacts, list_starts)
        self._block_max = np.maximum.reduceat(
            self._impacts, np.flatnonzero(is_block_start)
        )
        self._block_keys = self._keys[np.roll(is_block_start, -1)]

    def known_terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the `hashes` that have a posting list."""
        positions = np.flatnonzero(self._maybe_known[hashes & _FILTER_MASK])
        terms = find_positions(self._hashes, hashes[positions])
        return positions[terms >= 0], terms[terms >= 0]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield every `(query, entry, score)` with a score of at least `threshold`, which must be positive.

        `queries` and `terms` are parallel arrays of distinct query-term pairs. Each pair has a cursor into the term's
        posting list.
        """
        cursors = self._entries[self._seek(terms, 0)]
        while len(queries):
            order = np.argsort(self._key(queries, cursors), kind="stable")
            queries = queries[order]
            terms = terms[order]
            cursors = cursors[order]
            is_query_start = run_start_mask(queries)
            query_starts = np.flatnonzero(is_query_start)
            query_idx = np.cumsum(is_query_start) - 1

            # The pivot is the first entry where the cumulative score upper bound reaches the threshold.
            upper_bounds = np.cumsum(self._list_max[terms])
            upper_bounds -= (upper_bounds - self._list_max[terms])[query_starts][
                query_idx
            ]
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= threshold, cursors, self._end), query_starts
            )
            has_pivot = pivots < self._end
            leading = np.flatnonzero(
                has_pivot[query_idx] & (cursors <= pivots[query_idx])
            )
            leading_terms = terms[leading]
            leading_query_idx = query_idx[leading]

            # Score the pivot only if its block-max upper bound also reaches the threshold.
            blocks = np.searchsorted(
                self._block_keys, self._key(leading_terms, pivots[leading_query_idx])
            )
            is_candidate = (
                np.bincount(
                    leading_query_idx, self._block_max[blocks], len(query_starts)
                )
                >= threshold
            )
            scores = self._scores(
                leading_terms[is_candidate[leading_query_idx]],
                leading_query_idx[is_candidate[leading_query_idx]],
                pivots,
            )
            hits = np.flatnonzero(scores >= threshold)
            yield from zip(
                queries[query_starts[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )

            # Otherwise skip ahead: nothing can match until one of these blocks ends or the next cursor is reached.
            skip_limits = cursors.copy()
            skip_limits[leading] = np.minimum(
                self._block_keys[blocks] % (self._end + 1) + 1, self._end
            )
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(skip_limits, query_starts)
            )
            cursors[leading] = self._entries[
                self._seek(leading_terms, targets[leading_query_idx])
            ]
            is_active = has_pivot[query_idx] & (cursors < self._end)
            queries = queries[is_active]
            terms = terms[is_active]
            cursors = cursors[is_active]

    def _scores(
        self, terms: np.ndarray, query_idx: np.ndarray, pivots: np.ndarray
    ) -> np.ndarray:
        postings = self._seek(terms, pivots[query_idx])
        impacts = np.where(
            self._entries[postings] == pivots[query_idx], self._impacts[postings], 0
        )
        return np.bincount(query_idx, impacts, len(pivots)).astype(np.int64)

    def _seek(self, terms: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        """Return the index of each term's first posting at or after the given entry."""
        return np.searchsorted(self._keys, self._key(terms, entries))

    def _key(self, major_key: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return major_key * (self._end + 1) + entries
