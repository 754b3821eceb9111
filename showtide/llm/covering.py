"""A covering code whose codewords serve as anchor points for 64-bit fingerprints (Afrati et al. 2014).

The code is the direct sum of two perfect Golay codes over the low 46 bits. It has 2^24 codewords, and every
fingerprint is within Hamming distance 3 + 3 of its nearest anchor. If two fingerprints differ in at most d bits, each
is therefore within 6 + d bits of the other's nearest anchor. For d = 3 that is about 340 anchors, or one in 49,000.
"""

from collections.abc import Iterator

import numpy as np

COVERING_RADIUS = 6

# The Golay code has 12 message bits and 11 check bits, and the generator x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_MESSAGE_BITS = 12
_CHECK_BITS = 11
_GENERATOR = 0b110001110101
_HALF_BITS = _MESSAGE_BITS + _CHECK_BITS


def golay_words() -> np.ndarray:
    """Return all 4,096 Golay codewords, indexed by message."""
    shifted = np.arange(1 << _MESSAGE_BITS, dtype=np.int32) << _CHECK_BITS
    remainder = shifted.copy()
    for bit in reversed(range(_MESSAGE_BITS)):
        remainder ^= (remainder >> (bit + _CHECK_BITS) & 1) * (_GENERATOR << bit)
    return shifted | remainder


def build_syndrome_tables(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Build per-syndrome lookup tables of the messages and distances of all codewords within `radius`, nearest first.

    The code is linear, so these 2,048 rows cover both halves of every fingerprint.
    """
    distances = np.bitwise_count(
        np.arange(1 << _CHECK_BITS, dtype=np.int32)[:, None] ^ golay_words()
    )
    nearest = np.argsort(distances, axis=1, kind="stable")[
        :, : (distances <= radius).sum(axis=1).max()
    ]
    return nearest.astype(np.int16), np.take_along_axis(distances, nearest, axis=1)


def nearest_anchors(fingerprints: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """Return the id of the nearest anchor for each fingerprint."""
    messages, syndromes = _messages_and_syndromes(fingerprints)
    low, high = messages ^ nearest[syndromes, 0]
    return high << _MESSAGE_BITS | low


def anchors_within(
    fingerprints: np.ndarray, radius: int, nearest: np.ndarray, distances: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of fingerprints, each with a matrix of all anchors within Hamming distance `radius`.

    The distribution of codeword distances from a fingerprint half depends only on the distance to its nearest
    codeword. Fingerprints that agree on this distance for both halves therefore use the same lookup table columns.
    """
    messages, syndromes = _messages_and_syndromes(fingerprints)
    group_keys = distances[syndromes[0], 0] * 4 + distances[syndromes[1], 0]
    for group_key in np.unique(group_keys):
        rows = np.flatnonzero(group_keys == group_key)
        cols = np.nonzero(np.add.outer(*distances[syndromes[:, rows[0]]]) <= radius)
        low, high = (
            messages[half, rows, None]
            ^ nearest[syndromes[half, rows, None], cols[half]]
            for half in (0, 1)
        )
        yield fingerprints[rows], high << _MESSAGE_BITS | low


def _messages_and_syndromes(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    halves = (
        np.stack([fingerprints, fingerprints >> _HALF_BITS]) & ((1 << _HALF_BITS) - 1)
    ).astype(np.int32)
    messages = halves >> _CHECK_BITS
    return messages, halves ^ golay_words()[messages]
