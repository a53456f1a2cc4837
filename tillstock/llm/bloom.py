"""A pair of Bloom filters for detecting possible duplicate hashes.

All bits for a hash fall in one 64-bit word. A bit is set in ``once`` if any hash set it, and in
``twice`` if at least two did. A duplicate hash therefore has all its bits set in ``twice``, and
filter pairs can be merged in any order. Storage is sparse (non-zero words only), so a single task
can work with a filter sized for the whole corpus.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_BITS_PER_HASH = 4
_BIT_NUMBER_WIDTH = 6


def _words_and_bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    bits = np.zeros(len(hashes), np.uint64)
    for _ in range(_BITS_PER_HASH):
        bits |= np.uint64(1) << (hashes & np.uint64(63))
        hashes = hashes >> np.uint64(_BIT_NUMBER_WIDTH)
    return hashes.view(np.int64) % size, bits


def next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


@dataclass(frozen=True)
class SeenFilters:
    """A sparse filter pair: the indices of the non-zero words and their bits in each filter."""

    words: np.ndarray
    once: np.ndarray
    twice: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, size: int) -> "SeenFilters":
        """Build filters of ``size`` words from the hashes. ``size`` must be a power of two."""
        words, bits = _words_and_bits(hashes, size)
        return cls.merge([cls(words, bits, np.zeros_like(bits))])

    @classmethod
    def merge(cls, filters: Iterable["SeenFilters"]) -> "SeenFilters":
        """Merge filter pairs into a single pair that covers all their hashes."""
        words, once, twice = map(
            np.concatenate, zip(*((f.words, f.once, f.twice) for f in filters))
        )
        order = np.argsort(words)
        words, once, twice = words[order], once[order], twice[order]
        while (matches_next := words[1:] == words[:-1]).any():
            # Merge entries for the same word pairwise, halving the duplicates on each pass.
            rank = np.arange(len(words)) - np.searchsorted(words, words)
            first = np.flatnonzero(matches_next & (rank[:-1] % 2 == 0))
            twice[first] |= twice[first + 1] | (once[first] & once[first + 1])
            once[first] |= once[first + 1]
            words, once, twice = (
                np.delete(column, first + 1) for column in (words, once, twice)
            )
        return cls(words, once, twice)


class BloomFilter:
    """A dense filter of ``size`` words (a power of two) for membership tests.

    Word indices from a larger filter wrap around, adding false positives but no false negatives.
    """

    def __init__(self, words: np.ndarray, bits: np.ndarray, size: int):
        self._bits = np.zeros(size, np.uint64)
        np.bitwise_or.at(self._bits, words % size, bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        words, bits = _words_and_bits(hashes, len(self._bits))
        return self._bits[words] & bits == bits
