"""Vectorised word splitting, line splitting and 64-bit hashing for batches of texts.

Words are delimited by ASCII whitespace and only A-Z are lower-cased, so every operation works
directly on UTF-8 bytes, regardless of script.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillstock.llm.batches import to_byte_strings
from tillstock.llm.ragged import Ragged, sizes_to_offsets, ranges

WHITE_SPACE = string.whitespace.encode()
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_CHUNK_BYTES = 8
_PREFIX_MASKS = np.array(
    [256**count - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)


def byte_class(byte_values: Iterable[int], negate: bool = False) -> bytes:
    """Build a ``bytes.translate`` table that maps the given bytes to 1 and all others to 0."""
    byte_set = set(byte_values)
    return bytes((byte in byte_set) != negate for byte in range(256))


WORD_BYTES = byte_class(WHITE_SPACE, negate=True)
LINE_BYTES = byte_class(b"\n", negate=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def generate_hash_seeds(count: int) -> np.ndarray:
    """Return deterministic, pseudorandom odd seeds, one per function in a hash family."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | np.uint64(
        1
    )


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a ``Texts`` buffer: start offsets grouped by text, and their lengths."""

    starts: Ragged
    lengths: np.ndarray


class Texts:
    """Texts packed into one buffer, each newline-terminated so no span crosses a text boundary."""

    def __init__(self, texts: np.ndarray, lower: bool = False):
        joined = b"\n".join([*texts, b""])
        self.buffer = joined.lower() if lower else joined
        self.offsets = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )

    @classmethod
    def lowered(cls, texts: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a lower-cased buffer from an Arrow column, treating nulls as empty strings."""
        return cls(to_byte_strings(texts), lower=True)

    def marks(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.buffer.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count each text's bytes in a byte class, which must not include the newline."""
        return Ragged(self.marks(byte_table), self.offsets).sums()

    def spans(self, byte_table: bytes) -> Spans:
        """Return the maximal runs of bytes in a byte class, which must not include the newline."""
        edges = np.flatnonzero(np.diff(self.marks(byte_table), prepend=False))
        starts = np.ascontiguousarray(edges[::2])
        return Spans(
            Ragged(starts, np.searchsorted(starts, self.offsets)), edges[1::2] - starts
        )

    def word_hashes(self) -> Ragged:
        return self.hashes(self.spans(WORD_BYTES))

    def hashes(self, spans: Spans) -> Ragged:
        """Hash the full contents of each span. Most words fit in the first 8-byte chunk."""
        starts = spans.starts.values
        lengths = spans.lengths
        hashes = (
            mix64(self.as_numbers(starts, lengths))
            + lengths.view(np.uint64) * _GOLDEN_GAMMA
        )
        long_idx = np.flatnonzero(lengths > _CHUNK_BYTES)
        n_extra = (lengths[long_idx] - 1) // _CHUNK_BYTES
        offsets = _CHUNK_BYTES * ranges(1, n_extra)
        chunks = self.as_numbers(
            starts[long_idx].repeat(n_extra) + offsets,
            lengths[long_idx].repeat(n_extra) - offsets,
        )
        chunk_hashes = mix64(mix64(chunks) + offsets.view(np.uint64))
        hashes[long_idx] += Ragged(chunk_hashes, sizes_to_offsets(n_extra)).sums()
        return spans.starts.holding(mix64(hashes))

    def as_numbers(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        return self._windows[starts] & _PREFIX_MASKS[np.minimum(lengths, _CHUNK_BYTES)]

    @cached_property
    def _windows(self) -> np.ndarray:
        return np.ndarray(
            len(self.buffer), "<u8", self.buffer + bytes(_CHUNK_BYTES), strides=(1,)
        )


def window_hashes(words: Ragged, width: int) -> Ragged:
    """Hash the n-gram of ``width`` words ending at each word, truncated at its text's start."""
    hashes = words.values.copy()
    for lag, weight in enumerate(generate_hash_seeds(width - 1), 1):
        hashes += words.shifted(lag, 0) * weight
    return words.holding(mix64(hashes))


def find_duplicate_pairs(hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``(left, right)`` that chain together equal values within each list.

    If a value occurs n times in a list, n - 1 of its indices appear in ``right``.
    """
    keys = hashes.values + generate_hash_seeds(len(hashes)).repeat(hashes.sizes)
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_idx = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    return order[duplicate_idx], order[duplicate_idx + 1]


def distinct(hashes: Ragged) -> Ragged:
    """Deduplicate the values within each list."""
    keep_mask = np.ones(len(hashes.values), bool)
    keep_mask[find_duplicate_pairs(hashes)[1]] = False
    return hashes.where(keep_mask)
