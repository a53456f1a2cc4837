"""Cached tokenization whose cost scales with a corpus's vocabulary rather than its length.

Texts are split at boundaries that no token can span. The segments are mostly single words, so
most are already in the worker's cache, and only cache misses go through the tokenizer's merges.
"""

import os
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillstock.llm.ragged import Ragged

# Limit per cache generation. The two generations together use about 60 MB per Python worker.
CACHED_SEGMENTS = 340_000
MAX_CACHED_SEGMENT_BYTES = 64

# Larger batches have a higher share of duplicate segments.
ENCODING_BATCH_BYTES = 1 << 21


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class _SegmentCache(dict):
    """Cache of packed token ids by segment. Entries unused for a full generation are evicted."""

    def __init__(self, encode_segment: Callable[[bytes], Iterable[int]]):
        self._encode_segment = encode_segment
        self._older: dict[bytes, bytes] = {}

    def __missing__(self, segment: bytes) -> bytes:
        ids = (
            self._older.pop(segment, None)
            or array("I", self._encode_segment(segment)).tobytes()
        )
        if len(self) >= CACHED_SEGMENTS:
            self._older = dict(self)
            self.clear()
        if len(segment) <= MAX_CACHED_SEGMENT_BYTES:
            self[segment] = ids
        return ids


class SegmentEncoder:
    """Tokenizer that splits texts into segments and caches their token ids.

    ``can_split[a, b]`` indicates whether a text can be split between bytes ``a`` and ``b``.
    """

    def __init__(
        self, can_split: np.ndarray, encode_segment: Callable[[bytes], Iterable[int]]
    ):
        self._may_cut = can_split.ravel(order="F")
        self._recent = _SegmentCache(encode_segment)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return the token ids of each text; null text yields an empty list."""
        text_bytes = Ragged.from_binary(texts)
        boundaries = self._cuts(text_bytes)
        segments = Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._recent.__getitem__, unique_segments))
        ids = Ragged.from_binary(
            pa.array(packed_ids, pa.large_binary()).take(segments.indices), "u4"
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _cuts(self, text_bytes: Ragged) -> np.ndarray:
        size = len(text_bytes.values)
        is_boundary = np.zeros(size + 1, bool)
        if size > 1:
            byte_pairs = np.ndarray(size - 1, "<u2", text_bytes.values, strides=(1,))
            is_boundary[1:-1] = self._may_cut[byte_pairs]
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)
