"""SentencePiece encoding and decoding of whole documents for BPE models.

The ``sentencepiece`` library loads the model and normalises text. Encoding uses
``BacktrackingEncoder``, and decoding uses a lookup table.

Each input row produces one output row without a shuffle, so duplicates and null ``doc_id`` values
are preserved and empty input yields no rows. Other columns are ignored. Null or empty text has no
token ids.
"""

import re
from functools import cached_property
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillstock.llm.backtracking import BacktrackingEncoder
from tillstock.llm.batches import to_byte_strings, map_batches
from tillstock.llm.ragged import Ragged, sizes_to_offsets
from tillstock.llm.segments import ENCODING_BATCH_BYTES, SegmentEncoder
from tillstock.llm.text import CONTINUATION_BYTES

SPACE_MARK = "▁"

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_PROBE_PIECE_COUNT = 1000


class SentencePieceModel:
    """A broadcastable SentencePiece model whose lookup tables are rebuilt lazily on each worker."""

    def __init__(self, path: str | Path):
        self._proto = Path(path).read_bytes()
        if not self._tables.agree_with_library():
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no user symbols"
            )

    def __getstate__(self) -> dict:
        return {"_proto": self._proto}

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return the token ids of each text, without BOS or EOS tokens."""
        return self._tables.encode(texts)

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each list of token ids. Out-of-vocabulary ids map to the unknown token."""
        return self._tables.decode(ids)

    @cached_property
    def _tables(self) -> "_Tables":
        return _Tables(self._proto)


class _Tables:
    """The vocabulary, with space markers replaced by spaces, and its encode and decode tables."""

    def __init__(self, proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=proto)
        all_ids = list(range(processor.get_piece_size()))
        self._pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
        ]
        self._is_control = np.array(processor.is_control(all_ids))
        is_text = ~(
            self._is_control
            | processor.is_byte(all_ids)
            | processor.is_unknown(all_ids)
        )
        self._ids = {
            self._pieces[token_id]: token_id
            for token_id in np.flatnonzero(is_text).tolist()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        scores = dict(zip(self._ids, processor.get_score(list(self._ids.values()))))
        self._merges = BacktrackingEncoder(scores)
        self._segments = SegmentEncoder(self._cut_points(), self._encode_segment)

    def agree_with_library(self) -> bool:
        """Check that encoding a probe text matches the ``sentencepiece`` library.

        The probe contains the first pieces, where user symbols would be, and an unknown character.
        """
        probe = "".join(list(self._ids)[:_PROBE_PIECE_COUNT]) + "\U0010ffff"
        return self.encode(pa.array([probe]))[0].tolist() == self._library.encode(probe)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        marker = SPACE_MARK.encode()
        normalise = self._library.normalize
        normalised = [
            text and normalise(text).replace(marker, b" ")
            for text in to_byte_strings(texts)
        ]
        return self._segments.encode(pa.array(normalised, pa.large_binary()))

    def _cut_points(self) -> np.ndarray:
        """Build the split table, allowing character boundaries whose byte pair is in no piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, list(CONTINUATION_BYTES)] = False
        for byte_pair in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            can_split[byte_pair] = False
        return can_split

    def _encode_segment(self, segment: bytes) -> list[int]:
        ids, vocab = [], self._ids
        for piece in self._merges.encode(segment.decode()):
            if piece in vocab:
                ids.append(vocab[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Surface bytes by token id: all mid-text forms, followed by all start-of-text forms."""
        mid_forms = [b""] * len(self._pieces)
        mid_forms[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        ).encode()
        for byte, token_id in enumerate(self._byte_ids):
            mid_forms[token_id] = bytes([byte])
        start_forms = list(mid_forms)
        prefix = " " if self._library.normalize("a").startswith(SPACE_MARK) else ""
        for piece, token_id in self._ids.items():
            mid_forms[token_id], start_forms[token_id] = (
                piece.encode(),
                piece.removeprefix(prefix).encode(),
            )
        return pa.array(mid_forms + start_forms, pa.large_binary())

    def decode(self, ids: Ragged) -> list[str]:
        vocab_size = len(self._pieces)
        unk_id = self._library.unk_id()
        surface_ids = np.where(
            (ids.values >= 0) & (ids.values < vocab_size), ids.values, unk_id
        )
        non_control = ids.holding(np.arange(len(surface_ids))).where(
            ~self._is_control[surface_ids]
        )
        surface_ids[
            non_control.values[non_control.offsets[:-1][non_control.sizes > 0]]
        ] += vocab_size
        pieces = Ragged.from_binary(self._surfaces.take(surface_ids))
        text_bytes = to_byte_strings(
            Ragged(pieces.values, pieces.offsets[ids.offsets]).to_binary()
        )
        texts = list(map(_decode_utf8, text_bytes))
        for index in np.flatnonzero(non_control.sizes < ids.sizes):
            texts[index] = self._decode_around_controls(ids.holding(surface_ids)[index])
        return texts

    def _decode_around_controls(self, surface_ids: np.ndarray) -> str:
        """Decode each run between control tokens separately, so no character spans such a token."""
        surfaces = to_byte_strings(self._surfaces.take(surface_ids))
        return "".join(
            _decode_utf8(b"".join(run)) for _, run in groupby(surfaces, bool)
        )


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        escaped = content.decode(errors="surrogateescape")
        return _INVALID_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", escaped)


def encode(
    documents: DataFrame, model_path: str | Path, decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and its token ``ids``.

    If ``decoded`` is true, add a column of that name with the round-tripped text, which shows where
    the model is lossy. This is cheaper than passing the result to ``decode``.
    """
    model = documents.sparkSession.sparkContext.broadcast(
        SentencePieceModel(model_path)
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = model.value.encode(batch["text"])
        texts = model.value.decode(ids) if decoded else None
        return {"doc_id": batch["doc_id"], "ids": ids.to_lists(), "decoded": texts}

    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decoded else "")
    texts_df = documents.select("doc_id", "text")
    return map_batches(texts_df, encode_batch, schema, ENCODING_BATCH_BYTES)


def decode(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``. Null elements decode as unknown."""
    model = encoded_df.sparkSession.sparkContext.broadcast(
        SentencePieceModel(model_path)
    )

    def decode_batch(batch: pa.RecordBatch) -> dict:
        sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        ids = Ragged(
            batch["ids"].flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)
        )
        return {"doc_id": batch["doc_id"], "text": model.value.decode(ids)}

    return map_batches(
        encoded_df.select("doc_id", "ids"), decode_batch, "doc_id bigint, text string"
    )
