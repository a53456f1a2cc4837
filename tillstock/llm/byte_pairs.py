"""A batched byte-level BPE tokenizer that produces the same ids as the ``tokenizers`` library."""

import json
import re
import string
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tillstock.llm.ragged import Ragged
from tillstock.llm.segments import SegmentEncoder
from tillstock.llm.text import CONTINUATION_BYTES, WHITE_SPACE

# A Latin-script word, which regex engines match identically regardless of Unicode version.
_LATIN_WORD = re.compile(r"\s?[A-Za-zÀ-ÖØ-öø-ſ]{1,64}", re.ASCII)
# A leading space is part of such a word; any other leading whitespace is split off.
_WORD_PARTS = r" ?\S+|\s"

_MAX_WHITESPACE_CODE_POINT = 0x3000


class BytePairTokenizer:
    """A tokenizer loaded from ``tokenizer.json``. It can be broadcast and builds its tables lazily.

    No BOS or EOS tokens are added. As in ``tokenizers``, a special token's string within a text
    is encoded as that token's id, unless ``special_as_text`` is set.
    """

    def __init__(self, path: str | Path, special_as_text: bool = False):
        self._json = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        if not _is_plain_byte_level(json.loads(self._json)):
            raise ValueError(
                f"{path} is not a byte-level BPE without a normaliser or prefix space"
            )

    def __getstate__(self) -> dict:
        return {"_json": self._json, "_special_as_text": self._special_as_text}

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return each text's token ids, without truncation. Null or empty texts produce no ids."""
        return self._encoder.encode(texts)

    @cached_property
    def _encoder(self) -> SegmentEncoder:
        config = json.loads(self._json)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        encode_word = _build_tiktoken_encoder(config["model"], added_tokens)

        def encode_segment(segment: bytes) -> list[int]:
            text = segment.decode(errors="replace")
            if encode_word and _LATIN_WORD.fullmatch(text):
                return encode_word(text)
            return tokenizer.encode(text, add_special_tokens=False).ids

        return SegmentEncoder(_cut_points(added_tokens), encode_segment)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"]["type"] == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    )


def _cut_points(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split between.

    Byte-level BPE always splits after a run of letters and before a run of whitespace.
    """
    whitespace_chars = filter(
        str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
    )
    whitespace_end_bytes = {char.encode()[-1] for char in whitespace_chars}
    non_whitespace_end_bytes = sorted(
        {*range(0x80), *CONTINUATION_BYTES} - whitespace_end_bytes
    )
    can_split = np.zeros((256, 256), bool)
    can_split[np.ix_(non_whitespace_end_bytes, list(WHITE_SPACE))] = True
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in added_tokens:
        for byte_pair in pairwise(token.encode()):
            can_split[byte_pair] = False
    return can_split


def _build_tiktoken_encoder(
    model: dict, added_tokens: list[str]
) -> Callable[[str], list[int]] | None:
    """Build a ``tiktoken`` encoder with the same merges, which is much faster for single words.

    ``tiktoken`` ranks merges by the resulting token id, so ids must follow merge order.
    Return None for incompatible vocabularies.
    """
    vocabulary = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    in_merge_order = all(
        vocabulary[prev] < vocabulary[curr] for prev, curr in pairwise(merged_tokens)
    )
    if not in_merge_order or any(
        t.isspace() or _LATIN_WORD.fullmatch(t) for t in added_tokens
    ):
        return None
    # Vocabulary files store printable bytes as is and map the rest to code points from U+0100.
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = dict(enumerate(escaped_bytes, 256))
    byte_tokens = [token for token in vocabulary if len(token) == 1]
    ranks = {
        t.translate(byte_decoder).encode("latin-1"): vocabulary[t]
        for t in (*byte_tokens, *merged_tokens)
    }
    encoding = tiktoken.Encoding(
        "bpe", pat_str=_WORD_PARTS, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
