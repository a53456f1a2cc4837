"""Tests for the batched text helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import lower, words_of
from tillstock.llm.batches import chunk_ranges
from tillstock.llm.text import Texts, distinct


@given(st.lists(st.none() | st.text("aAb é漢\n\t\x00", max_size=60)))
@settings(deadline=None, database=None)
def test_hashes_match_iff_words_are_equal(texts):
    hashes = Texts.lowered(pa.array(["skipped", *texts], pa.string())[1:]).word_hashes()
    words_per_text = [words_of(lower(text)) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, words_per_text))
    assert distinct(hashes).sizes.tolist() == [
        len(set(words)) for words in words_per_text
    ]
    all_words = [word for words in words_per_text for word in words]
    word_hash_pairs = set(zip(all_words, hashes.values))
    assert len(word_hash_pairs) == len(set(all_words)) == len(set(hashes.values))


def test_chunk_ranges_split_on_item_boundaries_and_cover_all_items():
    assert list(chunk_ranges(np.array([0, 4, 4, 4, 50, 1, 1]), 10)) == [
        (0, 4),
        (4, 5),
        (5, 7),
    ]
    assert list(chunk_ranges(np.array([], int), 10)) == []
