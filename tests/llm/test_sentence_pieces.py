"""Tests for backtracking against plain BPE merging, and encode/decode against sentencepiece."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparison import row_multiset
from tests.llm.corpus import with_conflicting_columns
from tillstock.llm import queries
from tillstock.llm.backtracking import BacktrackingEncoder
from tillstock.llm.ragged import Ragged, sizes_to_offsets
from tillstock.llm.segments import resolve_tokenizer_path
from tillstock.llm.sentence_pieces import SentencePieceModel, decode, encode

FRAGMENTS = [
    " ",
    "    ",
    "▁",
    "\n",
    "the",
    "ing",
    "a",
    "é",
    ".",
    "--",
    "1",
    "漢",
    "🛒",
    "<s>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="module")
def model(path):
    return SentencePieceModel(path)


@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 6), min_size=1
    ),
    st.text("abc", max_size=40),
)
@settings(deadline=None, database=None, max_examples=300)
def test_backtracking_matches_merging_for_any_vocabulary_including_ties(scores, text):
    encoder = BacktrackingEncoder(scores)
    assert encoder.encode(text) == encoder.merge(text)


def test_backtracks_when_longest_match_has_no_valid_continuation():
    assert BacktrackingEncoder({"bc": 2, "ab": 1}).encode("abc") == ["a", "bc"]


@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
@settings(deadline=None, database=None, max_examples=300)
def test_encode_matches_sentencepiece(model, library, texts):
    encoded = model.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [library.encode(text) for text in texts]


@given(st.lists(st.lists(st.integers(0, 280) | st.integers(0, 31999)), max_size=4))
@settings(deadline=None, database=None, max_examples=300)
def test_decode_matches_sentencepiece(model, library, sequences):
    sizes = np.array(list(map(len, sequences)), int)
    ids = Ragged(
        np.array([token_id for seq in sequences for token_id in seq], int),
        sizes_to_offsets(sizes),
    )
    assert model.decode(ids) == [library.decode(seq) for seq in sequences]


@pytest.mark.parametrize("corpus", ["odd_corpus", "sample_dir"])
def test_round_trip_digests_match_sentencepiece(request, spark, library, corpus):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    corpus_dir = request.getfixturevalue(corpus)
    expected = Counter()
    for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"] or "")
        digests = hash_text(",".join(map(str, ids))), hash_text(library.decode(ids))
        expected[(row["doc_id"], len(ids), *digests)] += 1
    assert (
        row_multiset(queries.sentence_piece_round_trip(spark, corpus_dir)) == expected
    )


def test_round_trip_handles_null_ids_duplicates_and_conflicting_columns(
    documents, path
):
    docs_df = documents([" two  words\n", " two  words\n", "🛒", None], [1, 1, None, 2])
    decoded_df = decode(encode(with_conflicting_columns(docs_df), path), path)
    assert row_multiset(decoded_df) == {
        (1, " two  words\n"): 2,
        (None, "🛒"): 1,
        (2, ""): 1,
    }


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(spark, path, library):
    encoded_df = spark.createDataFrame(
        [(1, [None, 99999]), (2, None)], "doc_id long, ids array<int>"
    )
    assert row_multiset(decode(encoded_df, path)) == {
        (1, library.decode([0, 0])): 1,
        (2, ""): 1,
    }
