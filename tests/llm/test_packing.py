"""Test that packed sequences reproduce the ``tokenizers`` library's ids with minimal padding."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import row_multiset
from tests.llm.corpus import random_words, with_conflicting_columns
from tillstock.llm import queries, segments
from tillstock.llm.byte_pairs import BytePairTokenizer
from tillstock.llm.packing import (
    AttentionCost,
    pack_balanced,
    pack_documents,
    build_piece_manifest,
)
from tillstock.llm.segments import resolve_tokenizer_path

FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "'s",
    "'",
    "the",
    "Zé",
    "×",
    ".",
    "1",
    "漢",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(queries.BYTE_PAIR_MODEL)))


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer(resolve_tokenizer_path(queries.BYTE_PAIR_MODEL))


@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(tokenizer, library, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoded] == expected


def test_segments_are_reencoded_after_cache_eviction(tokenizer, library, monkeypatch):
    monkeypatch.setattr(segments, "CACHED_SEGMENTS", 5)
    for seed in range(6):
        text = " ".join(random_words(seed, 12, 20))
        assert (
            tokenizer.encode(pa.array([text]))[0].tolist() == library.encode(text).ids
        )


def test_special_token_can_be_encoded_as_plain_text():
    plain_tokenizer = BytePairTokenizer(
        resolve_tokenizer_path(queries.BYTE_PAIR_MODEL), special_as_text=True
    )
    assert len(plain_tokenizer.encode(pa.array(["<|endoftext|>"]))[0]) > 1


@given(st.lists(st.integers(1, 70)), st.integers(1, 32))
@settings(deadline=None, database=None)
def test_packs_each_token_once_into_minimum_number_of_sequences(lengths, capacity):
    sequences = pack_balanced(lengths, capacity, AttentionCost())
    pieces = [piece for sequence in sequences for piece in sequence]
    tokens = [
        (p.document, pos) for p in pieces for pos in range(p.start, p.start + p.length)
    ]
    assert sorted(tokens) == [
        (n, pos) for n, length in enumerate(lengths) for pos in range(length)
    ]
    assert len(sequences) == math.ceil(sum(lengths) / capacity)
    assert all(
        0 < sum(piece.length for piece in sequence) <= capacity
        for sequence in sequences
    )


def test_assigns_piece_to_lowest_cost_sequence_with_capacity():
    def packed_lengths(lengths, cost):
        return [
            [piece.length for piece in sequence]
            for sequence in pack_balanced(lengths, 10, cost)
        ]

    assert packed_lengths([7, 4, 4, 2], AttentionCost(1, 0)) == [[7, 2], [4, 4]]
    assert packed_lengths([7, 4, 4, 2], AttentionCost(1, 1)) == [[7], [4, 4, 2]]
    assert packed_lengths([7, 4, 4, 3, 1], AttentionCost(1, 1)) == [[7, 3], [4, 4, 1]]


@pytest.mark.parametrize("corpus", ["odd_corpus", "sample_dir"])
def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    request, spark, library, corpus
):
    corpus_dir = request.getfixturevalue(corpus)
    pieces = queries.packed_pieces(spark, corpus_dir).toPandas()
    pieces_by_doc = dict(list(pieces.sort_values("start").groupby("doc_id")))
    for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        ids = np.array([*library.encode(row["text"] or "").ids, 0], "<u4")
        doc_pieces = pieces_by_doc.pop(row["doc_id"])
        assert set(doc_pieces.doc_tokens) == {len(ids)} == {doc_pieces.length.sum()}
        assert list(doc_pieces.ids_crc32) == list(
            map(zlib.crc32, np.split(ids, doc_pieces.start[1:]))
        )
    assert not pieces_by_doc
    sorted_pieces = pieces.sort_values(["sequence_id", "offset"])
    ends = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (
        all(ends == sorted_pieces.offset + sorted_pieces.length) and ends.max() <= 1024
    )
    assert pieces.length.sum() > 0.995 * 1024 * pieces.sequence_id.nunique()


def test_packing_is_order_independent_with_null_ids_duplicates_and_conflicting_columns(
    documents, tokenizer
):
    texts = [
        *(" ".join(random_words(n, 9)) for n in range(50)),
        "twice",
        "twice",
        "no id",
        None,
    ]
    docs = with_conflicting_columns(documents(texts, [*range(50), 50, 50, None, None]))

    def pack_and_collect(df):
        return row_multiset(
            build_piece_manifest(pack_documents(df, tokenizer, 32, 0, pool_bytes=800))
        )

    pieces = pack_and_collect(docs)
    assert pieces == pack_and_collect(docs.orderBy("text"))
    first_piece_counts = Counter(
        doc_id for doc_id, start, *_ in pieces.elements() if start == 0
    )
    assert first_piece_counts == Counter([*range(50), 50, 50, None, None])


@pytest.mark.parametrize("key, variants", [(7, 1), (7, 600), (None, 1)])
def test_rows_with_skewed_id_are_distributed_across_pools(
    documents, tokenizer, key, variants
):
    seeds = [*(n % variants for n in range(600)), *range(1000, 1600)]
    ids = [*[key] * 600, *range(1000, 1600)]
    docs = documents([" ".join(random_words(seed, 9)) for seed in seeds], ids)

    def pack_and_collect(df):
        return row_multiset(
            build_piece_manifest(pack_documents(df, tokenizer, 32, 0, pool_bytes=6000))
        )

    pieces = pack_and_collect(docs)
    assert pieces == pack_and_collect(docs.orderBy("text"))
    first_pieces = [
        (doc_id, sequence_id)
        for doc_id, start, *_, sequence_id, _ in pieces.elements()
        if start == 0
    ]
    assert Counter(doc_id for doc_id, _ in first_pieces) == Counter(ids)
    assert (
        max(Counter(sequence_id >> 32 for _, sequence_id in first_pieces).values())
        < 150
    )
