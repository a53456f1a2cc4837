"""Tests that totals updated from signed deltas match a recount, even after replays and failures."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.comparison import row_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, words_of
from tillstock.llm.byte_pairs import BytePairTokenizer
from tillstock.llm.queries import BYTE_PAIR_MODEL
from tillstock.llm.segments import resolve_tokenizer_path
from tillstock.llm.token_counts import TokenRollup, count_tokens, split_words
from tillstock.sources.stored_table import StoredTable

COLUMNS = {
    "doc_id": "bigint",
    "source": "string",
    "lang": "string",
    "tokenizer": "string",
    "n_tokens": "bigint",
}


@pytest.fixture
def counts(frame):
    def create_counts_df(*rows):
        df = frame([dict(zip(COLUMNS, row)) for row in rows], COLUMNS)
        return df.withColumns({"batch": lit("clash"), "n_docs": lit(99)})

    return create_counts_df


def test_counts_tokens_for_every_row_and_tokenizer(documents):
    path = resolve_tokenizer_path(BYTE_PAIR_MODEL)
    reference_tokenizer = Tokenizer.from_file(str(path))
    ids = [None, 1, 1, *range(3, len(EDGE_CASE_TEXTS))]
    docs_df = documents(EDGE_CASE_TEXTS, ids).withColumns(
        {"source": lit("web"), "lang": lit(None)}
    )
    tokenizers = {"bpe": BytePairTokenizer(path).encode, "words": split_words}
    expected = Counter()
    for doc_id, text in zip(ids, EDGE_CASE_TEXTS):
        expected[
            doc_id, "web", None, "bpe", len(reference_tokenizer.encode(text or ""))
        ] += 1
        expected[doc_id, "web", None, "words", len(words_of(text))] += 1
    assert (
        row_multiset(count_tokens(with_conflicting_columns(docs_df), tokenizers))
        == expected
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, counts, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.totals().collect() == []
    initial_rows = [
        (1, "web", "en", "v1", 10),
        (1, "web", "en", "v2", 12),
        (2, "web", "en", "v1", 20),
    ]
    edge_case_rows = [
        (3, "mail", None, "v1", 5),
        (3, "mail", None, "v1", 5),
        (None, None, None, "v1", None),
    ]
    rollup.commit(1, counts(*initial_rows, *edge_case_rows))
    assert set(row_multiset(rollup.totals())) == {
        ("web", "en", "v1", 2, 30),
        ("web", "en", "v2", 1, 12),
        ("mail", None, "v1", 2, 10),
        (None, None, "v1", 1, 0),
    }

    updates_df = counts((1, "web", "de", "v1", 11), (3, "mail", "fr", "v2", 6))
    rollup.commit(2, updates_df, deleted=counts((3,), (3,), (None,), (404,)))
    rollup.commit(3)
    rollup.commit(4, deleted=counts((2,), (None,)))
    assert set(row_multiset(rollup.totals())) == {
        ("web", "de", "v1", 1, 11),
        ("web", "en", "v2", 1, 12),
        ("mail", "fr", "v2", 1, 6),
    }


def test_commit_is_idempotent_after_interruption(spark, counts, tmp_path, monkeypatch):
    def interrupt(*_, **__):
        raise InterruptedError

    def commit(batch_id, *rows):
        return TokenRollup(spark, str(tmp_path)).commit(batch_id, counts(*rows))

    assert commit(1, (1, "web", "en", "v1", 10))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "overwrite", interrupt)
        commit(2, (1, "web", "en", "v1", 7))
    assert not commit(2, (1, "web", "en", "v1", 7))
    assert not commit(1, (1, "web", "en", "v1", 10))
    assert row_multiset(TokenRollup(spark, str(tmp_path)).totals()) == {
        ("web", "en", "v1", 1, 7): 1
    }
