"""End-to-end pipeline tests on a corpus with one test case per stage. The insult is made up."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)
from tillstock.llm.queries import BYTE_PAIR_MODEL
from tillstock.llm.segments import resolve_tokenizer_path
from tillstock.sources.scratch import stage


def make_article(seed):
    return " ".join(random_words(seed, 120, 400))


def test_pipeline_applies_each_filter_and_packs_remaining_documents(
    spark, corpus_folder
):
    footer = "\nAll rights reserved by nobody"
    texts = {n: make_article(n) + " zorblat" * (n % 4 == 0) for n in range(100)}
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(80)]
    expected = {n: text for n, text in texts.items() if n % 4}
    texts |= {
        100: "too short",
        101: make_article(101) + footer,
        102: make_article(102) + footer,
    }
    texts |= {103: replace_random_words(texts[1].split(), "copy", 1), 104: None}
    expected |= {101: make_article(101) + footer, 102: make_article(102)}
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]

    packed_df = corpus_pipeline.run(spark, corpus_folder(documents=rows, labels=labels))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_PAIR_MODEL)))
    tokens = (
        packed_df.orderBy("start").toPandas().groupby("doc_id").tokens.agg(b"".join)
    )
    decoded = tokens.map(
        lambda ids: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
    )
    assert decoded.to_dict() == expected


def test_stages_preserve_columns_of_edge_case_rows(spark, documents, empty_corpus):
    texts = [*EDGE_CASE_TEXTS, make_article(1), make_article(1), make_article(2)]
    input_df = documents(texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None])
    docs_df = with_conflicting_columns(
        input_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, apply_filter in filters:
        filtered_df = stage(apply_filter(spark, docs_df, empty_corpus), name)
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
    assert docs_df.where("n_chars != length(text)").isEmpty()
    assert row_multiset(docs_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (16, 17, 18, 19, 50, None)
    }
    assert row_multiset(
        pack(spark, docs_df, empty_corpus).where("start = 0"), "doc_id"
    ) == row_multiset(docs_df, "doc_id")


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
