"""Tests for forward-backward against brute force, and for the tagger on held-out documents.

The insults in these tests are made up.
"""

import platform
import re
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from tests.comparison import assert_same_rows, row_multiset
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    random_words,
    with_conflicting_columns,
)
from tillstock.llm import queries
from tillstock.llm.batches import release_free_memory
from tillstock.llm.crf import Chain
from tillstock.llm.toxicity import (
    drop_toxic,
    fit_to_labels,
    fit_to_spans,
    score_toxicity,
)

INSULTS = ["zorblat", "zorblatish", "grümpf"]


def make_filler_text(seed, length=15):
    return " ".join(random_words(seed, length, 300))


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def tagger(spark, documents):
    insults = [INSULTS[n % 3] if n % 5 == 0 else "" for n in range(400)]
    texts = [
        f"{make_filler_text(n)} {insult} {make_filler_text(-n)}"
        for n, insult in enumerate(insults)
    ]
    labels = [(n, int(bool(insult))) for n, insult in enumerate(insults)]
    labels_df = create_labels_df(
        spark, [*labels, *labels[:9], (None, 1), (1, None), (400, 1), (999, 1)]
    )
    return fit_to_labels(with_conflicting_columns(documents([*texts, None])), labels_df)


@pytest.mark.parametrize("length", [1, 2, 3, 8, 11])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    has_previous = np.append(False, rng.random(length - 1) < 0.8)
    tag_sequences = np.array(list(product((0, 1), repeat=length)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(tag_sequences @ scores + 1.7 * pairs.sum(axis=1))
    chain = Chain.solve(scores, has_previous, 1.7)
    assert np.allclose(chain.tagged(), weights @ tag_sequences / weights.sum())
    assert np.allclose(chain.tagged_pairs(), weights @ pairs / weights.sum())


def test_long_chain_with_extreme_scores_is_numerically_stable():
    scores = np.random.default_rng(0).choice([-1e3, 1e3], 50_000)
    chain = Chain.solve(scores, np.arange(len(scores)) > 0, 4.0)
    assert np.allclose(chain.tagged(), scores > 0)


def test_spans_locate_insults_even_at_end_of_long_text(documents, tagger):
    texts = ["漢字 🛒 so Zorblat, grümpf! Really zorblatish", f"{LONG_TEXT} zorblat"]
    rows = score_toxicity(documents(texts), tagger).orderBy("doc_id").collect()
    span_texts = [
        [text[start:end] for start, end in row.spans] for text, row in zip(texts, rows)
    ]
    assert span_texts == [["Zorblat, grümpf", "zorblatish"], ["zorblat"]]
    assert all(0.9 < row.score <= 1 for row in rows)


def test_non_toxic_edge_case_texts_score_low(documents, tagger):
    rows = (
        score_toxicity(documents(EDGE_CASE_TEXTS), tagger).orderBy("doc_id").collect()
    )
    assert [row.score for row in rows[:2]] == [0, 0]
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.1 for row in rows
    )


def test_drop_toxic_preserves_null_ids_duplicates_and_conflicting_columns(
    documents, tagger
):
    docs_df = documents(
        ["fine", "fine", None, "you zorblat", "grümpf"], [1, 1, None, 2, None]
    )
    actual = row_multiset(drop_toxic(with_conflicting_columns(docs_df), tagger))
    assert actual == {
        (1, "fine", *CONFLICTING_COLUMN_NAMES): 2,
        (None, None, *CONFLICTING_COLUMN_NAMES): 1,
    }


def test_fit_to_spans_learns_toxic_phrase_of_non_toxic_words(documents):
    phrases = ["soggy biscuit", "soggy ground", "plain biscuit"]
    train_df = documents(
        [f"{phrases[n % 3]} {make_filler_text(n)}" for n in range(300)]
    )
    span = struct(lit(0).alias("start"), lit(len(phrases[0])).alias("end"))
    spans = F.slice(array(span), 1, (col("doc_id") % 3 == 0).cast("int"))
    tagger = fit_to_spans(train_df.withColumn("spans", spans))
    scores_df = score_toxicity(
        documents([f"a {text} here" for text in phrases]), tagger
    )
    assert [row.spans for row in scores_df.orderBy("doc_id").collect()] == [
        [(2, 15)],
        [],
        [],
    ]


def test_fit_respects_sample_bytes_and_scores_zero_without_toxic_examples(
    spark, documents
):
    docs_df = documents([" ".join(random_words(n, 20)) for n in range(100)])
    tagger = fit_to_labels(
        docs_df,
        create_labels_df(spark, [(n, 0) for n in range(100)]),
        sample_bytes=1000,
    )
    assert 0 < len(tagger.keys) <= 4 * 200
    assert score_toxicity(docs_df, tagger).agg(F.max("score")).first()[0] < 1e-9


def test_training_sample_includes_rare_toxic_documents(spark, documents):
    labels = [(n, int(n < 20)) for n in range(20_000)]
    train_df = documents(
        [" ".join(random_words(n, 8, 300) + ["zorblat"] * toxic) for n, toxic in labels]
    )
    tagger = fit_to_labels(train_df, create_labels_df(spark, labels), sample_size=200)
    scores_df = score_toxicity(
        documents(["what a zorblat", " ".join(random_words("new", 8, 300))]), tagger
    )
    assert [row.score >= 0.3 for row in scores_df.orderBy("doc_id").collect()] == [
        True,
        False,
    ]


def test_held_out_recall_and_precision_meet_thresholds(spark, large_sample_dir):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    scores_df = queries.toxicity_scores(spark, large_sample_dir).where("held_out")
    confusion_matrix = row_multiset(
        scores_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, corpus_folder):
    scores = queries.toxicity_scores(spark, sample_dir).toArrow()
    held_out_ids = set(scores.filter(scores["held_out"])["doc_id"].to_pylist())
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    corpus_dir = corpus_folder(documents=docs, labels=flipped_labels)
    assert_same_rows(queries.toxicity_scores(spark, corpus_dir), scores)


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Other allocators behave otherwise."
)
def test_fit_releases_driver_working_memory(spark, documents, tagger):
    def get_anon_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    passage = make_filler_text("passage", 400)
    docs_df = documents(
        [f"{n} {passage} {INSULTS[0] * (n % 5 == 0)}" for n in range(6000)]
    )
    labels_df = create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(6000)])
    release_free_memory()
    baseline_mb = get_anon_rss_mb()
    model = fit_to_labels(docs_df, labels_df)
    assert model.weights.any() and get_anon_rss_mb() - baseline_mb < 15
