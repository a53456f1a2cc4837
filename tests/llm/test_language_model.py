"""Test the language model's token counts, normalisation and improvement on held-out texts."""

import math
import pickle
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import lower, random_words, with_conflicting_columns, words_of
from tillstock.llm import queries
from tillstock.llm.class_trees import ClassTrees, singleton_runs
from tillstock.llm.language_model import train_language_model
from tillstock.llm.maxent import TEMPLATES, MaxEnt
from tillstock.llm.ragged import Ragged


def tokenize(text):
    return [*words_of(lower(text)), None]


def build_unigram_scorer(training_texts):
    """Return a function that computes a text's token count, known-token count and base score."""
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        return (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(base_score, rel=1e-9),
        )

    return score


@pytest.mark.parametrize("corpus", ["odd_corpus", "sample_dir"])
def test_base_scores_are_exact_and_model_beats_baseline(request, spark, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    texts = (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .text
    )
    held_out_ids = {
        doc_id for doc_id in texts.index if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    training_texts = texts.drop(list(held_out_ids))
    reference_scorer = build_unigram_scorer(training_texts)

    scores = queries.language_model_scores(spark, corpus_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(texts.index)
    assert set(scores.doc_id[scores.held_out]) == held_out_ids
    assert set(scores.train_tokens) == {
        sum(len(tokenize(text)) for text in training_texts)
    }
    for row in scores.itertuples():
        assert (row.n_tokens, row.n_known, row.base_score) == reference_scorer(
            texts[row.doc_id]
        )
        assert -math.inf < row.score < 0
    if corpus == "sample_dir":
        held_out = scores[scores.held_out]
        assert (
            held_out.score - held_out.base_score
        ).sum() > 0.15 * held_out.n_tokens.sum()


def test_scoring_handles_rare_words_null_ids_duplicates_and_conflicting_columns(
    documents,
):
    texts = [
        " ".join([*random_words(seed, 20, 150), "the", "the"]) for seed in range(12)
    ]
    model = train_language_model(
        with_conflicting_columns(documents(texts)), 12, 4, common_words=20
    )
    assert len(model.lexicon.words) == 1

    eval_texts = [texts[0], texts[0], "the unseen", None]
    scores_df = model.score(
        with_conflicting_columns(documents(eval_texts, [1, 1, 1, None]))
    )
    actual = (
        scores_df.orderBy("base_score")
        .select("n_tokens", "n_known", "base_score")
        .collect()
    )
    assert list(map(tuple, actual)) == list(
        map(build_unigram_scorer(texts), eval_texts)
    )


def test_learns_word_order_and_skip_grams_across_tasks(documents):
    fillers = random_words("fillers", 3000, 20)
    phrases = [
        ("if {} then", "either {} or")[n % 2].format(word)
        for n, word in enumerate(fillers)
    ]
    model = train_language_model(documents(phrases), width=14, hash_bits=7)
    correct = f"if {fillers[0]} then"
    incorrect = f"if {fillers[0]} or"
    rows = model.score(documents([correct, incorrect])).orderBy("doc_id").collect()
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[1].score + 0.3


@pytest.mark.parametrize("common_words", [1 << 22, 100], ids=["broadcast", "joined"])
@pytest.mark.parametrize("phrase", ["{} {}", "{} and {}"], ids=["adjacent", "skipping"])
def test_learns_collocations_of_infrequent_words_with_shared_prefix(
    documents, phrase, common_words
):
    frequent = [" ".join(random_words(seed, 200, 40)) for seed in range(50)]
    pairs = [phrase.format("strong", "tea"), phrase.format("steel", "tent")]
    model = train_language_model(
        documents(frequent + pairs * 40), 12, common_words=common_words
    )
    swapped = [phrase.format("steel", "tea"), phrase.format("strong", "tent")]
    rows = model.score(documents(pairs + swapped)).orderBy("doc_id").collect()
    assert [row.base_score for row in rows] == pytest.approx([rows[0].base_score] * 4)
    assert min(row.score for row in rows[:2]) > max(row.score for row in rows[2:]) + 0.3


def test_weight_count_scales_with_vocabulary_size(documents):
    texts = [" ".join(f"w{doc_id}x{i}" for i in range(1000)) for doc_id in range(400)]
    model = train_language_model(documents(texts), width=12)
    assert (
        model.maxent.weights.size >= len(TEMPLATES) * model.vocabulary_size > 1_200_000
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(documents):
    (row,) = (
        train_language_model(documents([])).score(documents(["some words"])).collect()
    )
    assert (row.n_tokens, row.n_known) == (3, 0) and row.score < 0


def test_symbol_probabilities_sum_to_one_after_training():
    rng = np.random.default_rng(3)
    model = MaxEnt.untrained(rng.random((4, 4)) + 0.1, 6, TEMPLATES)
    stream = Ragged(rng.integers(0, 5, 9000), np.array([0, 9000]))
    model.learn(stream, np.zeros(len(model.weights), np.int64))
    continuations = np.array([[2, 3, symbol] for symbol in range(16)])
    log_probs = model.log_probabilities(
        Ragged(continuations.ravel(), 3 * np.arange(17))
    )
    assert model.weights.any() and np.exp(log_probs[2::3]).sum() == pytest.approx(
        1, abs=1e-5
    )


@pytest.mark.parametrize("hash_bits", [3, 10, 20])
@pytest.mark.parametrize("tokens", [1, 2, 4000])
def test_training_step_updates_weight_rows_by_summed_token_gradients(hash_bits, tokens):
    rng, width = np.random.default_rng(4), 4
    model = MaxEnt.untrained(
        ClassTrees.of([singleton_runs(np.ones(width))], width), hash_bits, TEMPLATES
    )
    contexts = rng.zipf(1.2, (6, tokens))
    symbols = rng.integers(0, width, tokens)
    rows = contexts % (1 << hash_bits) + (np.arange(6)[:, None] % 3 << hash_bits)
    model.weights[rows] = rng.normal(size=(*rows.shape, width))

    expected = model.weights.copy()
    counts = np.bincount(rows.ravel(), None, len(model.weights))
    exp_logits = np.exp(expected[rows].sum(axis=0))
    errors = np.eye(width)[symbols] - exp_logits / exp_logits.sum(axis=1, keepdims=True)
    learning_rates = np.minimum(0.25 / np.sqrt(counts[rows] + 5), 2 / counts[rows])
    np.add.at(expected, rows, learning_rates[:, :, None] * errors)

    update_counts = np.full(len(expected), 5)
    model.learn(Ragged(symbols, np.array([0, tokens])), update_counts, contexts)
    assert (
        np.array_equal(update_counts, counts + 5)
        and np.abs(model.weights - expected).max() < 1e-4
    )


def test_weights_stay_cache_line_aligned_after_pickling():
    for hash_bits in range(1, 13):
        model = MaxEnt.untrained(np.ones((32, 32)), hash_bits, TEMPLATES)
        model.weights[:] = np.arange(32)
        unpickled = pickle.loads(pickle.dumps(model))
        assert (
            model.weights.ctypes.data % 128 == unpickled.weights.ctypes.data % 128 == 0
        )
        assert np.array_equal(unpickled.weights, model.weights)
