"""Toxic span detection and document scoring with a conditional random field.

The tagger trains on token labels. ``fit_to_spans`` takes them from annotated spans, while
``fit_to_labels`` infers them from document-level labels. Both train on a hash-based sample of at
most ``sample_size`` documents and ``sample_bytes`` of text. If toxic documents are rare, they are
still allocated ``MIN_TOXIC_FRACTION`` of the sample. Scoring uses only the text, reads it in
full, and needs no shuffle.

A null or empty text scores 0. Rows are scored independently, so duplicates are preserved and ids
may be null. Training ignores rows with a null id or label. With no toxic examples, all score 0.
"""

import gc
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count_if,
    octet_length,
    xxhash64,
)

from tillstock.llm.batches import (
    filter_batches,
    map_batches,
    release_free_memory,
    chunk_ranges,
)
from tillstock.llm.ragged import Ragged, sizes_to_offsets
from tillstock.llm.sampling import hash_sample
from tillstock.llm.span_tagger import UNLABELLED, SpanTagger, Tokens
from tillstock.llm.text import distinct
from tillstock.sources.scratch import stage

SAMPLE_SIZE = 8000
SAMPLE_BYTES = 16 << 20
MIN_TOXIC_FRACTION = 0.1
THRESHOLD = 0.3

# Exclude tokens below this probability from a document's score, so length alone cannot inflate it.
_BACKGROUND = 0.1
_TRAINING_BATCH_BYTES = 1 << 17
_SCORES_SCHEMA = (
    "doc_id bigint, score double, spans array<struct<start: bigint, end: bigint>>"
)

# A feature is a candidate if its ratio of toxic to clean document counts exceeds this value.
_SUSPECT_ODDS = 2
# Smoothing pseudocount: extra non-toxic occurrences assumed for every feature.
_BENEFIT_OF_DOUBT = 2
# Probability that a text is toxic regardless of its features; minimum attribution to label a word.
_LEAK_PROBABILITY = 1e-3
_ATTRIBUTION_THRESHOLD = 0.3
_EM_ITERATIONS = 20


def score_toxicity(
    documents: DataFrame, tagger: SpanTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``spans`` for each row.

    A span is a run of tokens with probability at or above the threshold, given as end-exclusive
    code point offsets. Other columns are ignored.
    """
    tagger_bc = documents.sparkSession.sparkContext.broadcast(tagger)

    def score_batch(batch: pa.RecordBatch) -> dict:
        tokens = Tokens(batch["text"])
        probs = tagger_bc.value.chances(tokens)
        spans = _spans(tokens, probs.holding(probs.values >= threshold))
        return {
            "doc_id": batch["doc_id"],
            "score": _document_scores(probs),
            "spans": spans,
        }

    return map_batches(documents.select("doc_id", "text"), score_batch, _SCORES_SCHEMA)


def drop_toxic(
    documents: DataFrame, tagger: SpanTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    tagger_bc = documents.sparkSession.sparkContext.broadcast(tagger)

    def is_clean(batch: pa.RecordBatch) -> np.ndarray:
        return (
            _document_scores(tagger_bc.value.chances(Tokens(batch["text"]))) < threshold
        )

    return filter_batches(documents, is_clean)


def _document_scores(probs: Ragged) -> np.ndarray:
    """Score each text by noisy-OR over non-background tokens, or its max probability if none."""
    candidates = probs.where(probs.values >= _BACKGROUND)
    log_p_clean = np.log1p(-np.minimum(candidates.values, 1 - 1e-12))
    return np.maximum(
        1 - np.exp(candidates.holding(log_p_clean).sums()), probs.reduce(np.maximum)
    )


def _spans(tokens: Tokens, is_tagged: Ragged) -> pa.Array:
    first_idx = np.flatnonzero(is_tagged.values & ~is_tagged.shifted(1, False))
    last_idx = np.flatnonzero(is_tagged.values & ~is_tagged.shifted(-1, False))
    starts, ends = tokens.character_ranges(np.concatenate([first_idx, last_idx]))
    spans = pa.record_batch(
        {"start": starts[: len(first_idx)], "end": ends[len(first_idx) :]}
    )
    offsets = np.searchsorted(first_idx, is_tagged.offsets)
    return pa.LargeListArray.from_arrays(offsets, spans.to_struct_array())


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Free driver memory for later jobs, since training uses far more than the fitted tagger."""
    try:
        yield
    finally:
        gc.collect()
        release_free_memory()


@_release_memory_on_exit()
def fit_to_spans(
    annotated: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    sample_bytes: int = SAMPLE_BYTES,
) -> SpanTagger:
    """Train a tagger on ``doc_id``, ``text`` and toxic ``spans`` in ``score_toxicity`` format."""
    doc_labels = annotated.select("doc_id", col("spans").alias("label"))
    sampled_labels = _stratified_sample(
        doc_labels, array_size("label") > 0, sample_size
    )
    batches = _build_training_batches(annotated, sampled_labels, sample_bytes)
    labels = []
    for batch in batches:
        tokens = Tokens(batch["text"])
        starts, ends = map(tokens.words.holding, tokens.character_ranges(slice(None)))
        in_span = tokens.words.holding(np.zeros(len(starts.values), np.int8))
        for row, spans in enumerate(batch["label"].to_pylist()):
            for span in spans:
                in_span[row][
                    (starts[row] < span["end"]) & (ends[row] > span["start"])
                ] = 1
        labels.append(in_span.values)
    return SpanTagger.fit([batch["text"] for batch in batches], labels)


@_release_memory_on_exit()
def fit_to_labels(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    sample_bytes: int = SAMPLE_BYTES,
) -> SpanTagger:
    """Train a tagger on document-level ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    A text with conflicting labels counts as toxic. All tokens in a clean document are labelled
    clean. In a toxic document, words with high attribution are labelled toxic, words found mostly
    in clean documents are labelled clean, and the rest stay unlabelled.
    """
    doc_labels = labels.select("doc_id", (col("toxic").cast("int") == 1).alias("label"))
    sampled_labels = _stratified_sample(doc_labels, col("label"), sample_size)
    batches = _build_training_batches(documents, sampled_labels, sample_bytes)
    texts = [batch["text"] for batch in batches]
    is_toxic = [batch["label"].to_numpy() for batch in batches]
    return SpanTagger.fit(texts, _label_tokens(texts, is_toxic))


def _label_tokens(
    texts: Sequence[pa.Array], is_toxic: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Infer token labels by feature attribution, so rare words sharing a stem pool evidence."""
    if not texts:
        return []
    toxic_sets = [
        _extract_feature_sets(batch.filter(toxic))
        for batch, toxic in zip(texts, is_toxic)
    ]
    key_ids, keys = pd.factorize(np.concatenate([s.values for s in toxic_sets]))
    keys, clean_counts = pd.Index(keys), np.zeros(len(keys) + 1, np.int64)
    for batch, toxic in zip(texts, is_toxic):
        np.add.at(
            clean_counts,
            keys.get_indexer(_extract_feature_sets(batch.filter(~toxic)).values),
            1,
        )
    toxic_counts = np.bincount(key_ids, minlength=len(clean_counts))
    is_candidate = toxic_counts > _SUSPECT_ODDS * clean_counts
    text_keys = Ragged(
        key_ids, sizes_to_offsets(np.concatenate([s.sizes for s in toxic_sets]))
    )
    attribution = _fit_noisy_or(
        text_keys.where(is_candidate[key_ids]), toxic_counts + clean_counts
    )
    labels = []
    for batch, toxic in zip(texts, is_toxic):
        tokens = Tokens(batch)
        word_ids, word_keys = tokens.feature_keys()
        slots = keys.get_indexer(word_keys.ravel()).reshape(word_keys.shape)
        is_toxic_word = (
            1 - np.prod(1 - attribution[slots], axis=0) >= _ATTRIBUTION_THRESHOLD
        )
        word_labels = np.where(is_toxic_word, 1, UNLABELLED) * is_candidate[slots[0]]
        labels.append(
            word_labels.astype(np.int8)[word_ids] * toxic.repeat(tokens.words.sizes)
        )
    return labels


def _extract_feature_sets(texts: pa.Array) -> Ragged:
    tokens = Tokens(texts)
    word_ids, keys = tokens.feature_keys()
    return distinct(Ragged(keys.T[word_ids].ravel(), tokens.words.offsets * len(keys)))


def _fit_noisy_or(candidates: Ragged, doc_counts: np.ndarray) -> np.ndarray:
    """Fit a noisy-OR model by EM; return the probability that each key alone makes a text toxic.

    ``candidates`` holds each toxic text's feature keys. They share responsibility for its label,
    so a word that only co-occurs with known insults is explained away. Estimates are leave-one-out,
    because any word unique to a text would otherwise explain that text's label.
    """
    keys = candidates.values
    text_idx = candidates.owners
    responsibility = 1 / candidates.sizes[text_idx]
    trials = doc_counts + _BENEFIT_OF_DOUBT
    for _ in range(_EM_ITERATIONS):
        loo_probs = (np.bincount(keys, responsibility)[keys] - responsibility) / (
            trials[keys] - 1
        )
        clean_probs = np.exp(candidates.holding(np.log1p(-loo_probs)).sums())
        responsibility = (
            loo_probs / (1 - (1 - _LEAK_PROBABILITY) * clean_probs)[text_idx]
        )
    return np.bincount(keys, responsibility, len(doc_counts)) / trials


def _stratified_sample(labels: DataFrame, is_toxic: Column, size: int) -> DataFrame:
    """Sample at most ``size`` label rows, stratified by toxic and clean."""
    labels = labels.dropna()
    n_toxic, n_clean = labels.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    toxic_fraction = max(n_toxic / max(n_toxic + n_clean, 1), MIN_TOXIC_FRACTION)
    quota = min(n_toxic, round(toxic_fraction * size))
    toxic_sample = hash_sample(labels.where(is_toxic), "doc_id", quota, n_toxic)
    return toxic_sample.union(
        hash_sample(labels.where(~is_toxic), "doc_id", size - quota, n_clean)
    )


def _build_training_batches(
    documents: DataFrame, labels: DataFrame, sample_bytes: int
) -> list[pa.Table]:
    """Collect each distinct sampled ``text`` in full with its ``label``, one batch per step."""
    labelled = documents.select("doc_id", "text").join(broadcast(labels), "doc_id")
    text_bytes = octet_length("text")
    grouped = labelled.where(text_bytes.between(1, sample_bytes)).groupBy("text")
    sampling_cols = {"draw": xxhash64("text"), "size": text_bytes}
    texts = stage(
        grouped.agg(F.max("label").alias("label")).withColumns(sampling_cols), "sample"
    )
    sizes = texts.select(*sampling_cols).toArrow().sort_by("draw")
    over_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > sample_bytes
    ]
    if len(over_budget):
        texts = texts.where(col("draw") < int(over_budget[0]))
    sample = texts.toArrow().sort_by("draw")
    release_free_memory()
    batch_ranges = chunk_ranges(sample["size"].to_numpy(), _TRAINING_BATCH_BYTES)
    return [sample.slice(start, end - start) for start, end in batch_ranges]
