"""A conditional random field (CRF) span tagger, trained on labelled tokens.

A token's score is the sum of the weights for the token itself, its byte prefixes (which match other
forms of a known word) and its two neighbours. Tokens are lower-cased runs of letters and digits.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillstock.llm.batches import release_free_memory
from tillstock.llm.crf import MAX_LOG_ODDS, Chain
from tillstock.llm.ragged import Ragged
from tillstock.llm.text import CONTINUATION_BYTES, Texts, byte_class, mix64

# Token labels are 1 inside a span, 0 outside, and UNLABELLED if unknown.
UNLABELLED = -1

PREFIX_BYTES = (4, 6, 8)

_TOKEN_BYTES = byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)
_CONTINUATION_TABLE = byte_class(CONTINUATION_BYTES)
_EPOCHS = 3
_MIN_STEPS = 100
_PENALTY = 0.02


class Tokens:
    """A tokenized batch of texts. A null text has no tokens."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self._texts = Texts.lowered(texts)
        self._spans = self._texts.spans(_TOKEN_BYTES)
        self.words: Ragged = self._texts.hashes(self._spans)

    def feature_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's word id and a feature key matrix with one column per word id."""
        word_ids, vocab = pd.factorize(self.words.values)
        token_idx = np.empty(len(vocab), np.int64)
        token_idx[word_ids] = np.arange(len(word_ids))
        starts = self._spans.starts.values[token_idx]
        lengths = self._spans.lengths[token_idx]
        prefix_hashes = [
            mix64(self._texts.as_numbers(starts, np.minimum(lengths, size)))
            + np.uint64(size)
            for size in PREFIX_BYTES
        ]
        return word_ids, np.stack([vocab, *prefix_hashes])

    def character_ranges(
        self, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the selected tokens in their texts."""
        continuation_offsets = np.flatnonzero(self._texts.marks(_CONTINUATION_TABLE))
        starts = self._spans.starts.values[indices]
        text_starts = self._texts.offsets[
            np.searchsorted(self._texts.offsets, starts, "right") - 1
        ]
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                text_starts,
                starts,
                starts + self._spans.lengths[indices],
            )
        )
        return start - text_start, end - text_start


@dataclass(frozen=True)
class _Features:
    """Word ids grouped by text, and the weight index (slot) of each word's feature keys."""

    words: Ragged
    slots: np.ndarray

    @property
    def follows(self) -> np.ndarray:
        return self.words.shifted(1, -1) >= 0


class SpanTagger:
    """A linear-chain CRF with three weights per feature key: current, previous and next token.

    The last slot is reserved for keys not seen in training and is always zero.
    """

    def __init__(self, keys: np.ndarray, bias: float):
        self.keys = pd.Index(keys)
        self.weights = np.zeros((3, len(keys) + 1), np.float32)
        self.bias = bias
        self.cohesion = 0.0

    def chances(self, tokens: Tokens) -> Ragged:
        """Return each token's marginal probability of being inside a span."""
        features = self._features(tokens)
        chain = Chain.solve(self._scores(features), features.follows, self.cohesion)
        return tokens.words.holding(chain.tagged())

    @classmethod
    def fit(
        cls, texts: Sequence[pa.Array], labels: Sequence[np.ndarray]
    ) -> "SpanTagger":
        """Maximise the L2-regularised likelihood of the labels with Adagrad, one batch per step.

        ``labels`` has one array per batch, aligned with its ``Tokens``. Unlabelled tokens are
        marginalised out, conditional on their text containing at least one span.
        """
        n_pos, n_neg = (sum(int((y == tag).sum()) for y in labels) for tag in (1, 0))
        has_spans = any(y.any() for y in labels)
        bias = np.log((n_pos + 1) / (n_neg + 1)) if has_spans else -MAX_LOG_ODDS
        tagger = cls(_distinct_keys(texts), bias)
        if has_spans:
            tagger._train(
                [(tagger._features(Tokens(x)), y) for x, y in zip(texts, labels)]
            )
        return tagger

    def _train(self, batches: list[tuple[_Features, np.ndarray]]) -> None:
        grad_sq_sum = np.ones_like(self.weights)
        global_grad_sq_sum = np.ones(2)
        # Split each weight's L2 penalty across the batches using it, so it applies once per epoch.
        batch_counts = np.zeros(len(self.keys))
        for features, _ in batches:
            batch_counts[pd.unique(features.slots.ravel())] += 1
        penalty = _PENALTY / batch_counts
        release_free_memory()
        for step in range(max(_EPOCHS * len(batches), _MIN_STEPS)):
            slots, grad, global_grad = self._gradient(*batches[step % len(batches)])
            grad -= penalty[slots] * self.weights[:, slots]
            grad_sq_sum[:, slots] += grad**2
            self.weights[:, slots] += grad / np.sqrt(grad_sq_sum[:, slots])
            global_grad_sq_sum += global_grad**2
            updates = global_grad / np.sqrt(global_grad_sq_sum) / 2
            self.bias, self.cohesion = (
                self.bias + updates[0],
                self.cohesion + updates[1],
            )

    def _gradient(
        self, features: _Features, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the expected feature counts with labels clamped, minus the unconstrained ones."""
        scores = self._scores(features)
        follows = features.follows
        clamped_scores = np.where(
            labels == UNLABELLED, scores, (2 * labels - 1) * MAX_LOG_ODDS
        )
        free, clamped = (
            Chain.solve(s, follows, self.cohesion) for s in (scores, clamped_scores)
        )
        scale = _span_constraint_factors(
            clamped, features.words.holding(labels == UNLABELLED)
        )
        residuals = features.words.holding(scale * clamped.tagged() - free.tagged())
        current_grad, prev_grad, next_grad = (
            np.bincount(features.words.values, errors)
            for errors in (
                residuals.values,
                residuals.shifted(-1, 0),
                residuals.shifted(1, 0),
            )
        )
        local_idx, slots = pd.factorize(features.slots.ravel())
        grad = np.zeros((3, len(slots)))
        grad[0] = np.bincount(local_idx, np.tile(current_grad, len(features.slots)))
        grad[1:, local_idx[: len(current_grad)]] = prev_grad, next_grad
        cohesion_grad = scale @ clamped.tagged_pairs() - free.tagged_pairs().sum()
        return slots, grad, np.array([residuals.values.sum(), cohesion_grad])

    def _features(self, tokens: Tokens) -> _Features:
        word_ids, keys = tokens.feature_keys()
        slots = self.keys.get_indexer(keys.ravel()).reshape(keys.shape)
        return _Features(
            tokens.words.holding(word_ids.astype(np.int32)), slots.astype(np.int32)
        )

    def _scores(self, features: _Features) -> np.ndarray:
        words, slots = features.words, features.slots
        current = self.weights[0][slots].sum(axis=0, dtype=np.float64)[words.values]
        as_previous, as_next = (
            self.weights[role][slots[0]][words.values] for role in (1, 2)
        )
        context = words.holding(as_previous).shifted(1, 0) + words.holding(
            as_next
        ).shifted(-1, 0)
        return self.bias + current + context


def _distinct_keys(texts: Sequence[pa.Array]) -> np.ndarray:
    keys = (pd.unique(Tokens(batch).feature_keys()[1].ravel()) for batch in texts)
    return pd.unique(np.concatenate([np.empty(0, np.uint64), *keys]))


def _span_constraint_factors(chain: Chain, is_unlabelled: Ragged) -> np.ndarray:
    """Return factors that rescale the marginals, given that partly labelled texts have a span."""
    span_prob = -np.expm1(-is_unlabelled.holding(np.log1p(chain.backward)).sums())
    return 1 / np.where(is_unlabelled.sums() > 0, span_prob, 1).repeat(
        is_unlabelled.sizes
    )
