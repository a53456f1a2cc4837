"""A maximum-entropy model of symbol sequences, with feature hashing and a hierarchical softmax.

The symbols are the leaves of ``ClassTrees``. The model predicts each step from a root to a symbol,
so a token costs one softmax of ``width`` outputs per level instead of one over all symbols.
Each context feature hashes to a row of a single table, which holds one weight per output. A batch
reads and updates only the rows of its own features.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillstock.llm.class_trees import ClassTrees, singleton_runs
from tillstock.llm.ragged import Ragged
from tillstock.llm.text import mix64, generate_hash_seeds

Templates = Sequence[Sequence[int]]

# Lookback offsets of each feature: a bigram, a trigram, and a skip-gram over one token.
TEMPLATES = ((1,), (1, 2), (2,))

_TOKENS_PER_STEP = 4096
_LEARNING_RATE = 0.25
# Cap each row's update per step at this multiple of its mean gradient, however frequent the row is.
_MAX_STEP = 2.0
_MAX_LOGIT = 25.0

# Few enough rows to stay in the CPU cache between array operations. Each token needs two rows for
# its outputs, plus its feature rows during training.
_ROWS_PER_CHUNK = 4096
# CPUs fetch memory in aligned cache lines of up to this many bytes.
_ALIGNMENT = 128


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model. With zero ``weights`` it predicts the unigram priors of ``trees``.

    A symbol's context is the preceding symbols in its text, unless ``contexts`` is given: an array
    of hashes with one column per symbol and one row per template, or several such sets of rows.
    """

    trees: ClassTrees
    weights: np.ndarray
    templates: Templates

    @classmethod
    def untrained(
        cls, classes: ClassTrees | np.ndarray, hash_bits: int, templates: Templates
    ) -> "MaxEnt":
        """Create a model with zero weights.

        ``classes`` may also be a square matrix of positive symbol frequencies, one row per class.
        """
        if isinstance(classes, np.ndarray):
            classes = ClassTrees.of([singleton_runs(classes)], len(classes))
        return cls(
            classes,
            _aligned_zeros(len(templates) << hash_bits, classes.width),
            templates,
        )

    @classmethod
    def copy_of(
        cls, trees: ClassTrees, weights: np.ndarray, templates: Templates
    ) -> "MaxEnt":
        """Create a model with its own memory-aligned copy of ``weights``."""
        aligned_weights = _aligned_zeros(*weights.shape)
        aligned_weights[:] = weights
        return cls(trees, aligned_weights, templates)

    def __reduce__(self) -> tuple:
        """Realign the weights on unpickling, since unpickled arrays may start at any address."""
        return self.copy_of, (self.trees, self.weights, self.templates)

    @property
    def width(self) -> int:
        return self.trees.width

    @property
    def hash_bits(self) -> int:
        return (len(self.weights) // len(self.templates)).bit_length() - 1

    def log_probabilities(
        self, symbols: Ragged, contexts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's natural log probability within its tree, given its context."""
        log_probs = np.zeros(len(symbols.values))
        for positions, classes, rows, targets in self._decisions(symbols, contexts):
            probs = np.empty(len(targets), np.float32)
            for block in _blocks(len(targets), _ROWS_PER_CHUNK // 2):
                exp_logits, sums = self._softmax(classes[block], rows[:, block])
                np.divide(
                    exp_logits.take(self._cells(targets[block])), sums, out=probs[block]
                )
            log_probs[positions] += np.log(probs)
        return log_probs

    def learn(
        self,
        symbols: Ragged,
        row_counts: np.ndarray,
        contexts: np.ndarray | None = None,
    ) -> None:
        """Take gradient steps on a batch of texts.

        Each row's learning rate decays with its usage count in ``row_counts``, updated in place.
        """
        for _, classes, rows, targets in self._decisions(symbols, contexts):
            self._step(classes, rows, targets, row_counts)

    def _step(
        self,
        classes: np.ndarray,
        rows: np.ndarray,
        targets: np.ndarray,
        row_counts: np.ndarray,
    ) -> None:
        """Update each row with the summed gradients of its tokens, all computed at the old weights.

        Fetching a row costs more than all arithmetic on it, so a row used by a single token is
        updated immediately, while still cached. Shared rows are updated at the end, at the cost of
        one more fetch each.
        """
        active_rows, row_tokens = _group_tokens_by_row(rows)
        row_counts[active_rows] = new_counts = (
            row_counts.take(active_rows) + row_tokens.sizes
        )
        rates = -_LEARNING_RATE / np.sqrt(new_counts.astype(np.float32))
        np.maximum(rates, -_MAX_STEP / row_tokens.sizes.astype(np.float32), out=rates)

        blocks = _blocks(len(targets), math.ceil(_ROWS_PER_CHUNK / (len(rows) + 2)))
        single_use = np.flatnonzero(row_tokens.sizes == 1)
        tokens, order = _sort_with_indices(
            row_tokens.values.take(row_tokens.offsets.take(single_use))
        )
        single_use = single_use.take(order)
        single_rows = active_rows.take(single_use)
        single_rates = rates.take(single_use)
        tokens = tokens.astype(np.int64)
        bounds = np.searchsorted(
            tokens, [0, *(block.stop for block in blocks)]
        ).tolist()
        errors = np.empty((len(targets) + 1, self.width), np.float32)
        errors[-1] = 0
        for block, span in zip(blocks, map(slice, bounds, bounds[1:])):
            exp_logits, sums = self._softmax(classes[block], rows[:, block])
            exp_logits.ravel()[self._cells(targets[block])] -= sums
            np.multiply(exp_logits, np.reciprocal(sums)[:, None], out=errors[block])
            self._move(
                single_rows[span], single_rates[span], errors.take(tokens[span], axis=0)
            )
        for shared, gradients in _iter_multi_row_sums(errors, row_tokens):
            self._move(active_rows.take(shared), rates.take(shared), gradients)

    def _move(self, rows: np.ndarray, rates: np.ndarray, gradients: np.ndarray) -> None:
        """Apply gradients to distinct rows. Writing whole rows is faster than a scatter-add."""
        gradients *= rates[:, None]
        gradients += self.weights.take(rows, axis=0)
        self._whole_rows[rows] = gradients.view(self._whole_rows.dtype).ravel()

    @cached_property
    def _whole_rows(self) -> np.ndarray:
        return self.weights.view(f"V{self.weights.strides[0]}")[:, 0]

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each token's target in the flattened outputs of all tokens."""
        return self._first_cells[: len(targets)] + targets

    @cached_property
    def _first_cells(self) -> np.ndarray:
        return self.width * np.arange(_ROWS_PER_CHUNK)

    def _softmax(
        self, classes: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unnormalised probabilities of all outputs, and their sum per token."""
        logits = self.trees.priors_of(classes)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        if logits.max() > _MAX_LOGIT or logits.min() < -_MAX_LOGIT:
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
        exp_logits = np.exp(logits, out=logits)
        return exp_logits, np.einsum("ij->i", exp_logits)

    def _decisions(
        self, symbols: Ragged, contexts: np.ndarray | None
    ) -> Iterator[tuple]:
        """Yield (positions, classes, weight rows, targets) for each mini-batch and tree level."""
        contexts = (
            hash_contexts(symbols, self.templates) if contexts is None else contexts
        )
        num_buckets = 1 << self.hash_bits
        template_offsets = (
            num_buckets * (np.arange(len(contexts)) % len(self.templates))[:, None]
        )
        for start in range(0, len(symbols.values), _TOKENS_PER_STEP):
            batch = symbols.values[start : start + _TOKENS_PER_STEP]
            for positions, classes, targets in self.trees.paths(batch):
                rows = contexts.take(start + positions, axis=1)
                rows += classes
                rows &= num_buckets - 1
                rows += template_offsets
                yield start + positions, classes, rows, targets


def _blocks(num_tokens: int, size: int) -> list[slice]:
    return [
        slice(start, min(start + size, num_tokens))
        for start in range(0, num_tokens, size)
    ]


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers ascending, also returning their original last-axis indices.

    Value and index are packed into the narrowest possible key, which is much faster than
    ``argsort``.
    """
    length = values.shape[-1]
    bits = (length - 1).bit_length()
    keys = values.astype(
        np.uint32 if values.max(initial=0) < 1 << (32 - bits) else np.int64
    )
    keys <<= bits
    keys |= np.arange(length, dtype=keys.dtype)
    keys = np.sort(keys, axis=None)
    return keys >> bits, keys & ((1 << bits) - 1)


def _group_tokens_by_row(rows: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Return the distinct values of ``rows`` (one column per token) and the tokens using each."""
    sorted_rows, tokens = _sort_with_indices(rows)
    offsets = np.flatnonzero(
        np.concatenate([[True], sorted_rows[1:] != sorted_rows[:-1], [True]])
    )
    return sorted_rows.take(offsets[:-1]).astype(np.int64), Ragged(tokens, offsets)


def _iter_multi_row_sums(
    table: np.ndarray, groups: Ragged
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (group indices, row sums) for groups of two or more rows of ``table``.

    Groups of similar size are summed in one operation. They are padded with the table's last row,
    which must be all zeros.
    """
    pending = np.flatnonzero(groups.sizes > 1)
    limit = 2
    while len(pending):
        fits = groups.sizes.take(pending) <= limit
        batch = pending.compress(fits)
        pending = pending.compress(~fits)
        limit = 2 * limit
        if len(batch):
            sizes = groups.sizes.take(batch)
            positions = np.arange(sizes.max())[:, None]
            row_indices = groups.values.take(
                groups.offsets.take(batch) + positions, mode="clip"
            )
            np.putmask(row_indices, positions >= sizes, len(table) - 1)
            yield batch, np.add.reduce(table.take(row_indices, axis=0))


def _aligned_zeros(num_rows: int, width: int) -> np.ndarray:
    """Allocate a zeroed weight table, aligned to minimise the cache lines fetched per row."""
    buffer = np.zeros(num_rows * width + _ALIGNMENT, np.float32)
    start = -buffer.ctypes.data % _ALIGNMENT // buffer.itemsize
    return buffer[start : start + num_rows * width].reshape(num_rows, width)


def hash_contexts(symbols: Ragged, templates: Templates) -> np.ndarray:
    """Hash each token's preceding symbols per template, zero-padding at the start of each text."""
    symbol_ids = symbols.holding(symbols.values.astype(np.uint64) + np.uint64(1))
    seeds = enumerate(generate_hash_seeds(max(map(max, templates))), 1)
    lagged = {lag: symbol_ids.shifted(lag, 0) * seed for lag, seed in seeds}
    hashes = [mix64(sum(lagged[lag] for lag in template)) for template in templates]
    return np.stack(hashes).view(np.int64)
