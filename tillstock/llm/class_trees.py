"""Class trees for hierarchical softmax, which factors one large prediction into a few small ones.

Trees use a heap layout: the children of node ``n`` are the ``width`` nodes starting at
``n * width + 1``, and the last nodes are the symbols (leaves), in order. Depth therefore grows with
the number of symbols, and a symbol's path can be computed from its index.

Symbol masses are run-length encoded. Only ancestors of a run boundary can have children of unequal
mass, and only those nodes are stored, so millions of words with few distinct counts need few rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tillstock.llm.ragged import sizes_to_offsets

# For each run: the mass per symbol, which must be positive, and the run length.
Runs = tuple[np.ndarray, np.ndarray]


def singleton_runs(masses: np.ndarray) -> Runs:
    """Encode each symbol as a run of length one."""
    return masses.ravel(), np.ones(masses.size, np.int64)


@dataclass(frozen=True)
class ClassTrees:
    """A forest where tree ``t``'s symbols start at ``starts[t]`` and classes at ``first_classes[t]``.

    ``priors`` has a row of child log priors per ``uneven`` class, then a uniform row for the rest.
    """

    starts: np.ndarray
    first_classes: np.ndarray
    uneven: pd.Index
    priors: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Runs], width: int) -> "ClassTrees":
        symbol_counts = np.array([run_lengths.sum() for _, run_lengths in trees])
        class_counts = -((1 - symbol_counts) // (width - 1))
        class_offsets = sizes_to_offsets(class_counts)
        nonuniform = []
        masses = []
        for runs, offset, num_internal in zip(trees, class_offsets, class_counts):
            nodes = _find_nonuniform_nodes(runs, num_internal, width)
            nonuniform.append(offset + nodes)
            masses.append(_child_masses(nodes, runs, num_internal, width))
        table = np.vstack([*masses, np.ones(width)])
        with np.errstate(divide="ignore"):
            priors = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(
            sizes_to_offsets(symbol_counts),
            class_offsets,
            pd.Index(np.concatenate(nonuniform)),
            priors,
        )

    @property
    def width(self) -> int:
        return self.priors.shape[1]

    def priors_of(self, classes: np.ndarray) -> np.ndarray:
        all_stored = len(self.uneven) == self.first_classes[-1]
        return self.priors.take(
            classes if all_stored else self.uneven.get_indexer(classes), axis=0
        )

    def paths(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse from the symbols up to their roots, one level at a time.

        Yield the input positions, parent classes and child indices of those not yet at a root.
        """
        symbol_range = symbols.min(initial=self.starts[-1]), symbols.max(initial=0)
        first_tree, last_tree = np.searchsorted(self.starts, symbol_range, "right") - 1
        tree_ids = (
            first_tree
            if first_tree == last_tree
            else np.searchsorted(self.starts, symbols, "right") - 1
        )
        positions, class_offsets = np.arange(len(symbols)), np.full(
            len(symbols), self.first_classes[tree_ids]
        )
        nodes = symbols + self._node_offsets[tree_ids]
        while (has_parent := nodes > 0).any():
            if not has_parent.all():
                positions, class_offsets, nodes = (
                    x.compress(has_parent) for x in (positions, class_offsets, nodes)
                )
            child_slots = nodes - 1
            nodes = child_slots // self.width
            yield positions, class_offsets + nodes, child_slots - nodes * self.width

    @cached_property
    def _node_offsets(self) -> np.ndarray:
        """Per-tree offsets that convert a symbol index to its node index."""
        return np.diff(self.first_classes) - self.starts[:-1]


def _find_nonuniform_nodes(runs: Runs, num_internal: int, width: int) -> np.ndarray:
    run_offsets = sizes_to_offsets(runs[1])
    nodes = num_internal + np.r_[run_offsets[:-1], run_offsets[1:] - 1]
    ancestors = []
    while len(nodes):
        nodes = np.unique((nodes[nodes > 0] - 1) // width)
        ancestors.append(nodes)
    return np.unique(np.concatenate(ancestors))


def _child_masses(
    nodes: np.ndarray, runs: Runs, num_internal: int, width: int
) -> np.ndarray:
    """Return the subtree mass of each child of ``nodes``.

    A child's descendants are contiguous on each level, so their mass is a difference of prefix sums.
    """
    masses, run_lengths = runs
    run_offsets = num_internal + sizes_to_offsets(run_lengths)
    prefix_sums = np.r_[0, np.cumsum(masses * run_lengths)]
    child_bounds = nodes[:, None] * width + 1 + np.arange(width + 1)
    total = np.zeros((len(nodes), width))
    while (child_bounds < run_offsets[-1]).any():
        total += np.diff(np.interp(child_bounds, run_offsets, prefix_sums))
        child_bounds = np.minimum(child_bounds * width + 1, run_offsets[-1])
    return total
