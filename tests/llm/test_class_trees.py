"""Test that class trees of any depth start with exact priors and stay normalised after training."""

import numpy as np
import pytest

from tillstock.llm.class_trees import ClassTrees
from tillstock.llm.maxent import TEMPLATES, MaxEnt
from tillstock.llm.ragged import Ragged


def test_probabilities_start_at_priors_and_sum_to_one_per_tree():
    sizes_by_tree = [[1], [1, 1], [4], [5], [16], [17], [3, 70, 900, 1]]
    runs = [
        (np.arange(len(sizes))[::-1] + 0.1, np.array(sizes)) for sizes in sizes_by_tree
    ]
    trees = ClassTrees.of(runs, 4)
    model = MaxEnt.untrained(trees, 6, TEMPLATES)
    num_symbols = trees.starts[-1]
    symbols = Ragged(np.arange(num_symbols), np.arange(num_symbols + 1))
    priors = np.concatenate(
        [masses.repeat(sizes) / (masses @ sizes) for masses, sizes in runs]
    )
    assert np.exp(model.log_probabilities(symbols)) == pytest.approx(priors, rel=1e-5)

    model.learn(symbols, np.zeros(len(model.weights), np.int64))
    totals = Ragged(np.exp(model.log_probabilities(symbols)), trees.starts).sums()
    assert model.weights.any() and totals == pytest.approx(1, abs=1e-5)
