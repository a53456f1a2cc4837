"""Shingle sets, their MinHash signatures, and a sequential Bayesian test of two signatures.

Two signatures match in each position with a probability equal to the sets' Jaccard similarity.
After m matches in n positions, a uniform prior gives that similarity a Beta(m + 1, n - m + 1)
posterior. A pair is pruned as soon as too little posterior mass lies above the threshold.
This is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tillstock.llm.ragged import Ragged
from tillstock.llm.text import Texts, distinct, generate_hash_seeds, window_hashes

VALUE_BYTES = 4


@dataclass(frozen=True)
class MinHash:
    """Shingling, similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the threshold fails the test with at most ``miss_probability``, and with the
    default bands has a three in a million chance of sharing no band. More similar pairs are missed
    far less often.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 32
    band_width: int = 5
    batch_width: int = 32
    miss_probability: float = 1e-7

    @property
    def length(self) -> int:
        return self.bands * self.band_width

    def shingles(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return each text's distinct shingle hashes. A text with too few words is one shingle."""
        words = Texts.lowered(texts).word_hashes()
        first_complete = np.minimum(words.sizes, self.shingle_words) - 1
        is_complete = words.places >= np.repeat(first_complete, words.sizes)
        return distinct(window_hashes(words, self.shingle_words).where(is_complete))

    def signatures(self, shingles: Ragged) -> np.ndarray:
        """Return one row per set: the low 32 bits of its minimum under each hash function."""
        non_empty = shingles.sizes > 0
        starts = shingles.offsets[:-1][non_empty]
        signatures = np.zeros((len(shingles), self.length), np.uint32)
        hashed = np.empty_like(shingles.values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(shingles.values, seed, out=hashed), starts)
            for seed in generate_hash_seeds(self.length)
        ]
        signatures[non_empty] = np.transpose(min_hashes).astype(np.uint32)
        return signatures

    @cached_property
    def checkpoints(self) -> list[tuple[slice, int]]:
        """Each batch of signature positions, with the cumulative matches needed to pass it."""
        starts = range(0, self.length, self.batch_width)
        batches = [
            slice(start, min(start + self.batch_width, self.length)) for start in starts
        ]
        return [(batch, self.agreements_needed(batch.stop)) for batch in batches]

    @property
    def least_posterior(self) -> float:
        """The minimum posterior mass above the threshold t that a pair needs to avoid pruning.

        A single batch prunes a pair at t with at most 1 / (1 - t) times this probability.
        ``miss_probability`` is split evenly across the batches.
        """
        num_batches = math.ceil(self.length / self.batch_width)
        return self.miss_probability * (1 - self.threshold_percent / 100) / num_batches

    def agreements_needed(self, num_compared: int) -> int:
        """Return the minimum number of matches needed in ``num_compared`` positions.

        The posterior mass above a threshold t is the CDF of Binomial(n + 1, t) at m.
        """
        trials = num_compared + 1
        hit = self.threshold_percent
        miss = 100 - self.threshold_percent
        terms = (
            math.comb(trials, m) * hit**m * miss ** (trials - m)
            for m in range(num_compared)
        )
        return sum(
            total / 100**trials < self.least_posterior for total in accumulate(terms)
        )

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the signature pairs that pass the test after every batch."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in self.checkpoints:
            if not len(active):
                break
            values = signatures[:, batch]
            matches += (values[left[active]] == values[right[active]]).sum(axis=1)
            passed = matches >= min_matches
            active, matches = active[passed], matches[passed]
        return active

    def similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return 100 * intersection >= self.threshold_percent * union
