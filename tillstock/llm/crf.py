"""Forward-backward for a linear-chain conditional random field with two tags, 0 and 1.

With two tags, a message is a scalar: the odds of tag 1. Each token maps the incoming odds x to
``(a x + b) / (c x + d)``, and these maps compose like 2-by-2 matrices. A parallel prefix scan
therefore computes all messages for a batch of texts in O(log n) array operations, where n is the
number of tokens.
"""

from dataclasses import dataclass

import numpy as np

# Scores are clipped to this magnitude to prevent overflow. Beyond it, a tag is effectively certain.
MAX_LOG_ODDS = 30.0


def _scan_odds(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the odds after each successive map ``(a x + b) / (c x + 1)``, starting from zero."""
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    odds = np.empty(len(a))
    odds[0] = b[0]
    odds[odd] = _scan_odds(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_odds = odds[1:-1:2]
    remaining = slice(2, None, 2)
    odds[remaining] = (a[remaining] * prev_odds + b[remaining]) / (
        c[remaining] * prev_odds + 1
    )
    return odds


@dataclass(frozen=True)
class Chain:
    """Forward and backward odds for every token. Both include the token's emission odds, ``own``."""

    own: np.ndarray
    bond: np.ndarray
    follows: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def solve(
        cls, scores: np.ndarray, has_previous: np.ndarray, transition_score: float
    ) -> "Chain":
        """Run forward-backward, scoring a tag sequence by the sum of ``scores`` of tokens tagged 1.

        Each adjacent pair of such tokens adds ``transition_score``; any 2-by-2 transition matrix
        reduces to this plus a shift of the scores. ``has_previous`` is false where a text starts.
        """
        emission = np.exp(np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS))
        transition = np.where(has_previous, np.exp(transition_score), 1.0)
        ones = np.ones(len(emission))
        forward = _scan_odds(emission * transition, emission, ones)
        backward = _scan_odds(
            (emission * np.roll(transition, -1))[::-1], emission[::-1], ones
        )[::-1]
        return cls(emission, transition, has_previous, forward, backward)

    def tagged(self) -> np.ndarray:
        """Return the marginal probability that each token has tag 1."""
        odds = self.forward * self.backward / self.own
        return odds / (1 + odds)

    def tagged_pairs(self) -> np.ndarray:
        """Return the marginal probability that a token and its predecessor both have tag 1."""
        prev_forward = np.roll(self.forward, 1) * self.follows
        joint_weight = prev_forward * self.backward * self.bond
        return joint_weight / (1 + prev_forward + self.backward + joint_weight)
