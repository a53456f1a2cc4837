"""Left-to-right byte-pair encoding (BPE) that avoids applying merges to the whole text.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding the pair's concatenation yields the same two tokens. Every prefix of a text has one such
sequence. The encoder therefore picks the longest token compatible with the previous one, and
backtracks when there is none. A failed position cannot be reached by another valid sequence, so
it is marked and never retried. This makes the running time linear in the text length.
"""

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

CACHED_PAIRS = 1 << 17


class BacktrackingEncoder:
    """BPE encoder. ``scores`` maps every vocabulary token to a score; higher scores merge first.

    Out-of-vocabulary characters are emitted as single-character tokens.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._shorter = {token: self._longest_proper_prefix(token) for token in scores}
        self._matcher = ahocorasick.Automaton()
        for token in scores:
            if len(token) > 1:
                self._matcher.add_word(token, (len(token) - 1, token))
        self._matcher.make_automaton()
        self._compatible = lru_cache(CACHED_PAIRS)(self._merges_back)

    def encode(self, text: str) -> list[str]:
        """Encode ``text`` into the same tokens that ``merge`` produces."""
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_match = {
            end - offset: token for end, (offset, token) in self._matcher.iter(text)
        }
        is_compatible = self._compatible
        get_prefix = self._shorter.get
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens, position, text_length = [""], 0, len(text)
        candidate = longest_match.get(0) or text[:1]
        while position < text_length:
            if not candidate:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                last_token = tokens.pop()
                position -= len(last_token)
                candidate = get_prefix(last_token)
                continue
            end = position + len(candidate)
            if failed_bitset[end >> 3] >> (end & 7) & 1 or not is_compatible(
                tokens[-1], candidate
            ):
                candidate = get_prefix(candidate)
            else:
                tokens.append(candidate)
                position = end
                candidate = longest_match.get(end) or text[end : end + 1]
        return tokens[1:]

    def merge(self, text: str) -> list[str]:
        """Run reference BPE: repeatedly merge the highest-scoring adjacent pair, leftmost first."""
        get_score, no_merge = self._scores.get, -math.inf
        tokens = list(text)
        pair_scores = [
            get_score(left + right, no_merge) for left, right in pairwise(tokens)
        ]
        while pair_scores and (best_score := max(pair_scores)) > no_merge:
            i = pair_scores.index(best_score)
            tokens[i] += tokens.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(tokens[i - 1] + tokens[i], no_merge)
            if i < len(pair_scores):
                pair_scores[i] = get_score(tokens[i] + tokens[i + 1], no_merge)
        return tokens

    def _merges_back(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def _longest_proper_prefix(self, token: str) -> str:
        prefix = token[:-1]
        while len(prefix) > 1 and prefix not in self._scores:
            prefix = prefix[:-1]
        return prefix
