"""Quality rules, run as a cascade that short-circuits at a document's first failed rule.

Each rule costs time on every document that reaches it, but later rules skip the documents it
rejects. For independent rules, the optimal order is by rejections per second; rejection rate and
cost are both measured on a sample. The order affects runtime and which rule is reported, but not
whether a document passes.

Rows are evaluated independently on their full text, without a shuffle. Null text is treated as
empty, duplicate rows get the same result, ``doc_id`` may be null, and empty input yields no rows.
"""

import string
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.batches import to_byte_strings, filter_batches, map_batches
from tillstock.llm.ragged import Ragged
from tillstock.llm.text import (
    CONTINUATION_BYTES,
    LINE_BYTES,
    WHITE_SPACE,
    WORD_BYTES,
    Spans,
    Texts,
    byte_class,
    distinct,
    find_duplicate_pairs,
    window_hashes,
)

SAMPLE_SIZE = 2000
PHRASE_WORDS = 3

_WORD_CHARACTERS = byte_class(WHITE_SPACE + CONTINUATION_BYTES, negate=True)
_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
# Count every non-ASCII character as a letter so that non-Latin scripts are not treated as noise.
_LETTERS = byte_class([*string.ascii_letters.encode(), *range(0xC0, 0x100)])


class Measures:
    """Lazily computed and cached counts for a batch of texts, accessed as ``measures[name]``."""

    def __init__(
        self, texts: np.ndarray, precomputed: dict[str, np.ndarray] | None = None
    ):
        self._raw = texts
        self._known = precomputed or {}

    def __len__(self) -> int:
        return len(self._raw)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = MEASURES[name](self)
        return self._known[name]

    def where(self, mask: np.ndarray) -> "Measures":
        """Filter the texts by ``mask``, preserving their cached counts."""
        return Measures(
            self._raw[mask], {name: v[mask] for name, v in self._known.items()}
        )

    @cached_property
    def texts(self) -> Texts:
        return Texts(self._raw)

    @cached_property
    def words(self) -> Spans:
        return self.texts.spans(WORD_BYTES)

    @cached_property
    def lines(self) -> Ragged:
        """Hashes of the lines that contain at least one word."""
        lines = self.texts.spans(LINE_BYTES)
        word_starts = self.words.starts.values
        starts = lines.starts.values
        ends = lines.starts.values + lines.lengths
        has_word = np.searchsorted(word_starts, ends) > np.searchsorted(
            word_starts, starts
        )
        return self.texts.hashes(lines).where(has_word)


def _words_in_repeated_phrases(measures: Measures) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    Windows at the start of a text are partial, so they never match another window in that text.
    """
    word_hashes = measures.texts.hashes(measures.words)
    phrase_ends = np.concatenate(
        find_duplicate_pairs(window_hashes(word_hashes, PHRASE_WORDS))
    )
    covered = np.zeros(len(word_hashes.values), bool)
    for offset in range(PHRASE_WORDS):
        covered[phrase_ends - offset] = True
    return word_hashes.holding(covered).sums()


MEASURES: dict[str, Callable[[Measures], np.ndarray]] = {
    "n_words": lambda m: m.words.starts.sizes,
    "word_chars": lambda m: m.texts.count(_WORD_CHARACTERS),
    "n_symbols": lambda m: m.texts.count(_SYMBOLS),
    "n_letters": lambda m: m.texts.count(_LETTERS),
    "n_capitals": lambda m: m.texts.count(_CAPITALS),
    "n_lines": lambda m: m.lines.sizes,
    "n_dup_lines": lambda m: m["n_lines"] - distinct(m.lines).sizes,
    "n_repeat_words": _words_in_repeated_phrases,
}


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[Measures], np.ndarray]


RULES = (
    QualityRule("few_words", lambda m: m["n_words"] < 50),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
    ),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("capitals", lambda m: 100 * m["n_capitals"] > 50 * m["n_letters"]),
    QualityRule("few_letters", lambda m: 100 * m["n_letters"] < 60 * m["word_chars"]),
    QualityRule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    QualityRule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and CPU seconds per document, measured on a sample."""

    rule: QualityRule
    selectivity: float
    cost: float


def profile_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reported: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[RuleProfile]:
    """Profile each rule in isolation on about ``sample_size`` documents.

    The ``reported`` measures are precomputed and excluded from the timings.
    """

    def time_rules(batch: pa.RecordBatch) -> dict:
        texts = to_byte_strings(batch["text"])
        measures = Measures(texts)
        precomputed = {name: measures[name] for name in reported}
        rejected, seconds = [], []
        for rule in rules:
            start_time = time.thread_time()
            rejected.append(int(rule.rejects(Measures(texts, dict(precomputed))).sum()))
            seconds.append(time.thread_time() - start_time)
        seen = [len(texts)] * len(rules)
        return {
            "rule": range(len(rules)),
            "seen": seen,
            "rejected": rejected,
            "seconds": seconds,
        }

    sample_df = documents.select("text").sample(
        min(1.0, sample_size / max(documents.count(), 1)), 0
    )
    timings_df = map_batches(
        sample_df, time_rules, "rule int, seen int, rejected int, seconds double"
    )
    averages = [F.sum(name) / F.sum("seen") for name in ("rejected", "seconds")]
    rule_stats = {
        row[0]: row[1:] for row in timings_df.groupBy("rule").agg(*averages).collect()
    }
    return [
        RuleProfile(rule, *rule_stats.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[QualityRule]:
    """Sort rules by descending rejections per second. Rules with none go last, cheapest first."""
    clock_resolution = time.get_clock_info("thread_time").resolution
    ranked = sorted(
        profiles, key=lambda p: (-p.selectivity / max(p.cost, clock_resolution), p.cost)
    )
    return [profile.rule for profile in ranked]


def find_first_failed_rules(
    measures: Measures, ordered_rules: Sequence[QualityRule]
) -> np.ndarray:
    """Return the index of the first rule that rejects each text, or -1 if it passes all rules."""
    first_failed = np.full(len(measures), -1)
    remaining = np.arange(len(measures))
    for rule_index, rule in enumerate(ordered_rules):
        rejected = rule.rejects(measures)
        if rejected.any():
            first_failed[remaining[rejected]] = rule_index
            remaining = remaining[~rejected]
            measures = measures.where(~rejected)
        if not len(remaining):
            break
    return first_failed


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reported: Sequence[str] = (),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, the ``reported`` measures, ``kept`` and the ``rejected_by`` rule per row.

    Reported measures are computed for every document, others only for documents that reach a rule
    that needs them. Other columns are ignored. Sampling for rule profiling scans the documents;
    pass a smaller DataFrame as ``sample_from`` to avoid that scan.
    """
    ordered_rules = order_rules_by_efficiency(
        profile_rules(sample_from or documents, rules, reported)
    )
    rule_names = np.array([*(rule.name for rule in ordered_rules), None])

    def evaluate_batch(batch: pa.RecordBatch) -> dict:
        measures = Measures(to_byte_strings(batch["text"]))
        report = {
            "doc_id": batch["doc_id"],
            **{name: measures[name] for name in reported},
        }
        first_failed = find_first_failed_rules(measures, ordered_rules)
        return {
            **report,
            "kept": first_failed < 0,
            "rejected_by": rule_names[first_failed],
        }

    bigint_fields = ", ".join(f"{name} bigint" for name in ("doc_id", *reported))
    schema = f"{bigint_fields}, kept boolean, rejected_by string"
    return map_batches(documents.select("doc_id", "text"), evaluate_batch, schema)


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    ordered_rules = order_rules_by_efficiency(
        profile_rules(sample_from or documents, rules)
    )

    def passes_rules(batch: pa.RecordBatch) -> np.ndarray:
        return (
            find_first_failed_rules(
                Measures(to_byte_strings(batch["text"])), ordered_rules
            )
            < 0
        )

    return filter_batches(documents, passes_rules)
