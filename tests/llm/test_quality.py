"""Tests for quality rule ordering and short-circuiting, neither of which may change a verdict."""

import numpy as np
import pytest

from tests.comparison import row_multiset
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    random_words,
    with_conflicting_columns,
)
from tillstock.llm import queries
from tillstock.llm.quality import (
    RULES,
    Measures,
    QualityRule,
    order_rules_by_efficiency,
    drop_low_quality,
    find_first_failed_rules,
    evaluate_quality,
    profile_rules,
)

WORDS = random_words("clean", 100)

# For each rule: a text that fails only that rule, and a borderline or clearly valid one that passes.
CASES = {
    "few_words": (" ".join(WORDS[:49]), " ".join(WORDS[:50])),
    "repeated_phrases": (
        " ".join(WORDS[:74] + WORDS[:26]),
        " ".join(WORDS[:75] + WORDS[:25]),
    ),
    "repeated_lines": (
        "x\nx\nx\ny\ny\nx\ny\n" + " ".join(WORDS),
        "x\nx\nx\n" + " ".join(WORDS),
    ),
    "symbols": ("#" * 11 + " ".join(WORDS), "#" * 10 + " ".join(WORDS)),
    "capitals": (" ".join(WORDS).upper(), " ".join(WORDS).title()),
    "few_letters": ("123 ".join(WORDS), "12 ".join(WORDS)),
    "short_words": (" ".join(map(chr, range(0x4E00, 0x4E64))), "字 ".join(WORDS)),
    "long_words": (" abcdefghijkl".join(WORDS), " abcdefghijk".join(WORDS)),
}


def compute_measures(texts):
    return Measures(np.array([(text or "").encode() for text in texts], object))


def test_each_rule_rejects_past_its_threshold_and_reports_its_name(documents):
    docs_df = documents([text for pair in CASES.values() for text in pair])
    verdicts_df = evaluate_quality(docs_df, sample_from=docs_df.limit(3))
    expected = [verdict for name in CASES for verdict in ((False, name), (True, None))]
    assert [row[1:] for row in verdicts_df.orderBy("doc_id").collect()] == expected


def test_rule_order_does_not_affect_verdicts():
    texts = [*EDGE_CASE_TEXTS, *(text for pair in CASES.values() for text in pair)]
    forward, reverse = (
        find_first_failed_rules(compute_measures(texts), RULES[::step])
        for step in (1, -1)
    )
    assert np.array_equal(forward < 0, reverse < 0)


def test_rules_short_circuit_after_first_failure():
    input_counts = []

    def make_min_words_rule(min_words):
        def rejects(measures):
            input_counts.append(len(measures))
            return measures["n_words"] < min_words

        return QualityRule(f"below {min_words}", rejects)

    rules = list(map(make_min_words_rule, (2, 3, 9, 99)))
    assert find_first_failed_rules(
        compute_measures(["a", "a b", "a b c"]), rules
    ).tolist() == [0, 1, 2]
    assert input_counts == [3, 2, 1]


def test_rules_are_ordered_by_measured_rejections_per_cost(documents):
    def slow_predicate(measures):
        sum(range(1_000_000))
        return measures["n_words"] < 80

    rules = [
        QualityRule("never", lambda m: m["n_words"] < 0),
        QualityRule("slow", slow_predicate),
        QualityRule("quick", lambda m: m["n_words"] < 40),
    ]
    docs_df = documents([" ".join(WORDS[:length]) for length in range(100)])
    profiles = profile_rules(docs_df, rules)
    assert [profile.selectivity for profile in profiles] == pytest.approx([0, 0.8, 0.4])
    assert [rule.name for rule in order_rules_by_efficiency(profiles)] == [
        "quick",
        "slow",
        "never",
    ]


def test_drop_low_quality_preserves_null_ids_duplicates_and_conflicting_columns(
    documents,
):
    valid_text = " ".join(WORDS)
    docs_df = documents(
        [valid_text, valid_text, LONG_TEXT, None, ""], [1, 1, None, 2, 3]
    )
    actual = row_multiset(drop_low_quality(with_conflicting_columns(docs_df)))
    assert actual == {
        (1, valid_text, *CONFLICTING_COLUMN_NAMES): 2,
        (None, LONG_TEXT, *CONFLICTING_COLUMN_NAMES): 1,
    }


def test_verdicts_match_sample_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, sample_dir).where("n_words >= 50")
    labeled_pdf = verdicts_df.join(labels_df, "doc_id").toPandas()
    assert np.mean(labeled_pdf.kept == (labeled_pdf.quality == 1)) >= 0.99
