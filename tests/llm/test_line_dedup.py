"""Test line dedup: Bloom filters have no false negatives; false positives are rare and harmless."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tests.comparison import assert_same_rows, row_multiset
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    random_words,
    with_conflicting_columns,
)
from tillstock.llm.bloom import BloomFilter, SeenFilters
from tillstock.llm.line_dedup import (
    FILTER_BYTES,
    dedup_lines,
    drop_repeated_lines,
    build_repeated_key_filter,
    suspected_lines,
)
from tillstock.llm.text import mix64


def make_texts_with_footer(count):
    bodies = (
        "\n".join(" ".join(random_words((n, i), 5)) for i in range(9))
        for n in range(count)
    )
    return [f"{body}\nthe common footer" for body in bodies]


@given(
    st.lists(st.lists(st.integers(0, 60)), min_size=1), st.sampled_from([4, 64, 2**30])
)
@settings(deadline=None, database=None)
def test_merged_filters_detect_duplicate_hashes_for_any_partitioning(partitions, size):
    hashes = [mix64(np.array(partition, np.uint64)) for partition in partitions]
    merged = SeenFilters.merge(SeenFilters.of(partition, size) for partition in hashes)
    duplicates = [
        value for value, count in Counter(np.concatenate(hashes)).items() if count > 1
    ]
    assert (
        BloomFilter(merged.words, merged.twice, 4)
        .may_hold(np.array(duplicates, np.uint64))
        .all()
    )
    assert np.array_equal(
        merged.twice, SeenFilters.of(np.concatenate(hashes), size).twice
    )


def test_filter_has_low_false_positive_rate(documents):
    docs = documents(make_texts_with_footer(300)).withColumn(
        "text_hash", xxhash64("text")
    )
    candidates_df = suspected_lines(
        docs, build_repeated_key_filter(docs, 10, FILTER_BYTES), 10
    )
    assert 300 <= candidates_df.count() <= 310


def test_saturated_filter_does_not_change_results(documents):
    docs = documents(make_texts_with_footer(300))
    expected_df = dedup_lines(docs)
    assert row_multiset(expected_df, "n_lines", "n_dropped") == {
        (10, 0): 1,
        (10, 1): 299,
    }
    assert_same_rows(dedup_lines(docs, filter_bytes=8), expected_df)


def test_line_dedup_handles_null_ids_duplicates_and_conflicting_columns(documents):
    line = "0123456789"
    cases = [
        (1, f"{line}\nnine char\n{line}", f"{line}\nnine char\n{line}"),
        (2, f"a\n {line}\r\nnine char\n{line}\n", "a\nnine char\n"),
        (2, f"a\n {line}\r\nnine char\n{line}\n", "a\nnine char\n"),
        (2, f"{line}\nb", "b"),
        (3, line, ""),
        (None, line, line),
        (4, None, None),
    ]
    ids, texts, expected = zip(*cases)
    deduped_df = drop_repeated_lines(with_conflicting_columns(documents(texts, ids)))
    assert row_multiset(deduped_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in zip(ids, expected)
    )
