"""Test near-duplicate grouping against an all-pairs comparison, including on skewed buckets."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparison import row_multiset
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    replace_random_words,
    lower,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tillstock.llm.components import find_connected_components
from tillstock.llm.minhash import MinHash
from tillstock.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillstock.llm.verification import MEMBER_LOAD, Verifier


def brute_force_components(texts, width):
    tokenized = [words_of(lower(text)) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture
def compared(monkeypatch):
    """Capture the tile DataFrames built for the pivot comparisons and subsequent verification."""
    tile_dfs, original_tiles = [], Verifier.tiles

    def record_tiles(verifier, members):
        tile_dfs.append(original_tiles(verifier, members))
        return tile_dfs[-1]

    monkeypatch.setattr(Verifier, "tiles", record_tiles)
    return tile_dfs


def test_bucket_slicing_preserves_borderline_groups_and_chains(documents, compared):
    base = random_words("base", 100)
    chain_words = random_words("chain", 400)
    texts = [replace_random_words(base, seed, 1 + seed % 4) for seed in range(160)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts = (
        np.random.default_rng(1)
        .permutation([*texts, *texts[:20], " ".join(base)])
        .tolist()
    )
    groups = near_duplicate_groups(documents(texts), slice_load=25 * MEMBER_LOAD)

    expected = brute_force_components(texts, 5)
    assert [row.component_id for row in groups.orderBy("doc_id").collect()] == expected
    assert 20 < len(set(expected)) < 100
    assert all(max(row_multiset(tiles, "tile").values()) < 80 for tiles in compared)


def test_shared_passage_does_not_trigger_pairwise_comparison(documents, compared):
    passage = " ".join(random_words("passage", 40))
    texts = [f"{passage} {' '.join(random_words(seed, 45))}" for seed in range(600)]
    texts.append(texts[-1] + " addition")
    groups = near_duplicate_groups(documents(texts), slice_load=10 * MEMBER_LOAD)

    assert row_multiset(groups.where("NOT kept"), "doc_id", "component_id") == {
        (600, 599): 1
    }
    assert compared[1].count() < len(texts)


def test_similar_texts_with_same_id_scale_linearly_without_missing_matches(
    documents, compared
):
    base = random_words("base", 104)
    suffixes = [random_words(seed, 10) for seed in range(600)]
    versions = [" ".join(base + suffix) for suffix in suffixes]
    # Each of these shares 110 of its 137 shingles with one version, and only 100 with the others.
    extended = [
        " ".join([versions[n], *random_words(f"more {n}", 27)]) for n in (17, 300, 599)
    ]
    docs = documents(
        [*versions, *extended, "unrelated"], [1] * len(versions) + [2, 3, 4, 5]
    )
    groups = near_duplicate_groups(docs, slice_load=50 * MEMBER_LOAD)

    assert dict(groups.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 5,
    }
    sizes = [
        size for tiles in compared for size in row_multiset(tiles, "tile").values()
    ]
    assert max(sizes) < 100 and sum(sizes) < MinHash.bands * len(versions)


def test_similarity_threshold_is_exact_and_inclusive(documents):
    first = random_words(1, 104)
    second = random_words(2, 104)
    texts = [" ".join(words) for words in (first, first[:84], second, second[:83])]
    groups = near_duplicate_groups(documents(texts))
    assert sorted(row_multiset(groups)) == [
        (0, 100, 0, True),
        (1, 80, 0, False),
        (2, 100, 2, True),
        (3, 79, 3, True),
    ]


def test_keeps_one_row_per_group_with_null_ids_duplicates_and_conflicting_columns(
    documents,
):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (None, "a b"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
    ]
    rows += [(5, ""), (6, ""), (7, None)]
    ids, texts = zip(*rows)
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(texts, ids)))
    expected = [(1, "a b"), (None, "a b"), (3, "d"), (5, ""), (6, ""), (7, None)]
    assert row_multiset(deduped_df) == {
        (*row, *CONFLICTING_COLUMN_NAMES): 1 for row in expected
    }


def test_pruning_bound_matches_beta_posterior_cutoff():
    minhash = MinHash(miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def posterior_above_threshold(num_matches, num_compared):
        density = grid**num_matches * (1 - grid) ** (num_compared - num_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for batch, min_matches in minhash.checkpoints:
        below_bound, at_bound = (
            posterior_above_threshold(count, batch.stop)
            for count in (min_matches - 1, min_matches)
        )
        assert below_bound < minhash.least_posterior <= at_bound


@pytest.mark.parametrize(("shared", "least", "most"), [(80, 0.97, 1), (40, 0, 0)])
def test_signatures_keep_similar_pairs_and_prune_dissimilar_pairs(shared, least, most):
    minhash = MinHash(shingle_words=1, miss_probability=0.01)
    pairs = np.arange(500)
    texts = [
        " ".join(random_words(seed, 100)[:length])
        for seed in pairs
        for length in (100, shared)
    ]
    signatures = minhash.signatures(minhash.shingles(pa.array(texts)))
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        shared / 100, abs=0.01
    )
    assert (
        least
        <= len(minhash.plausible(signatures, 2 * pairs, 2 * pairs + 1)) / 500
        <= most
    )


def test_connected_components_merge_across_tasks(spark):
    edges = (
        spark.range(60).where("id != 30").select(col("id").alias("low"), col("id") + 1)
    )
    components = find_connected_components(
        edges.toDF("low", "high").repartition(4), links_per_task=20
    )
    assert dict(components.collect()) == {
        n: 31 * (n > 30) for n in range(61) if n not in (0, 31)
    }
