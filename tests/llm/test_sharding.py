"""Tests for histogram-based bin packing against the naive algorithm, and for the resulting shards."""

import math
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparison import row_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tillstock.llm import queries
from tillstock.llm.best_fit import OpenBins, best_fit_decreasing, pack_into_bins
from tillstock.llm.sharding import assign_shards, write_shards

SIZES = st.lists(st.integers(1, 40), max_size=80)


def naive_best_fit_decreasing(sizes, capacity):
    free_space = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        if not candidates:
            free_space.append(capacity)
        bin_id = min(candidates)[1] if candidates else len(free_space) - 1
        free_space[bin_id] -= size
        yield size, bin_id


def expand_placements(plan):
    return [(size, bin_id) for size, count, bin_id in plan for _ in range(count)]


def assert_contiguous_slots(assignment_pdf):
    for _, slots in assignment_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@given(SIZES, st.integers(1, 100))
@settings(deadline=None, database=None)
def test_histogram_packing_matches_naive_best_fit(sizes, capacity):
    plan = best_fit_decreasing(Counter(sizes), capacity)
    assert expand_placements(plan) == list(naive_best_fit_decreasing(sizes, capacity))


@given(SIZES, st.integers(1, 9))
@settings(deadline=None, database=None)
def test_fixed_bin_count_packs_all_items_with_max_load_within_one_item_of_mean(
    sizes, num_bins
):
    placements = expand_placements(pack_into_bins(Counter(sizes), num_bins))
    loads = [0] * num_bins
    for size, bin_id in placements:
        loads[bin_id] += size
    assert sorted(size for size, _ in placements) == sorted(sizes)
    assert max(loads) <= sum(sizes) / num_bins + max(sizes, default=0)


def test_tree_stays_balanced_after_sorted_inserts_and_removals():
    bins = OpenBins()
    for free_space in range(2000):
        bins.add(free_space, 0)
    assert [bins.take_tightest(500)[0] for _ in range(1000)] == list(range(500, 1500))
    assert bins.height <= 1.45 * math.log2(1000)


def test_shards_are_balanced_and_duplicates_are_colocated(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assignment_pdf = (
        queries.shard_assignment(spark, sample_dir).join(docs_df, "doc_id").toPandas()
    )
    loads = assignment_pdf.groupby("shard")["size"].sum()
    assert len(assignment_pdf) == assignment_pdf.doc_id.nunique() == docs_df.count()
    assert list(loads.index) == list(range(24)) and loads.max() < 1.01 * loads.min()
    assert assignment_pdf.groupby("text").shard.nunique().max() == 1
    assert_contiguous_slots(assignment_pdf)


def test_slots_for_edge_cases_and_hot_key_are_independent_of_partitioning(
    documents, configure
):
    texts = [*EDGE_CASE_TEXTS, *["hot copy"] * 400, "no id", "twice", "twice"]
    ids = [*range(len(texts) - 3), None, -1, -1]
    docs_df = with_conflicting_columns(documents(texts, ids))
    assignment_df = assign_shards(docs_df, capacity=4000)
    assignment_pdf = assignment_df.toPandas()
    contents = [(text or "").encode() for text in texts]

    expected = [
        (doc_id, len(body) + 8, zlib.crc32(body)) for doc_id, body in zip(ids, contents)
    ]
    assert row_multiset(assignment_df, "doc_id", "size", "text_crc32") == Counter(
        expected
    )
    shard_stats = assignment_pdf.groupby("shard").agg(
        {"size": "sum", "text_crc32": "nunique"}
    )
    assert len(shard_stats) == 5 and all(
        (shard_stats["size"] <= 4000) | (shard_stats.text_crc32 == 1)
    )
    assert_contiguous_slots(assignment_pdf)
    baseline = row_multiset(assignment_df)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert row_multiset(assign_shards(docs_df.coalesce(1), capacity=4000)) == baseline


def test_shards_are_written_in_slot_order(spark, documents, tmp_path):
    docs_df = documents([f"text {n}" for n in range(40)]).withColumn(
        "site", col("doc_id") % 4
    )
    assignment_df = assign_shards(docs_df, shards=2, group="site")
    write_shards(
        with_conflicting_columns(docs_df), assignment_df, str(tmp_path / "shards")
    )
    expected = assignment_df.orderBy("slot").collect()
    for shard in range(2):
        actual = spark.read.parquet(str(tmp_path / f"shards/shard={shard}")).collect()
        assert [row.doc_id for row in actual] == [
            r.doc_id for r in expected if r.shard == shard
        ]
        assert len({row.site for row in actual}) == 2


@pytest.mark.parametrize("limits", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_requires_exactly_one_positive_limit(documents, limits):
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents([]), **limits)


def test_slot_assignment_spreads_skewed_duplicates_across_tasks(spark):
    ids_df = spark.range(201_000).selectExpr("if(id < 1000, id, NULL) AS doc_id")
    assignment_df = assign_shards(
        ids_df.selectExpr("doc_id", "string(doc_id) AS text"), shards=1
    )
    slots_pdf = assignment_df.selectExpr(
        "doc_id", "slot", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(slots_pdf.slot) == list(range(201_000))
    assert slots_pdf[slots_pdf.doc_id.isna()].task.nunique() > 2
