"""Test multi-index nearest-neighbour search against a brute-force NumPy reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import with_conflicting_columns
from tillstock.llm import queries
from tillstock.llm.multi_index import Codebooks
from tillstock.llm.neighbours import VectorIndex


@pytest.fixture
def vectors(spark):
    def make_vectors_df(embeddings, ids=None):
        ids = pa.array(range(len(embeddings)) if ids is None else ids, pa.int64())
        embedding_array = pa.array(list(embeddings), pa.list_(pa.float64()))
        return spark.createDataFrame(
            pa.table({"vec_id": ids, "embedding": embedding_array})
        )

    return make_vectors_df


def brute_force_neighbours(matrix, query_id, k):
    ranked_ids = np.argsort(-(matrix * matrix[query_id]).sum(axis=1), kind="stable")
    return ranked_ids[ranked_ids != query_id][:k].tolist()


def test_walk_visits_each_cell_once_in_ascending_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    distances = np.add.outer(*codebooks.half_distances(query)).ravel()
    assert list(codebooks.walk(query)) == np.argsort(distances).tolist()


def test_sample_recall_is_at_least_90_percent_with_exact_scores(
    spark, large_sample_dir
):
    table = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    results = (
        queries.nearest_neighbours(spark, large_sample_dir).orderBy("rank").toPandas()
    )

    assert set(results.query_id) == set(range(0, len(matrix), 20))
    assert np.allclose(
        results.score,
        (matrix[results.query_id] * matrix[results.vec_id]).sum(1),
        0,
        1e-12,
    )
    hits = 0
    for query_id, neighbours in results.groupby("query_id"):
        assert (
            list(neighbours["rank"]) == list(range(1, 21))
            and neighbours.score.is_monotonic_decreasing
        )
        hits += len(
            set(neighbours.vec_id) & set(brute_force_neighbours(matrix, query_id, 20))
        )
    assert hits >= 0.9 * len(results)


def test_search_on_clustered_vectors_scans_small_fraction_of_index(vectors):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(10, 32))
    vectors_df = vectors(
        centroids[rng.integers(0, 10, 4000)] + rng.normal(0, 0.1, (4000, 32))
    )
    index = VectorIndex(vectors_df)
    query_df = vectors_df.where("vec_id < 300")
    visits = index.visits_for(query_df, 10, 0.97, sample_size=50)
    assert visits < index.size / 5
    assert (
        index.recall(query_df, index.search(query_df, 10, visits), 10, sample_size=300)
        >= 0.9
    )


def test_duplicate_vectors_span_blocks_and_exhaustive_search_is_exact_with_ties(
    vectors,
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(300, 5)) * rng.uniform(0.2, 3, (300, 1))
    matrix[::3] = matrix[0]
    vectors_df = vectors(matrix)
    index = VectorIndex(vectors_df, block_entries=30)
    results_df = index.search(
        vectors_df.where("vec_id < 40"), 7, index.size, slice_queries=15
    )

    assert (
        max(size for _, size in index.entries.groupBy("block").count().collect()) < 50
    )
    neighbour_ids = results_df.orderBy("query_id", "rank").toPandas().vec_id
    assert list(neighbour_ids) == [
        vec_id
        for query_id in range(40)
        for vec_id in brute_force_neighbours(matrix, query_id, 7)
    ]


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    vectors,
):
    valid_rows = [(1, [1, 0]), (2, [0, 2]), (2, [0, 2]), (3, [-1, 1])]
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    ids, embeddings = zip(
        *valid_rows, *enumerate(invalid_embeddings, 10), (None, [5, 5])
    )
    vectors_df = with_conflicting_columns(vectors(embeddings, ids))
    assert sorted(VectorIndex(vectors_df).search(vectors_df, 20, 1).collect()) == [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (2, 1, 3, 2),
        (2, 2, 1, 0),
        (3, 1, 2, 2),
        (3, 2, 1, -1),
    ]
