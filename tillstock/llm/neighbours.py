"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

A query probes the index's cells until it has collected ``num_candidates`` entries, which are then
reranked by exact inner product. The cells are concatenated and split into equal-sized blocks, so a
hot cell spans many blocks. Each task ranks one block against a bounded slice of the queries that
probe it, so no task has to hold all queries or all entries.

Vectors are rows of ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if
its id is null, or its vector is null, is zero, has a null or non-finite component, or differs from
the most common length. Rows that share an id are deduplicated to the maximum vector. Empty input
produces no matches.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from tillstock.llm.batches import map_batches, map_groups, whole
from tillstock.llm.multi_index import Codebooks
from tillstock.llm.ragged import Ragged, sizes_to_offsets, ranges
from tillstock.llm.sampling import hash_sample
from tillstock.llm.text import mix64
from tillstock.operators.joins import broadcast_if_small
from tillstock.operators.partitioning import hash_repartition
from tillstock.operators.ranking import top_per_group
from tillstock.sources.scratch import stage, stage_and_count

# Maximum sample sizes: vectors for fitting the codebooks, and queries for measuring recall.
FIT_SAMPLE = 32_768
RECALL_SAMPLE = 200

BLOCK_ENTRIES = 8192
SLICE_QUERIES = 1024

_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 1024
_PROBE_BATCH_BYTES = 1 << 16
_VECTOR_SCHEMA = "vec_id bigint, vector array<double>"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, cell int, score double"


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    rows = vectors.where(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    by_id = rows.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max(vector).alias("vector"))


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    components = whole(rows["vector"]).flatten().to_numpy()
    return components.reshape(len(rows), len(components) // max(len(rows), 1))


class _IndexEntries:
    """A batch of index entries, reused to rank successive queries."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self._ids = rows["vec_id"].to_numpy()
        self._cells = rows["cell"].to_numpy()
        self._vectors = _to_matrix(rows)

    def in_cells(self, cells: np.ndarray) -> np.ndarray:
        """Return the indices of the rows in ``cells``. The entries must be sorted by cell."""
        starts = np.searchsorted(self._cells, cells)
        return ranges(starts, np.searchsorted(self._cells, cells, "right") - starts)

    def nearest(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> dict:
        """Return the top ``k`` of ``rows`` by inner product, excluding the query's own id."""
        rows = rows[self._ids[rows] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
        if len(rows) > k:
            in_top_k = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[in_top_k], scores[in_top_k]
        order = np.lexsort([self._ids[rows], -scores])[:k]
        return {
            "query_id": np.full(len(order), query_id),
            "vec_id": self._ids[rows[order]],
            "cell": self._cells[rows[order]],
            "score": scores[order],
        }


def _concat_columns(parts: list[dict]) -> dict:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _global_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.withColumnRenamed("rank_no", "rank")


@dataclass(frozen=True)
class _IndexLayout:
    """The codebooks and the start offsets of the concatenated cells (at most about a million)."""

    codebooks: Codebooks
    cell_starts: np.ndarray
    block_size: int

    def blocks(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each entry's block, hashing its id to a position within its cell."""
        sizes = (self.cell_starts[cells + 1] - self.cell_starts[cells]).view(np.uint64)
        positions = (mix64(ids.view(np.uint64)) % sizes).view(np.int64)
        return (self.cell_starts[cells] + positions) // self.block_size

    def probe(
        self, query: np.ndarray, num_candidates: int
    ) -> tuple[np.ndarray, Ragged]:
        """Return the blocks that a query probes, and the probed cells in each."""
        starts = memoryview(self.cell_starts)
        probed_cells = []
        for cell in self.codebooks.walk(query):
            if size := starts[cell + 1] - starts[cell]:
                probed_cells.append(cell)
                num_candidates -= size
                if num_candidates <= 0:
                    break
        cells = np.sort(probed_cells)
        first_block = self.cell_starts[cells] // self.block_size
        num_blocks = (
            (self.cell_starts[cells + 1] - 1) // self.block_size - first_block + 1
        )
        blocks, counts = np.unique(ranges(first_block, num_blocks), return_counts=True)
        return blocks, Ragged(np.repeat(cells, num_blocks), sizes_to_offsets(counts))


class VectorIndex:
    """An index of every valid row of ``vectors``, staged in the shared scratch directory."""

    def __init__(
        self,
        vectors: DataFrame,
        fit_sample: int = FIT_SAMPLE,
        block_entries: int = BLOCK_ENTRIES,
    ):
        rows = stage(_select_valid_vectors(vectors), "vectors")
        lengths = rows.groupBy(array_size("vector").alias("length")).count()
        self.dimensions, self.size = lengths.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        rows = rows.where(array_size("vector") == self.dimensions)
        sample = _to_matrix(
            hash_sample(rows, "vec_id", fit_sample, self.size).toArrow()
        )
        num_centroids = min(
            math.isqrt(self.size // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            sample if self.size else np.zeros((1, 1)), num_centroids
        )

        def quantise(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.append_column(
                "cell", pa.array(codebooks.cells(_to_matrix(batch)))
            )

        quantised = stage(
            map_batches(rows, quantise, f"{_VECTOR_SCHEMA}, cell int"), "cells"
        )
        cells, counts = (
            c.to_numpy() for c in quantised.groupBy("cell").count().toArrow().columns
        )
        sizes = np.zeros(codebooks.cell_count, np.int64)
        sizes[cells] = counts
        self._blocks = max(1, math.ceil(self.size / block_entries))
        self._layout = layout = vectors.sparkSession.sparkContext.broadcast(
            _IndexLayout(
                codebooks,
                sizes_to_offsets(sizes),
                max(1, math.ceil(self.size / self._blocks)),
            )
        )

        def assign_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
            blocks = layout.value.blocks(
                batch["cell"].to_numpy(), batch["vec_id"].to_numpy()
            )
            return batch.append_column("block", pa.array(blocks))

        self.entries = map_batches(
            quantised, assign_blocks, f"{_VECTOR_SCHEMA}, cell int, block bigint"
        )
        self._quantised = quantised

    def search(
        self,
        queries: DataFrame,
        k: int,
        num_candidates: int,
        slice_queries: int = SLICE_QUERIES,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` hits.

        A query never matches its own id. Ties are broken by the smaller id.
        """
        probes = stage(
            self._probes(self._fitting(queries), max(num_candidates, k + 1)), "probes"
        )
        slices = probes.groupBy("block").agg(
            ceil(count("*") / slice_queries).alias("slices")
        )
        slices = broadcast_if_small(slices, self._blocks)
        query_slice = pmod(xxhash64("vec_id"), "slices")
        all_slices = explode(sequence(lit(0), col("slices") - 1))
        salted_probes = probes.join(slices, "block").withColumn("slice", query_slice)
        replicated = self.entries.join(slices, "block").withColumn("slice", all_slices)

        def rerank(tile: pa.Table) -> dict:
            query_rows = tile.filter(tile["cell"].is_null())
            entries = _IndexEntries(
                tile.filter(tile["cell"].is_valid()).sort_by("cell")
            )
            if not 0 < len(query_rows) < len(tile):
                return dict.fromkeys(["query_id", "vec_id", "cell", "score"], ())
            candidates = (
                entries.in_cells(cells.values.to_numpy())
                for cells in query_rows["cells"]
            )
            query_args = zip(
                query_rows["vec_id"].to_numpy(), _to_matrix(query_rows), candidates
            )
            return _concat_columns([entries.nearest(*query, k) for query in query_args])

        tile = shiftleft("block", 32) + col("slice")
        tiles = replicated.unionByName(
            salted_probes, allowMissingColumns=True
        ).withColumn("tile", tile)
        matches = map_groups(
            hash_repartition(tiles, "tile"), "tile", rerank, _MATCH_SCHEMA
        )
        return _global_top_k(matches, k).select("query_id", "rank", "vec_id", "score")

    def visits_for(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_size: int = RECALL_SAMPLE,
    ) -> int:
        """Estimate the candidates needed per query to reach ``recall``, from a sample of queries.

        This is a small fraction of the index for clustered vectors, and over half for random ones.
        """
        sample = self._sample(queries, sample_size)
        ground_truth = self._brute_force(sample, k).toArrow()
        if not len(ground_truth):
            return k + 1
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        codebooks = self._layout.value.codebooks
        sizes = np.diff(self._layout.value.cell_starts)
        scanned_counts = []
        for query_id, query in zip(sample["vec_id"].to_numpy(), _to_matrix(sample)):
            distances = np.add.outer(*codebooks.half_distances(query)).ravel()
            for cell in cells[query_ids == query_id]:
                scanned_counts.append(
                    sizes[distances <= distances[cell]].sum() - sizes[cell]
                )
        return int(np.quantile(scanned_counts, recall, method="higher")) + 1

    def recall(
        self,
        queries: DataFrame,
        matches: DataFrame,
        k: int,
        sample_size: int = RECALL_SAMPLE,
    ) -> float:
        """Measure the recall@k of a ``search`` result on a sample of its queries."""
        ground_truth = self._brute_force(self._sample(queries, sample_size), k)
        ground_truth, total = stage_and_count(ground_truth, "true_neighbours")
        hits = matches.join(
            broadcast_if_small(ground_truth, total), ["query_id", "vec_id"], "semi"
        ).count()
        return hits / total if total else 1.0

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _select_valid_vectors(queries).where(
            array_size("vector") == self.dimensions
        )

    def _sample(self, queries: DataFrame, size: int) -> pa.Table:
        rows, total = stage_and_count(self._fitting(queries), "queries")
        return hash_sample(rows, "vec_id", size, total).toArrow()

    def _brute_force(self, sample: pa.Table, k: int) -> DataFrame:
        """Find the exact nearest neighbours of a bounded query sample by scanning every entry."""
        queries = list(zip(sample["vec_id"].to_numpy(), _to_matrix(sample)))
        queries_bc = self.entries.sparkSession.sparkContext.broadcast(queries)

        def scan(batch: pa.RecordBatch) -> dict:
            entries = _IndexEntries(batch)
            rows = np.arange(len(batch))
            return _concat_columns(
                [entries.nearest(*query, rows, k) for query in queries_bc.value]
            )

        all_entries = self._quantised.where(lit(bool(queries))).coalesce(self._blocks)
        batch_bytes = 8 * (self.dimensions + 1) * BLOCK_ENTRIES
        return _global_top_k(
            map_batches(all_entries, scan, _MATCH_SCHEMA, batch_bytes), k
        )

    def _probes(self, queries: DataFrame, num_candidates: int) -> DataFrame:
        layout = self._layout

        def probe(batch: pa.RecordBatch) -> dict:
            probes = [
                layout.value.probe(query, num_candidates) for query in _to_matrix(batch)
            ]
            rows = np.repeat(
                np.arange(len(batch)), [len(blocks) for blocks, _ in probes]
            )
            return {
                "vec_id": batch["vec_id"].take(rows),
                "vector": batch["vector"].take(rows),
                "block": np.concatenate([blocks for blocks, _ in probes]),
                "cells": pa.concat_arrays([cells.to_lists() for _, cells in probes]),
            }

        schema = f"{_VECTOR_SCHEMA}, block bigint, cells array<int>"
        return map_batches(
            hash_repartition(queries, "vec_id"), probe, schema, _PROBE_BATCH_BYTES
        )
