"""Connected components of a document graph, with edges first reduced within each partition."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstock.llm.batches import chunk_by_length, map_stream
from tillstock.operators.graph import connected_components
from tillstock.sources.scratch import stage, stage_and_count

EDGE_SCHEMA = "low bigint, high bigint"
EDGES_PER_TASK = 1 << 20


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    parent = np.arange(num_nodes)
    while (roots_differ := src != dst).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent


def stars(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce each component to a star graph centred on its smallest id.

    The result follows ``EDGE_SCHEMA`` and has the fewest edges that preserve connectivity.
    """
    ids, nodes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root_ids = ids[find_roots(len(ids), *np.split(nodes, 2))]
    return {"low": root_ids[root_ids < ids], "high": ids[root_ids < ids]}


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(doc_id, component)`` for every linked document except each component's smallest id.

    Each task first converts bounded chunks of edges to star graphs, which shortens the paths that
    the distributed passes have to traverse.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in map(
            pa.Table.from_batches, chunk_by_length(batches, links_per_task)
        ):
            yield stars(chunk["low"].to_numpy(), chunk["high"].to_numpy())

    edges, num_edges = stage_and_count(edges, "links")
    num_partitions = max(1, math.ceil(num_edges / links_per_task))
    star_edges = stage(
        map_stream(edges.coalesce(num_partitions), compress_paths, EDGE_SCHEMA), "stars"
    )
    return connected_components(star_edges).toDF("doc_id", "component")
