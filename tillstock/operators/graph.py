"""Chain resolution and connected components in a logarithmic number of iterations.

Every iteration is checkpointed to shared storage, so the query plan does not grow and a lost
executor costs at most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, when

from tillstock.operators.joins import aggregate_per_key
from tillstock.sources.scratch import stage_and_count

_JUMPS_PER_PASS = 3


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve ``(node, successor)`` links, one row per node, to ``(node, target, hops, ended)``.

    A chain ends at a node whose successor is null or unknown: ``target`` is that node and
    ``hops`` the distance to it. If ``ended`` is false, the chain leads into a cycle.

    Each iteration uses pointer jumping to multiply the distance covered. If an iteration resolves
    no further chains, all unresolved chains must lead into cycles.
    """
    known_nodes = links.select(col("node").alias("known"))
    initial_pointers = links.join(
        known_nodes, col("successor") == col("known"), "left"
    ).select(
        "node",
        coalesce("known", "node").alias("target"),
        isnotnull("known").cast("bigint").alias("hops"),
        isnull("known").alias("ended"),
    )
    is_unresolved = ~col("ended")
    pointers, unresolved_count = stage_and_count(
        initial_pointers, "chains", is_unresolved
    )
    previous_count = None
    while unresolved_count not in (0, previous_count):
        previous_count = unresolved_count
        pointers, unresolved_count = stage_and_count(
            _jump_pointers(pointers), "chains", is_unresolved
        )
    return pointers


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    next_pointers = pointers.toDF("target", "next_target", "next_hops", "next_ended")
    unresolved = pointers.where("NOT ended")
    for _ in range(_JUMPS_PER_PASS):
        unresolved = (
            unresolved.join(next_pointers, "target")
            .select("node", "next_target", col("hops") + col("next_hops"), "next_ended")
            .toDF(*pointers.columns)
        )
    return pointers.where("ended").unionByName(unresolved)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(low, high)`` with ``low < high``.

    A component's ID is its smallest node, which has no row of its own. This is the alternating
    star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It uses
    only min aggregates and joins, so a high-degree node's neighbours are never collected in one task.
    """
    changed = True
    while changed:
        star_edges = _small_star(_large_star(edges))
        edges, changed = stage_and_count(star_edges, "components", col("moved"))
    return edges.select("high", "low").toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_per_key(edges, ["high"], F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    is_min_neighbour = col("low") == col("lowest")
    rewired_edges = edges.join(_find_min_neighbours(edges), "high").select(
        when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | ~is_min_neighbour).alias("moved"),
    )
    return rewired_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
