"""Exact counts of item pairs that co-occur in at least a given number of baskets.

Pairs are generated directly only for baskets of bounded size. Oversized baskets, such as those
from a till that reuses one receipt number, go through a prefix filter (Chaudhuri et al., "A
Primitive Operator for Similarity Joins", 2006): each item's ``min_shared - 1`` largest baskets are
deferred. Any pair that reaches the threshold must still co-occur in another basket, and its
deferred baskets are then counted by lookup. Nothing is capped, and no basket has to fit in one task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillstock.operators.partitioning import hash_repartition
from tillstock.operators.ranking import top_per_group
from tillstock.sources.scratch import stage

BLOCK_SIZE = 128

_PAIR_KEY = ("item_a", "item_b")


@dataclass(frozen=True)
class CoOccurrence:
    """The total basket count, the basket count per item, and the frequent pairs.

    ``items`` is ``(item, baskets)``. ``pairs`` is ``(item_a, item_b, shared, baskets_a,
    baskets_b)`` with ``item_a < item_b``.
    """

    baskets: int
    items: DataFrame
    pairs: DataFrame


def count_co_occurrences(
    lines: DataFrame, min_shared: int, block_size: int = BLOCK_SIZE
) -> CoOccurrence:
    """Count co-occurrences in ``lines`` of non-null ``(basket, item)``; duplicates count once."""
    basket_sizes = _compute_basket_sizes(lines)
    is_large = col("size") > block_size
    basket_count, large_basket_count = basket_sizes.agg(
        count("*"), count_if(is_large)
    ).first()
    if large_basket_count:
        large_baskets = stage(
            basket_sizes.where(is_large).select("basket"), "large_baskets"
        )
        counts = _count_with_large_baskets(lines, large_baskets, min_shared, block_size)
    else:
        counts = _count_pairs(_generate_small_basket_pairs(lines))

    # Each item pairs with itself once per basket, so self-pairs give the basket count per item.
    is_self_pair = col("item_a") == col("item_b")
    counts = stage(
        counts.where(is_self_pair | (col("shared") >= min_shared)), "pair_counts"
    )
    item_counts = (
        counts.where(is_self_pair).select("item_a", "shared").toDF("item", "baskets")
    )
    pairs = (
        counts.where(~is_self_pair)
        .join(item_counts.toDF("item_a", "baskets_a"), "item_a")
        .join(item_counts.toDF("item_b", "baskets_b"), "item_b")
        .select(*_PAIR_KEY, "shared", "baskets_a", "baskets_b")
    )
    return CoOccurrence(basket_count, item_counts, pairs)


def _compute_basket_sizes(lines: DataFrame) -> DataFrame:
    return lines.groupBy("basket").agg(count("*").alias("size"))


def _with_basket_size(basket_items: DataFrame) -> DataFrame:
    return basket_items.join(
        stage(_compute_basket_sizes(basket_items), "basket_sizes"), "basket"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEY).agg(count("*").alias("shared"))


def _generate_small_basket_pairs(lines: DataFrame) -> DataFrame:
    items_suffix = F.slice("items", col("place") + 1, size("items"))
    return (
        lines.groupBy("basket")
        .agg(sort_array(collect_set("item")).alias("items"))
        .select("items", posexplode("items").alias("place", "item_a"))
        .select("item_a", explode(items_suffix).alias("item_b"))
    )


def _count_with_large_baskets(
    lines: DataFrame, large_baskets: DataFrame, min_shared: int, block_size: int
) -> DataFrame:
    basket_items = stage(
        lines.join(large_baskets, "basket", "left_semi").distinct(), "large_members"
    )
    largest_first = [desc("size"), "basket"]
    deferred_items = stage(
        top_per_group(
            _with_basket_size(basket_items), ["item"], largest_first, min_shared - 1
        ),
        "held_back",
    )
    remaining_items = stage(
        basket_items.join(deferred_items, ["basket", "item"], "left_anti"), "remaining"
    )
    small_basket_pairs = _generate_small_basket_pairs(
        lines.join(large_baskets, "basket", "left_anti")
    )
    candidate_counts = stage(
        _count_pairs(
            small_basket_pairs.unionByName(
                _generate_pairs_by_block(remaining_items, block_size)
            )
        ),
        "met",
    )

    self_pairs = basket_items.select("item", "item").toDF(*_PAIR_KEY)
    deferred_pairs = _generate_deferred_pairs(
        candidate_counts.where("item_a < item_b"), deferred_items, basket_items
    )
    counts = candidate_counts.unionByName(
        _count_pairs(self_pairs.unionByName(deferred_pairs))
    )
    return counts.groupBy(*_PAIR_KEY).agg(F.sum("shared").alias("shared"))


def _generate_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs by splitting baskets into blocks and spreading block pairs over tasks."""
    blocks = (
        _with_basket_size(basket_items)
        .withColumn("blocks", ceil(col("size") / block_size))
        .withColumn("block", pmod(xxhash64("item"), "blocks"))
        .groupBy("basket", "blocks", "block")
        .agg(collect_list("item").alias("items"))
    )
    left_blocks = blocks.withColumn(
        "other_block", explode(sequence("block", col("blocks") - 1))
    )
    right_blocks = blocks.select("basket", "block", "items").toDF(
        "basket", "other_block", "other_items"
    )
    return (
        hash_repartition(
            left_blocks.join(right_blocks, ["basket", "other_block"]),
            "basket",
            "block",
            "other_block",
        )
        .withColumn("item", explode("items"))
        .withColumn("other", explode("other_items"))
        .where("block < other_block OR item < other")
        .select(least("item", "other"), greatest("item", "other"))
        .toDF(*_PAIR_KEY)
    )


def _generate_deferred_pairs(
    pairs: DataFrame, deferred_items: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per pair and shared basket, where the basket was deferred for either item."""
    deferred_baskets = deferred_items.groupBy("item").agg(collect_list("basket"))
    return (
        pairs.join(deferred_baskets.toDF("item_a", "skipped_a"), "item_a")
        .join(deferred_baskets.toDF("item_b", "skipped_b"), "item_b")
        .select(
            *_PAIR_KEY, explode(array_union("skipped_a", "skipped_b")).alias("basket")
        )
        .join(
            basket_items.withColumnRenamed("item", "item_a"),
            ["basket", "item_a"],
            "left_semi",
        )
        .join(
            basket_items.withColumnRenamed("item", "item_b"),
            ["basket", "item_b"],
            "left_semi",
        )
        .select(*_PAIR_KEY)
    )
