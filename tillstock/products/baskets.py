"""Market basket analysis of products that are bought together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest

from tillstock.functions.measures import as_double, zero_if_null, safe_divide
from tillstock.operators.co_occurrence import CoOccurrence, count_co_occurrences
from tillstock.operators.graph import connected_components
from tillstock.sources.scratch import stage


def _count_co_purchases(sales: DataFrame, min_receipts: int) -> CoOccurrence:
    purchases = sales.where("sales_qty > 0").select("trans_id", "prod_key").dropna()
    return count_co_occurrences(purchases.toDF("basket", "item"), min_receipts)


def compute_product_pair_affinity(sales: DataFrame, min_receipts: int) -> DataFrame:
    """Compute two-way confidence and lift for pairs on at least ``min_receipts`` receipts."""
    counts = _count_co_purchases(sales, min_receipts)
    pairs = counts.pairs.toDF(
        "prod_a", "prod_b", "pair_receipts", "receipts_a", "receipts_b"
    )
    pair_receipts, receipts_a, receipts_b = map(
        as_double, ("pair_receipts", "receipts_a", "receipts_b")
    )
    return pairs.withColumns(
        {
            "confidence_ab": safe_divide(pair_receipts, receipts_a),
            "confidence_ba": safe_divide(pair_receipts, receipts_b),
            "lift": safe_divide(
                pair_receipts * counts.baskets, receipts_a * receipts_b
            ),
        }
    )


def find_co_purchase_groups(
    sales: DataFrame, min_receipts: int, inverse_min_confidence: int
) -> DataFrame:
    """Assign every product sold to its connected component in the co-purchase graph.

    Two products are linked if they share at least ``min_receipts`` receipts and their confidence is
    at least ``1 / inverse_min_confidence`` both ways, so best sellers do not connect everything.
    """
    counts = _count_co_purchases(sales, min_receipts)
    strong_pairs = counts.pairs.where(
        col("shared") * inverse_min_confidence >= greatest("baskets_a", "baskets_b")
    )
    edges = stage(strong_pairs.select("item_a", "item_b").toDF("low", "high"), "links")
    endpoints = edges.select(explode(array("low", "high")).alias("prod_key"))
    members = (
        counts.items.withColumnRenamed("item", "prod_key")
        .join(
            connected_components(edges).toDF("prod_key", "component"),
            "prod_key",
            "left",
        )
        .withColumn("group_key", coalesce("component", "prod_key"))
    )
    group_sizes = members.groupBy("group_key").agg(count("*").alias("group_size"))
    return (
        members.join(endpoints.groupBy("prod_key").count(), "prod_key", "left")
        .join(group_sizes, "group_key")
        .select(
            "prod_key", "group_key", "group_size", zero_if_null("count").alias("links")
        )
    )
