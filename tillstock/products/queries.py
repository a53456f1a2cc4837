"""Entry points that run the product analyses against a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstock.products import baskets, history, pricing, substitution
from tillstock.sources.warehouse import Warehouse


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with validity ranges from the product snapshots."""
    return history.build_product_history(Warehouse(spark, data_dir).product_snapshots)


def category_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly sales using the category and list price as of the sale date."""
    warehouse = Warehouse(spark, data_dir)
    return history.compute_category_sales_as_of(
        warehouse.sales, warehouse.product_snapshots, warehouse.calendar
    )


def product_successor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve replaced products to their final successor, and roll up sales by product line."""
    warehouse = Warehouse(spark, data_dir)
    return history.compute_product_successor_sales(warehouse.products, warehouse.sales)


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_receipts: int = 5
) -> DataFrame:
    """Compute confidence and lift for pairs of products that are bought together."""
    return baskets.compute_product_pair_affinity(
        Warehouse(spark, data_dir).sales, min_receipts
    )


def co_purchase_groups(
    spark: SparkSession,
    data_dir: str,
    min_receipts: int = 5,
    inverse_min_confidence: int = 20,
) -> DataFrame:
    """Find groups of frequently co-purchased products to stock and place together."""
    return baskets.find_co_purchase_groups(
        Warehouse(spark, data_dir).sales, min_receipts, inverse_min_confidence
    )


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's daily units and margin on promotion days and regular days."""
    warehouse = Warehouse(spark, data_dir)
    return pricing.promotion_lift(warehouse.sales, warehouse.inventory)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category from weekly quantity and average selling price."""
    warehouse = Warehouse(spark, data_dir)
    return pricing.price_elasticity(
        warehouse.sales, warehouse.calendar, warehouse.products
    )


def substitution_on_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's sales uplift from stockouts in the same store and category."""
    warehouse = Warehouse(spark, data_dir)
    return substitution.substitution_on_stockout(
        warehouse.sales, warehouse.inventory, warehouse.products
    )
