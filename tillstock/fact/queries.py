"""Named queries that compute individual weekly fact metrics from a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstock.fact import flags, metrics, pairs, reconciliation, weekly
from tillstock.sources.warehouse import Warehouse


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale line with its fiscal year and week."""
    tables = Warehouse(spark, data_dir)
    return metrics.sales_enriched(tables.sales, tables.calendar)


def inventory_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stock row with its fiscal year and week."""
    tables = Warehouse(spark, data_dir)
    return metrics.inventory_enriched(tables.inventory, tables.calendar)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity, amount, average price and cost per week, store and product."""
    tables = Warehouse(spark, data_dir)
    return metrics.weekly_sales(tables.sales, tables.calendar)


def weekly_goods_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost of goods excluding shipping, which also covers stores with no shipping data."""
    tables = Warehouse(spark, data_dir)
    return metrics.weekly_goods_cost(tables.sales, tables.calendar)


def end_of_week_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's latest stock on hand and on order, including products with no sales."""
    tables = Warehouse(spark, data_dir)
    return metrics.end_of_week_stock(tables.inventory, tables.calendar)


def store_in_stock_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly percentage of days out of stock (not in stock, despite the name)."""
    tables = Warehouse(spark, data_dir)
    return metrics.store_in_stock_percent(tables.inventory, tables.calendar)


def potential_low_stock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly impact of sales that exceeded the day's stock."""
    tables = Warehouse(spark, data_dir)
    return pairs.potential_low_stock_impact(
        tables.sales, tables.inventory, tables.calendar
    )


def low_stock_value_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly monetary impact of low stock, valuing stock at its selling price."""
    tables = Warehouse(spark, data_dir)
    return weekly.low_stock_value_impact(
        tables.sales, tables.inventory, tables.calendar
    )


def total_low_stock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined weekly impact of low-stock flags and out-of-stock days."""
    tables = Warehouse(spark, data_dir)
    return flags.total_low_stock_impact(tables.sales, tables.inventory, tables.calendar)


def no_stock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly amount sold on days flagged as out of stock."""
    tables = Warehouse(spark, data_dir)
    return flags.no_stock_impact(tables.sales, tables.inventory, tables.calendar)


def weeks_on_hand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many weeks the closing stock would last at the week's sales rate."""
    tables = Warehouse(spark, data_dir)
    return metrics.weeks_on_hand_supply(tables.sales, tables.inventory, tables.calendar)


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much row fan-out in the as-coded fact overstates each store's weekly revenue."""
    tables = Warehouse(spark, data_dir)
    return reconciliation.fact_reconciliation(
        tables.sales, tables.inventory, tables.calendar
    )
