"""Inventory analysis queries over a warehouse directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstock.defaults import RUN_DATE
from tillstock.sources.warehouse import Warehouse
from tillstock.stock import availability, cover, levels, movements


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of consecutive out-of-stock days and whether its end was observed."""
    return availability.stockout_spells(Warehouse(spark, data_dir).inventory)


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue lost to stockouts from in-stock sales by store, product and weekday."""
    tables = Warehouse(spark, data_dir)
    return availability.lost_sales_estimate(
        tables.sales, tables.inventory, tables.calendar
    )


def reorder_alerts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find store-product pairs that will run out before the next delivery at recent sales rates."""
    tables = Warehouse(spark, data_dir)
    return availability.reorder_alerts(tables.sales, tables.inventory, run_date)


def stock_transfer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stockout, find the store in the region with the most of that product that day."""
    tables = Warehouse(spark, data_dir)
    return availability.stock_transfer_candidates(tables.inventory, tables.stores)


def inventory_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily inventory series by forward-filling the last known quantity."""
    tables = Warehouse(spark, data_dir)
    return levels.inventory_gap_fill(tables.inventory, tables.calendar)


def week_end_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each week's closing stock at its last selling price."""
    tables = Warehouse(spark, data_dir)
    return levels.week_end_stock_value(tables.sales, tables.inventory, tables.calendar)


def dead_stock(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, idle_days: int = 28
) -> DataFrame:
    """Return on-hand stock with no recent sales, along with its inventory value."""
    tables = Warehouse(spark, data_dir)
    return levels.dead_stock(
        tables.sales, tables.inventory, tables.products, run_date, idle_days
    )


def phantom_stock(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    max_probability: float = 0.001,
) -> DataFrame:
    """Find store-product pairs with recorded stock but an improbably long period without sales."""
    tables = Warehouse(spark, data_dir)
    return levels.phantom_stock(
        tables.sales, tables.inventory, run_date, max_probability
    )


def turnover_and_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover and the waste rate per store, category and month."""
    tables = Warehouse(spark, data_dir)
    return cover.turnover_and_waste(
        tables.sales, tables.inventory, tables.calendar, tables.products
    )


def approx_supply_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weeks-of-supply quantiles per week and category to show under- and overstock."""
    tables = Warehouse(spark, data_dir)
    return cover.compute_supply_quantiles(
        tables.sales, tables.inventory, tables.calendar, tables.products
    )


def smoothed_weeks_of_supply(
    spark: SparkSession, data_dir: str, weight: float = 0.3
) -> DataFrame:
    """Compute weeks of supply from smoothed demand, so it stays defined in weeks without sales."""
    tables = Warehouse(spark, data_dir)
    return cover.smoothed_weeks_of_supply(
        tables.sales, tables.inventory, tables.calendar, weight
    )


def stock_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer shrinkage and deliveries by reconciling inventory against sales and waste."""
    tables = Warehouse(spark, data_dir)
    return movements.stock_shrinkage(tables.sales, tables.inventory, tables.calendar)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer orders from on-order quantities and measure delays against their promised dates."""
    return movements.delivery_delays(Warehouse(spark, data_dir).inventory)
