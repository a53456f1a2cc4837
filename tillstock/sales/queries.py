"""Sales dashboard feeds over a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstock.sales import outliers, profit, sketches, stores
from tillstock.sources.scratch import stage
from tillstock.sources.warehouse import Warehouse


def revenue_expense_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report company-wide revenue, expenses and profit by week, month, year and overall."""
    tables = Warehouse(spark, data_dir)
    return profit.revenue_expense_overview(tables.sales, tables.calendar)


def region_category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, expenses and profit by region and category, with subtotals."""
    tables = Warehouse(spark, data_dir)
    return profit.region_category_profit(
        tables.sales, tables.calendar, tables.stores, tables.products
    )


def store_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly store revenue with growth, a four-week moving average and a YTD total."""
    tables = Warehouse(spark, data_dir)
    return profit.store_weekly_trend(tables.sales, tables.calendar)


def store_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's weekly profit change into volume, price, cost and range effects."""
    tables = Warehouse(spark, data_dir)
    return profit.store_profit_bridge(tables.sales, tables.calendar)


def store_management_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report margin, stockouts, low stock and waste per store, ranked by out-of-stock rate."""
    tables = Warehouse(spark, data_dir)
    return stores.store_management_scorecard(
        tables.sales, tables.inventory, tables.stores
    )


def store_margin_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report store margin leakage from off-promotion discounts, below-cost sales and returns."""
    tables = Warehouse(spark, data_dir)
    return stores.store_margin_leakage(tables.sales, tables.inventory, tables.calendar)


def store_hourly_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report receipts and basket size per store, weekday and hour, for staffing and restocking."""
    tables = Warehouse(spark, data_dir)
    return stores.store_hourly_baskets(tables.sales, tables.calendar)


def weekly_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly sales outliers per store and product, such as those from data entry errors."""
    tables = Warehouse(spark, data_dir)
    return outliers.weekly_sales_outliers(tables.sales, tables.calendar)


def approx_distinct_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receipt and product counts per store and month, with rollup totals."""
    tables = Warehouse(spark, data_dir)
    staged_sketches = stage(
        sketches.basket_sketches(tables.sales, tables.calendar), "basket_sketches"
    )
    return sketches.estimate_distinct_baskets(staged_sketches)
