"""Data quality reports over a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstock.fact.metrics import STOCK_MEASURES
from tillstock.functions.measures import cast_decimals_to_double
from tillstock.quality import checks, completeness, recounts
from tillstock.schemas import STORE_PRODUCT_KEY
from tillstock.sources.scratch import scratch_folder
from tillstock.sources.warehouse import Warehouse


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input violations that would distort the weekly fact table, before it is built."""
    tables = Warehouse(spark, data_dir)
    return checks.input_quality_report(
        tables.sales, tables.inventory, tables.calendar, tables.stores, tables.products
    )


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales into clean and quarantine tables, and return the rejected lines with reasons."""
    tables = Warehouse(spark, data_dir)
    screened = checks.screen_sales(
        tables.sales, tables.calendar, tables.stores, tables.products
    )
    rejected = checks.write_clean_and_quarantine(
        screened, scratch_folder(spark, "screened")
    )
    output_columns = (
        "trans_id",
        "prod_key",
        "store_key",
        "trans_dt",
        "sales_qty",
        "sales_amt",
    )
    return cast_decimals_to_double(rejected.select(*output_columns, "reasons"))


def inventory_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stock into clean and quarantine tables, and return the rejected rows with reasons."""
    tables = Warehouse(spark, data_dir)
    dimensions = tables.calendar, tables.stores, tables.products
    screened = checks.screen_inventory(tables.inventory, *dimensions)
    rejected = checks.write_clean_and_quarantine(
        screened, scratch_folder(spark, "screened")
    )
    return cast_decimals_to_double(
        rejected.select(
            "cal_dt", *STORE_PRODUCT_KEY, *STOCK_MEASURES, "loaded_at", "reasons"
        )
    )


def recount_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often stores correct stock counts and how much the fact table overstates them."""
    tables = Warehouse(spark, data_dir)
    return recounts.recount_corrections(tables.inventory, tables.calendar)


def weekly_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps not visible in the fact table: weeks missing sales, stock, or some stock days."""
    tables = Warehouse(spark, data_dir)
    return completeness.weekly_coverage_gaps(
        tables.sales, tables.inventory, tables.calendar
    )


def store_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a store sent no sales rows or no stock rows."""
    tables = Warehouse(spark, data_dir)
    return completeness.store_feed_gaps(tables.sales, tables.inventory, tables.calendar)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's arrival delays, to help size the nightly lookback window."""
    tables = Warehouse(spark, data_dir)
    return completeness.late_arrival_profile(
        tables.sales, tables.inventory, tables.calendar
    )


def weekly_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly totals restated by late-arriving sales after their first publication."""
    tables = Warehouse(spark, data_dir)
    return completeness.weekly_sales_restatements(tables.sales, tables.calendar)
