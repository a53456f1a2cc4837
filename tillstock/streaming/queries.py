"""Trial runs of the streaming jobs: each replays warehouse data and returns its final result."""

from pyspark.sql import DataFrame, SparkSession

from tillstock.defaults import LOAD_CUTOFFS
from tillstock.sources.scratch import scratch_folder
from tillstock.sources.warehouse import Warehouse
from tillstock.streaming.aggregates import RollingRevenue, StockPosition
from tillstock.streaming.job import StreamJob
from tillstock.streaming.lines import LowStockAlerts, SalesDedup
from tillstock.streaming.replay import replay
from tillstock.streaming.weekly import WeeklyFact, WeeklySales


def _replay_and_read(job: StreamJob, data_dir: str) -> DataFrame:
    replay(job, Warehouse(job.spark, data_dir), f"{job.folder}/feeds", LOAD_CUTOFFS)
    return job.read()


def stream_weekly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the full weekly fact table from the sales and inventory feeds."""
    calendar = Warehouse(spark, data_dir).calendar
    return _replay_and_read(
        WeeklyFact(spark, scratch_folder(spark, "weekly_fact"), calendar), data_dir
    )


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly sales and cost per store and product as sales files arrive."""
    calendar = Warehouse(spark, data_dir).calendar
    return _replay_and_read(
        WeeklySales(spark, scratch_folder(spark, "weekly_sales"), calendar), data_dir
    )


def stream_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest stock per store and product, handling out-of-order rows."""
    return _replay_and_read(
        StockPosition(spark, scratch_folder(spark, "stock_position")), data_dir
    )


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a sale exceeds the same day's on-hand quantity, once both rows arrive."""
    return _replay_and_read(
        LowStockAlerts(spark, scratch_folder(spark, "low_stock_alerts")), data_dir
    )


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sales feed and deduplicate redelivered sale lines."""
    return _replay_and_read(
        SalesDedup(spark, scratch_folder(spark, "sales_dedup")), data_dir
    )


def stream_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain rolling seven-day revenue and expenses per store and window end date."""
    return _replay_and_read(
        RollingRevenue(spark, scratch_folder(spark, "rolling_revenue")), data_dir
    )
