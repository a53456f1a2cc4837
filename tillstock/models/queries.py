"""Entry points that run the models against a warehouse directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstock.defaults import RUN_DATE, TRAINING_CUTOFF
from tillstock.models import (
    backtest,
    diagnosis,
    forecast,
    replenishment,
    risk,
    segments,
    store_effects,
)
from tillstock.models.ordering import ReplenishmentPolicy
from tillstock.sources.warehouse import Warehouse


def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast demand per store-product for the four weeks after the cutoff."""
    tables = Warehouse(spark, data_dir)
    return forecast.weekly_demand_forecast(
        tables.sales, tables.inventory, tables.calendar, cutoff
    )


def forecast_accuracy_by_horizon(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, cutoffs: int = 4
) -> DataFrame:
    """Measure demand forecast error and bias by historical cutoff, horizon and category."""
    tables = Warehouse(spark, data_dir)
    end_date = run_date - timedelta(1)
    return forecast.forecast_accuracy_by_horizon(
        tables.sales,
        tables.inventory,
        tables.calendar,
        tables.products,
        end_date,
        cutoffs=cutoffs,
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF, days: int = 21
) -> DataFrame:
    """Predict seven-day stockout probability for in-stock store-products on days after the cutoff."""
    tables = Warehouse(spark, data_dir)
    return risk.stockout_risk(
        tables.sales, tables.inventory, cutoff, cutoff + timedelta(days)
    )


def product_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by their day-of-week sales profile, for planning delivery days."""
    tables = Warehouse(spark, data_dir)
    return segments.product_demand_segments(tables.sales, tables.calendar)


def store_stockout_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's effect on stockouts, controlling for product mix."""
    return store_effects.fit_store_stockout_effects(
        Warehouse(spark, data_dir).inventory
    )


def mismanaged_store_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stores that underperform their peers and describe each finding."""
    tables = Warehouse(spark, data_dir)
    return diagnosis.mismanaged_store_diagnosis(
        tables.sales, tables.inventory, tables.calendar, tables.stores, tables.products
    )


def replenishment_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    half_life_days: float = ReplenishmentPolicy.half_life_days,
) -> DataFrame:
    """Plan order dates and quantities that balance stockouts against waste and holding cost."""
    tables = Warehouse(spark, data_dir)
    policy = ReplenishmentPolicy(half_life_days)
    return replenishment.replenishment_plan(
        tables.sales,
        tables.inventory,
        tables.calendar,
        tables.products,
        run_date,
        policy,
    )


def replenishment_backtest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    half_life_days: float = ReplenishmentPolicy.half_life_days,
) -> DataFrame:
    """Compare each store-product's stockouts, waste and stock under the daily plan with actuals."""
    tables = Warehouse(spark, data_dir)
    policy = ReplenishmentPolicy(half_life_days)
    return backtest.replenishment_backtest(
        tables.sales,
        tables.inventory,
        tables.calendar,
        tables.products,
        run_date,
        policy,
    )
