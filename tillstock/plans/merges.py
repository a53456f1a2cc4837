"""Idempotent, order-independent upserts of incoming batches into current-state tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, lit, max_by

from tillstock.functions.measures import latest_value, cast_decimals_to_double
from tillstock.schemas import (
    INVENTORY_SCHEMA,
    PRODUCT_VALUES,
    STORE_PRODUCT_DAY_KEY,
    STOCK_VALUES,
)
from tillstock.sources.stored_table import StoredTable, week_start_of


class CurrentInventory:
    """The most recently loaded stock count for each day, store and product."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        self._table = StoredTable(spark, folder, week_start_of("cal_dt"), buckets)

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self._table.read().select(*INVENTORY_SCHEMA))

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of stock counts, rewriting only the affected weekly partitions."""
        self._table.merge(
            batch_df.select(*INVENTORY_SCHEMA),
            STORE_PRODUCT_DAY_KEY,
            _get_latest_stock_counts,
        )


def _get_latest_stock_counts(rows: DataFrame) -> DataFrame:
    latest_values = [
        latest_value(name, "loaded_at").alias(name) for name in STOCK_VALUES
    ]
    return rows.groupBy(*STORE_PRODUCT_DAY_KEY).agg(
        *latest_values, F.max("loaded_at").alias("loaded_at")
    )


class ProductDimension:
    """One row per product ever seen, with its latest attributes and soft-delete date."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder)

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self._table.read())

    def merge(self, snapshots: DataFrame) -> None:
        """Merge one or more full nightly snapshots into the dimension.

        A product is soft-deleted as of the first snapshot after it was last seen, so the table
        tracks the date of every snapshot merged so far.
        """
        snapshot_dt = col("snapshot_dt")
        incoming_dates = snapshots.agg(collect_set(snapshot_dt)).first()[0]
        snapshot_dates = sorted(
            {*self._table.progress.get("nights", ()), *map(str, incoming_dates)}
        )
        updates_df = snapshots.select(
            "prod_key",
            *PRODUCT_VALUES,
            snapshot_dt.alias("first_seen_dt"),
            snapshot_dt.alias("last_seen_dt"),
        )
        existing_df = self._table.read(like=updates_df).drop("deleted_dt")
        merged_df = _build_current_products(
            existing_df.unionByName(updates_df), snapshot_dates
        )
        self._table.overwrite(merged_df, nights=snapshot_dates)


def _build_current_products(
    records_df: DataFrame, snapshot_dates: list[str]
) -> DataFrame:
    products = records_df.groupBy("prod_key").agg(
        *(max_by(name, "last_seen_dt").alias(name) for name in PRODUCT_VALUES),
        F.min("first_seen_dt").alias("first_seen_dt"),
        F.max("last_seen_dt").alias("last_seen_dt"),
    )
    all_dates = lit(snapshot_dates).cast("array<date>")
    dates_after_last_seen = F.filter(all_dates, lambda dt: dt > col("last_seen_dt"))
    return products.withColumn("deleted_dt", array_min(dates_after_last_seen))
