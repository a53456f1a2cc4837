"""Aggregate to store-product-day, the grain at which sales and inventory are joined.

Duplicates and recounts are combined map-side. After this step a store-product has at most one row
per date, so windows over its history are safe however skewed the input is.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from tillstock.functions.measures import cast_decimals_to_double
from tillstock.schemas import STORE_PRODUCT_DAY_KEY, STOCK_VALUES


def store_product_window(*extra_keys: str) -> WindowSpec:
    """Return a store-product window. Product is first, as high-cardinality keys sort fastest."""
    return Window.partitionBy("prod_key", "store_key", *extra_keys)


def ordered_store_product_window(order_by: str = "cal_dt") -> WindowSpec:
    """Return a store-product window in chronological order."""
    return store_product_window().orderBy(order_by)


def _max_stock_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in STOCK_VALUES]


def stock_days(inventory: DataFrame) -> DataFrame:
    """Deduplicate inventory by store, product and date, keeping each column's non-null maximum."""
    return (
        cast_decimals_to_double(inventory)
        .groupBy(*STORE_PRODUCT_DAY_KEY)
        .agg(*_max_stock_aggregates())
    )


def union_feeds(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Union sales and inventory, with the date in ``cal_dt`` and ``is_stock`` marking the source."""
    sales_rows = sales.withColumnRenamed("trans_dt", "cal_dt").withColumn(
        "is_stock", lit(False)
    )
    inventory_rows = inventory.withColumn("is_stock", lit(True))
    return sales_rows.unionByName(inventory_rows, allowMissingColumns=True)


def join_daily_sales_and_stock(
    sales: DataFrame, inventory: DataFrame, **sales_measures: Column
) -> DataFrame:
    """Join daily inventory to daily sales, aggregated with ``sales_measures``.

    This is a full outer join implemented as one aggregation, so it needs a single shuffle and
    duplicates never fan out. ``has_stock`` and ``line_count`` show which sides were present. Sales
    with a null key or date form separate groups and match no inventory.
    """
    feeds = cast_decimals_to_double(
        union_feeds(sales, inventory.dropna(subset=STORE_PRODUCT_DAY_KEY))
    )
    return feeds.groupBy(*STORE_PRODUCT_DAY_KEY).agg(
        bool_or("is_stock").alias("has_stock"),
        count_if(~col("is_stock")).alias("line_count"),
        *_max_stock_aggregates(),
        *(measure.alias(name) for name, measure in sales_measures.items()),
    )
