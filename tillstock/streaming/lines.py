"""Jobs that compare each new row with all earlier rows for its date, regardless of arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    trunc,
    when,
)

from tillstock.functions.measures import cast_decimals_to_double
from tillstock.operators.repeat import repeat_rows
from tillstock.operators.shelf_days import union_feeds
from tillstock.schemas import SALE_COLUMNS, STORE_PRODUCT_KEY, STORE_PRODUCT_DAY_KEY
from tillstock.sources.stored_table import StoredTable, week_start_of
from tillstock.streaming.job import StreamJob


class SalesDedup(StreamJob):
    """Deduplicate sale lines within and across batches."""

    feeds = ("sales",)

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        super().__init__(spark, folder)
        self._lines = StoredTable(
            spark, f"{folder}/lines", week_start_of("trans_dt"), buckets
        )
        self.tables = (self._lines,)

    def changes(self, sales: DataFrame) -> DataFrame:
        return sales.select(*SALE_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._lines.has_batch(batch_id):
            return
        affected_keys = self._lines.touched_by(
            batch_df, ["trans_id", "trans_dt", *STORE_PRODUCT_KEY]
        )
        existing_df = self._lines.rows_of(affected_keys, like=batch_df)
        # A single aggregation drops both duplicates within the batch and lines already stored.
        new_lines_df = (
            existing_df.withColumn("is_stored", lit(True))
            .unionByName(batch_df.withColumn("is_stored", lit(False)))
            .groupBy(*SALE_COLUMNS)
            .agg(bool_or("is_stored").alias("is_stored"))
            .where("NOT is_stored")
        )
        self._lines.append(
            new_lines_df.drop("is_stored"), rebalance=True, batch=batch_id
        )

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self._lines.read())


class LowStockAlerts(StreamJob):
    """Emit an alert for each sale and same-day inventory row with less on hand than was sold.

    Both feeds share one history table. The alert is emitted in the batch containing the later row.
    """

    feeds = ("sales", "inventory")

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        super().__init__(spark, folder)
        self._history = StoredTable(
            spark, f"{folder}/history", week_start_of("cal_dt"), buckets
        )
        self._alerts = StoredTable(
            spark, f"{folder}/alerts", trunc("trans_dt", "month")
        )
        self.tables = (self._history, self._alerts)

    def changes(self, sales: DataFrame, inventory: DataFrame) -> DataFrame:
        return (
            union_feeds(sales, inventory)
            .withColumn("qty", coalesce("sales_qty", "inventory_on_hand_qty"))
            .select(*STORE_PRODUCT_DAY_KEY, "is_stock", "qty", "trans_id", "sales_amt")
            .dropna(subset=[*STORE_PRODUCT_DAY_KEY, "qty"])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._history.has_batch(batch_id):
            self._history.append(
                batch_df.withColumn("batch", lit(batch_id)), batch=batch_id
            )
        if not self._alerts.has_batch(batch_id):
            history_df = self._history.rows_of(
                self._history.touched_by(batch_df, STORE_PRODUCT_DAY_KEY)
            )
            self._alerts.append(
                _join_incremental_pairs(batch_id, history_df), batch=batch_id
            )

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self._alerts.read())


def _join_incremental_pairs(batch_id: int, history_df: DataFrame) -> DataFrame:
    """Find shortfalls by joining new sales to all inventory rows and earlier sales to new ones.

    Duplicate inventory rows are collapsed before the join, and their alerts replicated after it.
    """
    flagged_df = history_df.withColumn("is_new", col("batch") == batch_id)
    sales = flagged_df.where("NOT is_stock").withColumnRenamed("qty", "sales_qty")
    is_new_join_keys = when(col("is_new"), lit([True, False])).otherwise(lit([True]))
    inventory = (
        flagged_df.where("is_stock")
        .withColumn("is_new", explode(is_new_join_keys))
        .groupBy(
            *STORE_PRODUCT_DAY_KEY, "is_new", col("qty").alias("inventory_on_hand_qty")
        )
        .agg(count("*").alias("copies"))
    )
    shortfall_df = sales.join(inventory, [*STORE_PRODUCT_DAY_KEY, "is_new"]).where(
        "inventory_on_hand_qty < sales_qty"
    )
    return repeat_rows(
        shortfall_df, "copies", ["trans_id", *STORE_PRODUCT_DAY_KEY, "sales_qty"]
    ).select(
        "trans_id",
        col("cal_dt").alias("trans_dt"),
        *STORE_PRODUCT_KEY,
        "sales_qty",
        "sales_amt",
        "inventory_on_hand_qty",
        (col("sales_qty") - col("inventory_on_hand_qty")).alias("shortfall_qty"),
    )
