"""Streaming aggregations with one state row per output row, retained indefinitely in RocksDB."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_add, explode, year

from tillstock.functions.measures import latest_value, cast_decimals_to_double
from tillstock.sales.profit import expenses, revenue
from tillstock.schemas import STORE_PRODUCT_KEY
from tillstock.sources.filesystem import Location
from tillstock.sources.stored_table import StoredTable
from tillstock.streaming.job import StreamJob

PERIOD_DAYS = 7
STORE_PRODUCT_BUCKETS = 16

_POSITION_COLUMNS = (
    "inventory_on_hand_qty",
    "inventory_on_order_qty",
    "out_of_stock_flg",
    "next_delivery_dt",
)


class _UpsertedAggregate(StreamJob):
    """Base class for streaming aggregations that upsert changed rows into a table by ``key``."""

    output_mode = "update"
    key: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Column | None,
        buckets: int,
    ):
        super().__init__(spark, folder)
        self._table = StoredTable(spark, f"{folder}/table", partition_by, buckets)
        self.tables = (self._table,)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the stateful plan runs exactly once. This is also required for
        # a reprocessed batch, because the state store only advances when the rows are consumed.
        with Location(self.spark, self.folder).temporary_folder("batch") as temp_dir:
            batch_df.write.parquet(f"{temp_dir}/changes")
            if not self._table.has_batch(batch_id):
                staged_df = self.spark.read.schema(batch_df.schema).parquet(
                    f"{temp_dir}/changes"
                )
                self._table.upsert(staged_df, self.key, batch=batch_id)

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self._table.read())


class StockPosition(_UpsertedAggregate):
    """Track the latest stock per store and product, ignoring rows dated after their load date."""

    feeds = ("inventory",)
    key = STORE_PRODUCT_KEY

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = STORE_PRODUCT_BUCKETS
    ):
        super().__init__(spark, folder, None, buckets)

    def changes(self, inventory: DataFrame) -> DataFrame:
        latest_cols = [
            latest_value(name, "cal_dt", "loaded_at").alias(name)
            for name in _POSITION_COLUMNS
        ]
        valid_df = inventory.where(col("cal_dt") <= col("loaded_at").cast("date"))
        return valid_df.groupBy(*STORE_PRODUCT_KEY).agg(
            F.max("cal_dt").alias("cal_dt"), *latest_cols
        )


class RollingRevenue(_UpsertedAggregate):
    """Maintain rolling seven-day revenue and expenses per store and window end date."""

    feeds = ("sales",)
    key = ("store_key", "end_dt")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, year("end_dt"), buckets=1)

    def changes(self, sales: DataFrame) -> DataFrame:
        window_end_dates = array(
            *(date_add("trans_dt", days) for days in range(PERIOD_DAYS))
        )
        return (
            cast_decimals_to_double(sales.dropna(subset="trans_dt"))
            .withColumn("end_dt", explode(window_end_dates))
            .groupBy(*self.key)
            .agg(
                count("*").alias("line_count"),
                revenue().alias("revenue"),
                expenses().alias("expenses"),
            )
        )
