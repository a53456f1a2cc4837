"""Incrementally maintained weekly aggregates that replace the nightly rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillstock.fact.metrics import (
    SALES_MEASURES,
    SALES_METRICS,
    sales_sums,
    with_sales_metrics,
)
from tillstock.functions.measures import cast_decimals_to_double
from tillstock.operators.periods import with_periods
from tillstock.plans.incremental import IncrementalFact
from tillstock.schemas import FACT_KEY
from tillstock.sources.stored_table import StoredTable, fiscal_week
from tillstock.streaming.job import StreamJob


class WeeklySales(StreamJob):
    """Maintain weekly sales and cost per store and product by merging batches into exact sums."""

    feeds = ("sales",)

    def __init__(
        self, spark: SparkSession, folder: str, calendar: DataFrame, buckets: int = 1
    ):
        super().__init__(spark, folder)
        self._calendar = calendar
        self._sums = StoredTable(spark, f"{folder}/sums", fiscal_week(), buckets)
        self.tables = (self._sums,)

    def changes(self, sales: DataFrame) -> DataFrame:
        lines_df = with_periods(sales, self._calendar, "trans_dt").withColumn(
            "line_count", lit(1)
        )
        return cast_decimals_to_double(
            lines_df.select(*FACT_KEY, "line_count", *SALES_MEASURES)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._sums.has_batch(batch_id):
            self._sums.merge(batch_df, FACT_KEY, _sum_by_fact_key, batch=batch_id)

    def read(self) -> DataFrame:
        return with_sales_metrics(self._sums.read()).select(
            *FACT_KEY, "line_count", *SALES_METRICS
        )


def _sum_by_fact_key(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*FACT_KEY).agg(
        F.sum("line_count").alias("line_count"), *sales_sums()
    )


class WeeklyFact(StreamJob):
    """Maintain the full weekly fact table in one query, so both feeds share a batch sequence."""

    feeds = ("sales", "inventory")

    def __init__(
        self, spark: SparkSession, folder: str, calendar: DataFrame, buckets: int = 1
    ):
        super().__init__(spark, folder)
        self._fact = IncrementalFact(spark, folder, calendar, buckets)
        self.tables = self._fact.tables

    def changes(self, sales: DataFrame, inventory: DataFrame) -> DataFrame:
        return self._fact.entries(sales, inventory)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._fact.apply(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._fact.read().drop("last_batch")
