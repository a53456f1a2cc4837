"""A weekly fact table updated incrementally with new and late-arriving rows.

The fact's measures cannot be updated additively: a late recount changes which of that day's sales
count as low-stock. So each batch is appended to a ledger, without a shuffle, and the affected keys
are recomputed from the ledger. Only their entries are shuffled, and only their week partitions, or
``buckets`` within those, are read and rewritten.
"""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstock.fact import weekly
from tillstock.fact.metrics import SALES_MEASURES
from tillstock.operators.shelf_days import union_feeds
from tillstock.operators.week_grid import WEEK_POSITION_COLUMNS, WeekGrid
from tillstock.schemas import FACT_KEY, STORE_PRODUCT_KEY, WEEK_KEY
from tillstock.sources.stored_table import StoredTable, fiscal_week
from tillstock.sources.warehouse import filter_loaded_between


class IncrementalFact:
    """The ledger and fact tables under one folder. Rows keep the week assigned at ingestion."""

    def __init__(
        self, spark: SparkSession, folder: str, calendar: DataFrame, buckets: int = 1
    ):
        self._grid = WeekGrid(calendar)
        self._ledger = StoredTable(spark, f"{folder}/ledger", fiscal_week(), buckets)
        self._fact = StoredTable(
            spark, f"{folder}/fact", fiscal_week(), self._ledger.buckets
        )
        self.tables = (self._ledger, self._fact)

    def read(self) -> DataFrame:
        """Return all weekly fact columns, plus the ``last_batch`` that updated each key."""
        return self._fact.read()

    def load_until(self, sales: DataFrame, inventory: DataFrame, end: datetime) -> None:
        """Ingest the rows loaded since the last watermark and before ``end`` as the next batch."""
        watermark = self._ledger.progress.get("loaded_before")
        start = datetime.fromisoformat(watermark) if watermark else None
        if start is not None and end <= start:
            self._follow_ledger()
            return
        new_rows = (
            filter_loaded_between(feed, start, end) for feed in (sales, inventory)
        )
        batch = self._ledger.progress.get("batch", 0) + 1
        self.apply(self.entries(*new_rows), batch, loaded_before=end.isoformat())

    def entries(self, sales: DataFrame, inventory: DataFrame) -> DataFrame:
        """Build ledger entries from batch or streaming sales and inventory feeds."""
        sales_rows = self._grid.place(sales, "trans_dt").select(
            *STORE_PRODUCT_KEY, *WEEK_POSITION_COLUMNS, *SALES_MEASURES
        )
        return union_feeds(
            sales_rows, weekly.select_stock_counts(inventory, self._grid)
        )

    def apply(self, entries: DataFrame, batch: int, **metadata: Any) -> None:
        """Apply a batch idempotently. Batch numbers must increase; replays are skipped."""
        self._follow_ledger()
        if not self._ledger.has_batch(batch):
            self._ledger.append(
                entries.withColumn("batch", lit(batch)), batch=batch, **metadata
            )
            self._follow_ledger()

    def _follow_ledger(self) -> None:
        """Sync the fact table with the ledger's latest batch, unless it is already up to date."""
        batch = self._ledger.progress.get("batch")
        if batch is None or self._fact.has_batch(batch):
            return
        recent_entries = self._ledger.read(self._ledger.last_written_partitions())
        affected_keys = self._ledger.touched_by(
            recent_entries.where(col("batch") == batch), FACT_KEY
        )
        updates = self._fact_rows(self._ledger.rows_of(affected_keys))
        self._fact.upsert(
            updates.withColumn("last_batch", lit(batch)), affected_keys, batch=batch
        )

    def _fact_rows(self, entries: DataFrame) -> DataFrame:
        join_key = list(weekly.STORE_PRODUCT_WEEK_KEY)
        weekly_stock = (
            entries.where("is_stock")
            .groupBy(*join_key, *WEEK_KEY)
            .agg(*weekly.weekly_stock_aggregates(self._grid))
        )
        aggregated_sales = weekly.aggregate_sales_by_quantity(
            entries.where("NOT is_stock"), WEEK_POSITION_COLUMNS
        )
        return weekly.aggregate_weekly_fact(
            aggregated_sales.join(weekly_stock.drop(*WEEK_KEY), join_key, "left"),
            self._grid,
        )
