"""An archive of all sales lines, partitioned by fiscal week and appended in batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillstock.functions.measures import exact_sum
from tillstock.operators.periods import with_periods
from tillstock.schemas import WEEK_KEY
from tillstock.sources.stored_table import StoredTable, fiscal_week


class SalesArchive:
    """Stores sales lines in ``table`` with all source columns, their fiscal week and ``batch``."""

    def __init__(self, spark: SparkSession, folder: str, calendar: DataFrame):
        self.table = StoredTable(spark, folder, fiscal_week())
        self._calendar = calendar

    def append(self, sales: DataFrame, batch: int) -> None:
        """Append a batch idempotently. Batch numbers must increase; replays are skipped."""
        if not self.table.has_batch(batch):
            lines = with_periods(sales, self._calendar, "trans_dt")
            self.table.append(lines.withColumn("batch", lit(batch)), batch=batch)

    def contents(self) -> DataFrame:
        """Return the line count, batch count, sales totals and data file count for each week."""
        measures = ("sales_qty", "sales_amt")
        return (
            self.table.read()
            .groupBy(*WEEK_KEY, "batch", col("_metadata.file_path").alias("file"))
            .agg(
                count("*").alias("lines"),
                *(exact_sum(name).alias(name) for name in measures),
            )
            .groupBy(*WEEK_KEY)
            .agg(
                F.sum("lines").alias("line_count"),
                count_distinct("batch").cast("int").alias("batches"),
                *(exact_sum(name).alias(f"total_{name}") for name in measures),
                count_distinct("file").cast("int").alias("data_files"),
            )
        )
