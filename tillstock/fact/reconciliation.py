"""Measure how much duplicate rows in the as-coded fact table overstate revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, size, when

from tillstock.fact.as_coded import rows_per_key
from tillstock.fact.flags import aggregate_weeks_by_stockout_flag
from tillstock.fact.metrics import closing_levels
from tillstock.fact.pairs import low_flags
from tillstock.functions.measures import total
from tillstock.schemas import FACT_KEY, WEEK_KEY


def fact_reconciliation(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compare source revenue with the as-coded fact table's total for each week and store.

    Row counts per key are derived from the feeds, so the fact rows are never materialized.
    """
    weekly_sales = (
        aggregate_weeks_by_stockout_flag(sales, inventory, calendar)
        .groupBy(*FACT_KEY)
        .agg(
            F.max("sales_amt").alias("sales_amt"),
            size(low_flags(bool_or("has_ample"), bool_or("has_low"))).alias("lows"),
            when(bool_or("has_pairs"), count("stock_rows")).alias("flags"),
            count_if("has_pairs").alias("paired_flags"),
        )
    )
    closing_counts = (
        closing_levels(inventory, calendar)
        .groupBy(*FACT_KEY)
        .agg(F.sum("sharing").alias("ties"), count("*").alias("levels"))
    )
    fanout = rows_per_key(
        closing_rows="ties",
        supplies="levels",
        low_flags="lows",
        stock_flags="flags",
        paired_flags="paired_flags",
    )
    return (
        weekly_sales.join(closing_counts, list(FACT_KEY), "left")
        .groupBy(*WEEK_KEY, "store_key")
        .agg(
            count("*").alias("source_keys"),
            F.sum(fanout).alias("fact_rows"),
            total("sales_amt").alias("source_amt"),
            total(col("sales_amt") * fanout).alias("fact_amt"),
        )
    )
