"""Weekly metrics grouped by the out-of-stock flag.

They depend only on which pair types occur in a week and on daily sales. Both can be derived from
daily sums and min/max quantities, so both feeds are shuffled at weekly grain. See
``tillstock.fact.pairs`` for the definition of a pair.
"""

import math
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit

from tillstock.fact.pairs import (
    flagged_impact,
    low_flags,
    no_stock_instances,
    total_impact,
)
from tillstock.functions.measures import (
    as_double,
    clip_lower,
    clip_upper,
    round_measure,
    exact_sum,
)
from tillstock.operators.week_grid import WeekGrid, sum_over_days
from tillstock.schemas import FACT_KEY


def _both_not_null(left: Column, right: Column) -> Column:
    return left.isNotNull() & right.isNotNull()


def aggregate_weeks_by_stockout_flag(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate stock rows and their pairs by out-of-stock flag for each fact key with sales.

    A week without stock rows yields one row with a null ``stock_rows``.
    """
    grid = WeekGrid(calendar)
    qty = as_double("sales_qty")
    on_hand = as_double("inventory_on_hand_qty")
    # A pair with a null is never low-stock, so treat null sales as -inf and null stock as +inf.
    weekly_sales = (
        grid.place(sales, "trans_dt")
        .groupBy(*FACT_KEY)
        .agg(
            exact_sum("sales_amt").alias("sales_amt"),
            grid.per_day(exact_sum, col("sales_amt")).alias("amounts"),
            grid.per_day(F.min, clip_lower(qty, -math.inf)).alias("smallest_sales"),
            grid.per_day(F.max, qty).alias("largest_sales"),
        )
    )
    weekly_stock = (
        grid.place_listed(inventory)
        .groupBy(*FACT_KEY, "out_of_stock_flg")
        .agg(
            count("*").alias("stock_rows"),
            grid.per_day(F.sum, lit(1)).alias("row_counts"),
            grid.per_day(F.min, on_hand).alias("lowest_stocks"),
            grid.per_day(F.max, clip_upper(on_hand, math.inf)).alias("highest_stocks"),
        )
    )
    paired_amt = round_measure(sum_over_days(operator.mul, "row_counts", "amounts"))
    return weekly_sales.join(weekly_stock, list(FACT_KEY), "left").select(
        *FACT_KEY,
        "sales_amt",
        "out_of_stock_flg",
        "stock_rows",
        grid.on_any_day(operator.lt, "lowest_stocks", "largest_sales").alias("has_low"),
        grid.on_any_day(operator.ge, "highest_stocks", "smallest_sales").alias(
            "has_ample"
        ),
        grid.on_any_day(_both_not_null, "row_counts", "smallest_sales").alias(
            "has_pairs"
        ),
        flagged_impact(col("out_of_stock_flg"), paired_amt).alias("no_stock_impact"),
    )


def no_stock_impact(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the amount sold while flagged out of stock, per fact key and out-of-stock flag."""
    paired = aggregate_weeks_by_stockout_flag(sales, inventory, calendar).where(
        "has_pairs"
    )
    return paired.select(*FACT_KEY, "out_of_stock_flg", "no_stock_impact")


def total_low_stock_impact(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the total low-stock impact per fact key, low-stock flag and out-of-stock flag."""
    week_window = Window.partitionBy(*FACT_KEY)
    weekly_aggregates = {
        "low_flags": low_flags(
            bool_or("has_ample").over(week_window), bool_or("has_low").over(week_window)
        ),
        "distinct_flag_sum": F.sum("out_of_stock_flg").over(week_window),
    }
    flag_columns = ("low_stock_flg", "out_of_stock_flg")
    return (
        aggregate_weeks_by_stockout_flag(sales, inventory, calendar)
        .withColumns(weekly_aggregates)
        .withColumn("low_stock_flg", explode("low_flags"))
        .select(
            *FACT_KEY,
            *flag_columns,
            total_impact(*flag_columns, "stock_rows").alias("total_low_stock_impact"),
            no_stock_instances().alias("no_stock_instances"),
        )
    )
