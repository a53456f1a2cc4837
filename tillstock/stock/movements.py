"""Stock movements inferred from daily inventory counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    lag,
    min_by,
    when,
)

from tillstock.functions.measures import round_measure, exact_sum, zero_if_null, total
from tillstock.operators.periods import inner_join_calendar
from tillstock.operators.shelf_days import (
    join_daily_sales_and_stock,
    ordered_store_product_window,
    stock_days,
)
from tillstock.schemas import FACT_KEY, STORE_PRODUCT_KEY


def with_residual(daily_df: DataFrame) -> DataFrame:
    """Add ``residual``: the day-over-day stock change not explained by ``sold`` units or waste.

    It is positive for a delivery, negative for a loss, and null if either day's count is missing.
    """
    date_window = ordered_store_product_window()
    on_hand = col("inventory_on_hand_qty")
    is_consecutive = lag("cal_dt").over(date_window) == date_sub("cal_dt", 1)
    opening_qty = when(is_consecutive, lag(on_hand).over(date_window))
    outflow_qty = zero_if_null("waste_qty") + zero_if_null("sold")
    return daily_df.withColumn(
        "residual", round_measure(on_hand - opening_qty + outflow_qty)
    )


def stock_shrinkage(
    sales_df: DataFrame, inventory_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Compute shrinkage and inferred receipts, in units, per week and store-product."""
    daily_df = join_daily_sales_and_stock(
        sales_df, inventory_df, sold=exact_sum("sales_qty")
    )
    residuals_df = with_residual(
        daily_df.dropna(subset="inventory_on_hand_qty")
    ).dropna(subset="residual")
    residual = col("residual")
    return (
        inner_join_calendar(residuals_df, calendar_df)
        .groupBy(*FACT_KEY)
        .agg(
            count("*").alias("balanced_days"),
            count_if(residual < 0).alias("loss_days"),
            total(-residual, where=residual < 0).alias("lost_qty"),
            total(residual, where=residual > 0).alias("received_qty"),
        )
    )


def delivery_delays(inventory_df: DataFrame) -> DataFrame:
    """Return one row per order with its delivery delay.

    An order is inferred from consecutive daily inventory records with units on order.
    """
    cal_date = col("cal_dt")
    is_open = col("inventory_on_order_qty") > 0
    promised_date = when(is_open, col("next_delivery_dt"))
    preceding_window = ordered_store_product_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    order_cols = {
        # A running count of prior days without an order groups open days with their arrival day.
        "order_no": count_if(~is_open).over(preceding_window),
        "was_open": lag(is_open).over(ordered_store_product_window()),
    }
    return (
        stock_days(inventory_df)
        .dropna(subset="inventory_on_order_qty")
        .withColumns(order_cols)
        .where(is_open | col("was_open"))
        .groupBy(*STORE_PRODUCT_KEY, "order_no")
        .agg(
            F.min(when(is_open, cal_date)).alias("ordered_dt"),
            F.max("inventory_on_order_qty").alias("ordered_qty"),
            min_by(promised_date, when(promised_date.isNotNull(), cal_date)).alias(
                "promised_dt"
            ),
            count_distinct(promised_date).cast("int").alias("promises"),
            F.min(when(~is_open, cal_date)).alias("arrived_dt"),
        )
        .drop("order_no")
        .withColumn("days_late", datediff("arrived_dt", "promised_dt"))
    )
