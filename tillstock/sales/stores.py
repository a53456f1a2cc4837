"""Store performance reports: management scorecard, margin leakage and hourly basket metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from tillstock.functions.measures import (
    MULTIPLICATION_SCALE,
    round_measure,
    safe_divide,
    sum_counts,
    total,
    cast_decimals_to_double,
)
from tillstock.operators.periods import inner_join_calendar, with_periods
from tillstock.operators.shelf_days import join_daily_sales_and_stock
from tillstock.sales.profit import expenses, revenue
from tillstock.schemas import WEEK_KEY


def store_management_scorecard(
    sales: DataFrame, inventory: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute margin, stockouts, low stock and waste per store, ranked by out-of-stock rate."""
    daily_metrics = join_daily_sales_and_stock(
        sales,
        inventory,
        revenue=revenue(),
        expenses=expenses(),
        largest_qty=F.max("sales_qty"),
    )
    store_metrics = daily_metrics.groupBy("store_key").agg(
        total("revenue").alias("revenue"),
        total("expenses").alias("expenses"),
        count_if("has_stock").alias("stock_days"),
        count_if(col("out_of_stock_flg") == 1).alias("out_days"),
        count_if(col("inventory_on_hand_qty") < col("largest_qty")).alias("low_days"),
        total("waste_qty").alias("waste_qty"),
    )
    margin_pct = 100 * safe_divide(
        round_measure(col("revenue") - col("expenses")), "revenue"
    )
    out_of_stock_pct = safe_divide(100 * col("out_days"), "stock_days")
    # An unpartitioned window is safe here because there is only one aggregated row per store.
    rank = F.rank().over(Window.orderBy(out_of_stock_pct.desc_nulls_last()))
    scorecards = stores.join(store_metrics, "store_key", "left").fillna(
        0, store_metrics.columns
    )
    return scorecards.select(
        "store_key",
        "store_name",
        "region_name",
        "revenue",
        "expenses",
        margin_pct.alias("margin_pct"),
        "stock_days",
        "out_days",
        "low_days",
        "waste_qty",
        out_of_stock_pct.alias("out_of_stock_pct"),
        when(out_of_stock_pct.isNotNull(), rank).alias("stockout_rank"),
    )


def store_margin_leakage(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate off-promotion discounts, below-cost sales and returns per week and store.

    Only discounted lines are joined to inventory; the rest are pre-aggregated map-side.
    """
    sales_lines = cast_decimals_to_double(sales)
    qty = col("sales_qty")
    amount = col("sales_amt")
    cost = col("sales_cost")
    off_promo_days = join_daily_sales_and_stock(
        sales_lines.where((qty > 0) & (col("discount") > 0)),
        inventory,
        given_away=total(
            qty * col("sales_price") - amount, places=MULTIPLICATION_SCALE
        ),
    ).where("promotion_flg = 0 AND line_count > 0")
    combined = sales_lines.unionByName(
        off_promo_days.withColumnsRenamed(
            {"cal_dt": "trans_dt", "line_count": "discounted"}
        ),
        allowMissingColumns=True,
    )
    is_below_cost = (qty > 0) & (amount < cost)
    is_return = qty < 0
    return (
        with_periods(combined, calendar, "trans_dt")
        .groupBy(*WEEK_KEY, "store_key")
        .agg(
            count_if(isnull("discounted")).alias("line_count"),
            sum_counts("discounted").alias("off_promo_lines"),
            total("given_away", places=MULTIPLICATION_SCALE).alias("off_promo_amt"),
            count_if(is_below_cost).alias("below_cost_lines"),
            total(cost - amount, where=is_below_cost).alias("below_cost_amt"),
            count_if(is_return).alias("return_lines"),
            total(-amount, where=is_return).alias("return_amt"),
        )
    )


def store_hourly_baskets(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute receipt counts and basket size per store, weekday and hour.

    Each receipt is assigned to the hour of its earliest valid transaction time.
    """
    hhmm = col("trans_time")
    earliest_valid_time = F.min(when(hhmm.between(0, 2359) & (hhmm % 100 < 60), hhmm))
    receipts = (
        sales.dropna(subset="store_key")
        .groupBy("trans_id", "store_key", "trans_dt")
        .agg(
            (earliest_valid_time / 100).cast("int").alias("hour_num"),
            count("*").alias("lines"),
            revenue().alias("sales_amt"),
        )
    )
    return (
        inner_join_calendar(receipts, calendar, "trans_dt", ["day_of_wk_num"])
        .groupBy("store_key", "day_of_wk_num", "hour_num")
        .agg(
            count("*").alias("receipts"),
            F.sum("lines").alias("line_count"),
            revenue().alias("revenue"),
        )
        .withColumn("avg_basket_amt", safe_divide("revenue", "receipts"))
    )
