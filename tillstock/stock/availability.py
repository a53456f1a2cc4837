"""Stockout analysis: duration, lost sales, reorder alerts and transfer candidates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc_nulls_last,
    first,
    lead,
    max_by,
    row_number,
    when,
)

from tillstock.functions.measures import round_measure, exact_sum, safe_divide, total
from tillstock.operators.periods import inner_join_calendar
from tillstock.operators.shelf_days import (
    store_product_window,
    join_daily_sales_and_stock,
    ordered_store_product_window,
    stock_days,
)
from tillstock.schemas import FACT_KEY, STORE_PRODUCT_KEY, WEEK_KEY

# A stock count older than this is too stale to alert on.
FRESH_DAYS = 7
RATE_DAYS = 28
# Lead time assumed for a store-product with no upcoming delivery.
DEFAULT_LEAD_TIME_DAYS = 7
# Losses below this are rounding noise.
MIN_LOSS = 0.0001


def stockout_spells(inventory_df: DataFrame) -> DataFrame:
    """Return each run of consecutive stockout dates and whether the next day shows a restock."""
    date_window = ordered_store_product_window()
    is_consecutive = lead("cal_dt").over(date_window) == date_add("cal_dt", 1)
    in_stock_next_day = is_consecutive & (
        lead("out_of_stock_flg").over(date_window) == 0
    )
    return (
        stock_days(inventory_df)
        .withColumn("restocked", in_stock_next_day.eqNullSafe(True))
        .where("out_of_stock_flg = 1")
        # Gaps and islands: date minus row number is constant across consecutive dates.
        .withColumn("spell", date_sub("cal_dt", row_number().over(date_window)))
        .groupBy(*STORE_PRODUCT_KEY, "spell")
        .agg(
            F.min("cal_dt").alias("start_dt"),
            F.max("cal_dt").alias("end_dt"),
            count("*").cast("int").alias("spell_days"),
            bool_or("restocked").alias("restocked"),
        )
        .drop("spell")
    )


def lost_sales_estimate(
    sales_df: DataFrame, inventory_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Estimate weekly lost revenue per store-product against its same-weekday in-stock average."""
    daily_df = join_daily_sales_and_stock(
        sales_df, inventory_df, revenue=total("sales_amt")
    )
    valid_df = daily_df.where("out_of_stock_flg IN (0, 1)")
    weekday_window = store_product_window("day_of_wk_num")
    in_stock_revenue = when(col("out_of_stock_flg") == 0, col("revenue"))
    baseline = safe_divide(
        round_measure(F.sum(in_stock_revenue).over(weekday_window)),
        count(in_stock_revenue).over(weekday_window),
    )
    loss = col("expected_amt") - col("actual_amt")
    return (
        inner_join_calendar(valid_df, calendar_df, periods=(*WEEK_KEY, "day_of_wk_num"))
        .withColumn("baseline", baseline)
        .where("out_of_stock_flg = 1 AND baseline IS NOT NULL")
        .groupBy(*FACT_KEY)
        .agg(
            count("*").alias("out_days"),
            F.sum("baseline").alias("expected_amt"),
            total("revenue").alias("actual_amt"),
        )
        .withColumn("lost_amt", when(loss < MIN_LOSS, 0.0).otherwise(loss))
    )


def reorder_alerts(
    sales_df: DataFrame, inventory_df: DataFrame, run_date: date
) -> DataFrame:
    """Return store-products projected to run out of stock before their next delivery.

    Demand is projected from the trailing four-week sales rate.
    """
    inventory_start_date = run_date - timedelta(FRESH_DAYS - 1)
    sales_start_date = inventory_start_date - timedelta(RATE_DAYS - 1)
    daily_df = join_daily_sales_and_stock(
        sales_df.where(col("trans_dt").between(sales_start_date, run_date)),
        inventory_df.where(col("cal_dt").between(inventory_start_date, run_date)),
        sold=exact_sum("sales_qty"),
    )
    latest_stock_date = F.max(when(col("has_stock"), col("cal_dt"))).over(
        store_product_window()
    )
    store_products_df = (
        daily_df.withColumn("stock_dt", latest_stock_date)
        .where(datediff("stock_dt", "cal_dt").between(0, RATE_DAYS - 1))
        .groupBy(*STORE_PRODUCT_KEY, "stock_dt")
        .agg(
            max_by("inventory_on_hand_qty", "cal_dt").alias("inventory_on_hand_qty"),
            total("sold").alias("sold_28_days"),
            max_by("next_delivery_dt", "cal_dt").alias("next_delivery_dt"),
        )
    )
    on_hand = col("inventory_on_hand_qty")
    sold_qty = col("sold_28_days")
    days_to_delivery = datediff("next_delivery_dt", "stock_dt")
    lead_time_days = when(days_to_delivery > 0, days_to_delivery).otherwise(
        DEFAULT_LEAD_TIME_DAYS
    )
    scaled_shortfall = round_measure(sold_qty * lead_time_days - RATE_DAYS * on_hand)
    return store_products_df.where((sold_qty > 0) & (scaled_shortfall > 0)).select(
        *STORE_PRODUCT_KEY,
        "stock_dt",
        on_hand,
        sold_qty,
        lead_time_days.alias("wait_days"),
        (scaled_shortfall / RATE_DAYS).alias("shortfall_qty"),
    )


def stock_transfer_candidates(
    inventory_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """For each daily stockout, find the store in the same region with the most units on hand.

    Avoids joining stockouts to donors: a window finds the top donor once per product, day and
    region, over at most one row per store.
    """
    regions_df = stores_df.select("store_key", "region_name").dropna()
    on_hand = col("inventory_on_hand_qty")
    stockout_flag = col("out_of_stock_flg")
    donor_window = (
        Window.partitionBy("prod_key", "cal_dt", "region_name")
        .orderBy(desc_nulls_last("spare_qty"), "store_key")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    donor_cols = {
        "donors": count("spare_qty").over(donor_window),
        "donor_store_key": first("store_key").over(donor_window),
        "donor_on_hand_qty": first("spare_qty").over(donor_window),
    }
    return (
        stock_days(inventory_df)
        .withColumn("spare_qty", when((stockout_flag == 0) & (on_hand > 0), on_hand))
        .where("out_of_stock_flg = 1 OR spare_qty IS NOT NULL")
        .join(regions_df, "store_key")
        .withColumns(donor_cols)
        .where("out_of_stock_flg = 1 AND donors > 0")
        .select("cal_dt", *STORE_PRODUCT_KEY, "region_name", *donor_cols)
    )
