"""Logistic regression for the probability that an in-stock store-product stocks out within a week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    last,
    ln,
    log1p,
    when,
)

from tillstock.functions.measures import clip_lower, clip_upper
from tillstock.models.demand import compute_daily_demand
from tillstock.models.linear import fit_glm
from tillstock.operators.shelf_days import ordered_store_product_window
from tillstock.schemas import STORE_PRODUCT_DAY_KEY
from tillstock.sources.scratch import stage
from tillstock.sources.warehouse import filter_through_date

HORIZON_DAYS = 7


def _features() -> list[Column]:
    def low_coverage_score(days: Column | int) -> Column:
        return exp(-col("on_hand") / (1 + col("month_rate") * days))

    return [
        log1p("on_hand"),
        *map(ln, ("month_rate", "week_rate", "out_share", "wait_days")),
        *map(col, ("has_order", "is_overdue", "on_promotion")),
        low_coverage_score(col("wait_days")),
        low_coverage_score(HORIZON_DAYS),
    ]


def stockout_risk(
    sales: DataFrame, inventory: DataFrame, cutoff: date, end_date: date
) -> DataFrame:
    """Return the risk and actual outcome for in-stock days after ``cutoff`` through ``end_date``.

    To avoid leakage, the model trains only on days whose label was known at the cutoff, and
    features use no future data.
    """
    label_end_date = end_date + timedelta(HORIZON_DAYS)
    daily_demand = compute_daily_demand(
        filter_through_date(sales, "trans_dt", label_end_date),
        filter_through_date(inventory, "cal_dt", label_end_date),
    )
    features_df = stage(
        filter_through_date(_build_in_stock_features(daily_demand), "cal_dt", end_date),
        "stocked_days",
    )
    train_df = filter_through_date(
        features_df, "cal_dt", cutoff - timedelta(HORIZON_DAYS)
    )
    log_odds = fit_glm(train_df, "ran_out", _features(), "binomial", ln("out_share"))
    risk = 1 / (1 + exp(-log_odds))
    return features_df.where(col("cal_dt") > cutoff).select(
        *STORE_PRODUCT_DAY_KEY, risk.alias("risk"), "ran_out"
    )


def _daily_demand_rate(window_days: int) -> Column:
    """Return the average daily demand over a trailing window, smoothed so it is never 0."""
    trailing_window = ordered_store_product_window("day_no").rangeBetween(
        1 - window_days, Window.currentRow
    )
    elapsed_days = col("day_no") - F.min("day_no").over(trailing_window) + 1
    return (F.sum("demand").over(trailing_window) + 0.25) / (elapsed_days + 1)


def _build_in_stock_features(daily_demand: DataFrame) -> DataFrame:
    cumulative_window = ordered_store_product_window("day_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    horizon_window = ordered_store_product_window("day_no").rangeBetween(
        1, HORIZON_DAYS
    )
    stockout_flag = col("out_of_stock_flg")
    stockout_days = count_if(stockout_flag == 1)
    latest_on_hand = last("inventory_on_hand_qty", ignorenulls=True).over(
        cumulative_window
    )
    days_to_delivery = datediff("next_delivery_dt", "cal_dt")
    has_order = col("inventory_on_order_qty") > 0
    features_df = daily_demand.select(
        *STORE_PRODUCT_DAY_KEY,
        stockout_flag,
        clip_lower(latest_on_hand, 0).alias("on_hand"),
        _daily_demand_rate(28).alias("month_rate"),
        _daily_demand_rate(7).alias("week_rate"),
        # A new store-product starts from a prior of 0.5 stockout days in 10.
        (
            (stockout_days.over(cumulative_window) + 0.5)
            / (count(stockout_flag).over(cumulative_window) + 10)
        ).alias("out_share"),
        has_order.eqNullSafe(True).alias("has_order"),
        (has_order & (days_to_delivery <= 0)).eqNullSafe(True).alias("is_overdue"),
        clip_upper(
            when(has_order & (days_to_delivery > 0), days_to_delivery), HORIZON_DAYS
        ).alias("wait_days"),
        col("promotion_flg").eqNullSafe(1).alias("on_promotion"),
        (stockout_days.over(horizon_window) > 0).alias("ran_out"),
    )
    return features_df.where(stockout_flag == 0)
