"""Forecast weekly demand per store-product.

A single regression is trained on the weekly history of all store-products. It predicts the
following weeks from short- and long-term demand levels, promotions and stockouts. Demand is
square-root transformed, which stabilises variance across slow and fast sellers and brings the
mean close to the median, the forecast that minimises absolute error.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    element_at,
    explode,
    get,
    isnotnull,
    lead,
    lit,
    sequence,
    sqrt,
    when,
)

from tillstock.fact.metrics import DAYS_PER_WEEK
from tillstock.functions.measures import clip_lower, zero_if_null, safe_divide, total
from tillstock.models.demand import compute_daily_demand
from tillstock.models.linear import fit_glm
from tillstock.operators.periods import (
    fill_missing_weeks,
    number_weeks,
    inner_join_calendar,
    with_periods,
)
from tillstock.operators.shelf_days import ordered_store_product_window
from tillstock.schemas import FACT_KEY, STORE_PRODUCT_KEY, WEEK_KEY
from tillstock.sources.scratch import stage
from tillstock.sources.warehouse import filter_through_date


def _features() -> list[Column]:
    last_week = col("root")
    quarter_level = col("quarter_root")
    horizon = col("horizon")
    damped_deviation = (last_week - quarter_level) / horizon
    promotion = quarter_level * col("promo_days") / DAYS_PER_WEEK
    stockout = quarter_level * col("out_days") / DAYS_PER_WEEK
    delisted = when(col("days_seen") == 0, quarter_level).otherwise(0.0)
    levels = [last_week, col("month_root"), quarter_level]
    return [
        *levels,
        damped_deviation,
        promotion,
        promotion / horizon,
        stockout,
        delisted,
    ]


def weekly_demand_forecast(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    cutoff: date,
    weeks: int = 4,
) -> DataFrame:
    """Forecast the next ``weeks`` for each store-product sold by ``cutoff``, using rows dated through it.

    For evaluation, ``actual_qty`` is the forecast week's sales and ``naive_qty`` the cutoff week's.
    """
    horizon = col("horizon")
    examples = _build_horizon_examples(sales, inventory, calendar, cutoff, weeks)
    horizon_weeks = _get_horizon_weeks(calendar, cutoff).where(horizon <= weeks)
    qty_by_horizon = array(
        *(total("sales_qty", horizon == offset) for offset in range(weeks + 1))
    )
    actuals = (
        inner_join_calendar(sales, calendar, "trans_dt")
        .join(horizon_weeks, list(WEEK_KEY))
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(qty_by_horizon.alias("sold"))
    )
    return (
        _forecast_from_week(examples, week_no=0)
        .join(horizon_weeks, "horizon")
        .join(actuals, list(STORE_PRODUCT_KEY), "left")
        .select(
            *FACT_KEY,
            "forecast_qty",
            zero_if_null(get("sold", horizon)).alias("actual_qty"),
            zero_if_null(get("sold", 0)).alias("naive_qty"),
        )
    )


def forecast_accuracy_by_horizon(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    end_date: date,
    weeks: int = 4,
    cutoffs: int = 4,
) -> DataFrame:
    """Backtest forecast accuracy by historical cutoff, horizon and category.

    Cutoffs are ``weeks`` apart, so each week up to ``end_date`` is forecast once. Each cutoff has
    its own model, trained without later data, but the feeds are read only once. Errors and
    ``bias`` are fractions of demand, and null when demand is zero; positive bias is over-forecasting.
    A store-product is included once it has a sale on a date in the calendar.
    """
    examples = _build_horizon_examples(sales, inventory, calendar, end_date, weeks)
    forecasts = (
        _forecast_from_week(examples, -weeks * fold) for fold in range(1, cutoffs + 1)
    )
    cutoff = date_add(lit(end_date), DAYS_PER_WEEK * col("week_no"))
    forecast = col("forecast_qty")
    actual = col("outcome") ** 2
    naive = col("root") ** 2
    return (
        reduce(DataFrame.union, forecasts)
        .join(products.select("prod_key", "category_name"), "prod_key", "left")
        .groupBy(cutoff.alias("cutoff_dt"), "horizon", "category_name")
        .agg(
            count("*").alias("shelves"),
            total(actual).alias("demand_qty"),
            F.sum(forecast).alias("forecast_qty"),
            safe_divide(F.sum(F.abs(forecast - actual)), total(actual)).alias("error"),
            safe_divide(total(F.abs(naive - actual)), total(actual)).alias(
                "naive_error"
            ),
            safe_divide(F.sum(forecast - actual), total(actual)).alias("bias"),
        )
    )


def _build_horizon_examples(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    cutoff: date,
    weeks: int,
) -> DataFrame:
    """Explode the weekly history by ``horizon``, adding the ``outcome`` label where known."""
    return (
        stage(
            _build_weekly_history(sales, inventory, calendar, cutoff, weeks),
            "demand_history",
        )
        .withColumn("horizon", explode(sequence(lit(1), lit(weeks))))
        .withColumn("outcome", element_at("later_roots", col("horizon")))
    )


def _forecast_from_week(examples: DataFrame, week_no: int) -> DataFrame:
    """Train on outcomes known by the end of ``week_no`` and return its rows with ``forecast_qty``."""
    train_df = examples.where(col("week_no") + col("horizon") <= week_no)
    prediction = fit_glm(
        train_df, "outcome", _features(), "gaussian", col("month_root")
    )
    scoring_df = examples.where((col("week_no") == week_no) & col("has_sold"))
    sqrt_qty = clip_lower(prediction, 0)
    return scoring_df.withColumn("forecast_qty", sqrt_qty * sqrt_qty)


def _get_horizon_weeks(calendar: DataFrame, cutoff: date) -> DataFrame:
    """Number the fiscal weeks by ``horizon``, starting with the cutoff's week as 0."""
    future_dates = calendar.where(col("cal_dt") >= cutoff)
    return number_weeks(future_dates).withColumnRenamed("week_no", "horizon")


def _build_weekly_history(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    cutoff: date,
    weeks: int,
) -> DataFrame:
    """Build features and following-week labels per store-product and week, up to ``week_no`` 0.

    Weeks are counted back from the cutoff, so the last one is complete on any weekday. Rows with
    invalid dates (missing from the calendar) only indicate that the store-product has sold.
    """
    daily = compute_daily_demand(
        filter_through_date(sales, "trans_dt", cutoff),
        filter_through_date(inventory, "cal_dt", cutoff),
    )
    in_calendar = isnotnull("yr_num")
    weeks_back = (datediff(lit(cutoff), "cal_dt") / DAYS_PER_WEEK).cast("int")
    weekly = (
        with_periods(daily, calendar)
        .groupBy(
            *STORE_PRODUCT_KEY,
            when(in_calendar, -weeks_back).otherwise(0).alias("week_no"),
        )
        .agg(
            sqrt(total("demand", where=in_calendar)).alias("root"),
            count_if(in_calendar & (col("promotion_flg") == 1)).alias("promo_days"),
            count_if(in_calendar & (col("out_of_stock_flg") == 1)).alias("out_days"),
            count_if(in_calendar).alias("days_seen"),
            F.sum("line_count").alias("lines"),
        )
    )
    week_window = ordered_store_product_window("week_no")
    labels = [lead("root", offset).over(week_window) for offset in range(1, weeks + 1)]
    return fill_missing_weeks(weekly, STORE_PRODUCT_KEY, through=0).withColumns(
        {
            "has_sold": F.sum("lines").over(week_window) > 0,
            "month_root": avg("root").over(
                week_window.rowsBetween(-3, Window.currentRow)
            ),
            "quarter_root": avg("root").over(
                week_window.rowsBetween(-12, Window.currentRow)
            ),
            "later_roots": array(*labels),
        }
    )
