"""Stock cover metrics: days of cover and weeks of supply at the observed sales rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    percentile_approx,
    sort_array,
    struct,
    try_element_at,
)

from tillstock.fact.metrics import weekly_sums
from tillstock.functions.measures import (
    clip_lower,
    round_measure,
    exact_sum,
    divide_if_positive,
    safe_divide,
    total,
)
from tillstock.operators.periods import inner_join_calendar
from tillstock.operators.shelf_days import join_daily_sales_and_stock
from tillstock.schemas import FACT_KEY, MONTH_KEY, STORE_PRODUCT_KEY, WEEK_KEY
from tillstock.stock.levels import get_closing_stock

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _join_weekly_stock_and_sales(
    sales_df: DataFrame, inventory_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Left join closing stock to weekly ``sales_qty``; both are already partitioned by the key."""
    weekly_sales_df = weekly_sums(sales_df, calendar_df).select(*FACT_KEY, "sales_qty")
    return get_closing_stock(inventory_df, calendar_df).join(
        weekly_sales_df, list(FACT_KEY), "left"
    )


def turnover_and_waste(
    sales_df: DataFrame,
    inventory_df: DataFrame,
    calendar_df: DataFrame,
    products_df: DataFrame,
) -> DataFrame:
    """Compute days of cover and waste rate per month, store and category.

    Only days with a stock count are included.
    """
    daily_df = (
        join_daily_sales_and_stock(
            sales_df, inventory_df, sold_qty=exact_sum("sales_qty")
        )
        .where("has_stock")
        .withColumn("held_qty", clip_lower("inventory_on_hand_qty", 0))
    )
    quantity_aggs = [
        total(name).alias(name) for name in ("held_qty", "sold_qty", "waste_qty")
    ]
    outflow_qty = round_measure(col("sold_qty") + col("waste_qty"))
    return (
        inner_join_calendar(daily_df, calendar_df, periods=MONTH_KEY)
        .groupBy(*MONTH_KEY, *STORE_PRODUCT_KEY)
        .agg(count("*").alias("stock_days"), *quantity_aggs)
        .join(products_df.select("prod_key", "category_name"), "prod_key", "left")
        .groupBy(*MONTH_KEY, "store_key", "category_name")
        .agg(F.sum("stock_days").alias("stock_days"), *quantity_aggs)
        .withColumn("days_of_cover", divide_if_positive("held_qty", "sold_qty"))
        .withColumn("waste_pct", 100 * divide_if_positive("waste_qty", outflow_qty))
    )


def compute_supply_quantiles(
    sales_df: DataFrame,
    inventory_df: DataFrame,
    calendar_df: DataFrame,
    products_df: DataFrame,
) -> DataFrame:
    """Compute approximate ``QUANTILES`` of weeks of supply per week and category."""
    weeks_of_supply = safe_divide("inventory_on_hand_qty", "sales_qty")
    quantile_values = percentile_approx(
        weeks_of_supply, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _join_weekly_stock_and_sales(sales_df, inventory_df, calendar_df)
        .where("inventory_on_hand_qty IS NOT NULL AND sales_qty > 0")
        .join(products_df.select("prod_key", "category_name"), "prod_key", "left")
        .groupBy(*WEEK_KEY, "category_name")
        .agg(
            count("*").alias("shelves"),
            *(quantile_values[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def smoothed_weeks_of_supply(
    sales_df: DataFrame, inventory_df: DataFrame, calendar_df: DataFrame, alpha: float
) -> DataFrame:
    """Divide closing stock by exponentially smoothed demand; ``alpha`` weights the latest week.

    Smoothing runs over an array of weeks per store-product, with at most 53 elements per year.
    """
    if not 0 <= alpha <= 1:
        raise ValueError("The weight of the newest week must lie between 0 and 1.")

    def append_smoothed_demand(acc: Column, sold_qty: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        return array_append(
            acc, coalesce(alpha * sold_qty + (1 - alpha) * previous, sold_qty)
        )

    week_struct = struct(
        *WEEK_KEY, clip_lower("sales_qty", 0).alias("sold_qty"), "inventory_on_hand_qty"
    )
    smoothed_demand = aggregate(
        "weeks.sold_qty", array().cast("array<double>"), append_smoothed_demand
    )
    return (
        _join_weekly_stock_and_sales(sales_df, inventory_df, calendar_df)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(sort_array(collect_list(week_struct)).alias("weeks"))
        .withColumn("smoothed_qty", smoothed_demand)
        .select(*STORE_PRODUCT_KEY, inline(arrays_zip("weeks", "smoothed_qty")))
        .select(*STORE_PRODUCT_KEY, "smoothed_qty", "weeks.*")
        .select(*FACT_KEY, "sold_qty", "smoothed_qty", "inventory_on_hand_qty")
        .withColumn(
            "weeks_of_supply", safe_divide("inventory_on_hand_qty", "smoothed_qty")
        )
    )
