"""Revenue, expenses and profit over time. Null measures are treated as 0 throughout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lag, lit, when

from tillstock.functions.measures import (
    round_measure,
    divide_if_positive,
    safe_divide,
    total,
)
from tillstock.operators.periods import (
    fill_missing_weeks,
    number_weeks,
    inner_join_calendar,
    with_periods,
)
from tillstock.operators.rollups import aggregate_by_level
from tillstock.schemas import MONTH_KEY, STORE_PRODUCT_KEY, WEEK_KEY

_AMOUNT_COLUMNS = ("sales_amt", "sales_cost", "ship_cost")

# Effects below this are rounding noise.
MIN_EFFECT = 0.0001


def amount_sums() -> list[Column]:
    """Sum amounts under their original names so ``revenue`` and ``expenses`` can re-aggregate."""
    return [total(name).alias(name) for name in _AMOUNT_COLUMNS]


def revenue() -> Column:
    return total("sales_amt")


def expenses() -> Column:
    return round_measure(total("sales_cost") + total("ship_cost"))


def profit() -> Column:
    return round_measure(revenue() - expenses())


def revenue_expense_overview(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate company-wide revenue, expenses and profit by week, month, year and overall.

    Dates missing from the calendar are grouped under a null period.
    """
    daily_sales = sales.groupBy("trans_dt").agg(*amount_sums())
    return aggregate_by_level(
        with_periods(daily_sales, calendar, "trans_dt", (*MONTH_KEY, "wk_num")),
        "period_level",
        {"total": [], "year": ["yr_num"], "month": MONTH_KEY, "week": WEEK_KEY},
        revenue=revenue(),
        goods_cost=total("sales_cost"),
        shipping_cost=total("ship_cost"),
        expenses=expenses(),
        profit=profit(),
        margin_pct=100 * safe_divide(profit(), revenue()),
    )


def region_category_profit(
    sales: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate monthly metrics by region and category, with subtotals and a monthly total.

    Sales are pre-aggregated by store, product and month so best sellers do not skew the joins.
    """
    monthly_sales = (
        with_periods(sales, calendar, "trans_dt", MONTH_KEY)
        .groupBy(*MONTH_KEY, *STORE_PRODUCT_KEY)
        .agg(*amount_sums())
        .join(stores.select("store_key", "region_name"), "store_key", "left")
        .join(products.select("prod_key", "category_name"), "prod_key", "left")
    )
    levels = {
        "region_category": (*MONTH_KEY, "region_name", "category_name"),
        "region": (*MONTH_KEY, "region_name"),
        "category": (*MONTH_KEY, "category_name"),
        "all": MONTH_KEY,
    }
    metrics = {"revenue": revenue(), "expenses": expenses(), "profit": profit()}
    aggregated = aggregate_by_level(monthly_sales, "group_level", levels, **metrics)
    return aggregated.select(
        *MONTH_KEY, "group_level", "region_name", "category_name", *metrics
    )


def store_weekly_trend(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute weekly store revenue with growth, a four-week moving average and a YTD total.

    Missing weeks between two weeks with sales are filled with zero revenue.
    """
    weeks = number_weeks(calendar)
    weekly_revenue = (
        inner_join_calendar(sales.dropna(subset="store_key"), calendar, "trans_dt")
        .groupBy("store_key", *WEEK_KEY)
        .agg(revenue().alias("revenue"))
        .join(weeks, list(WEEK_KEY))
    )
    series = fill_missing_weeks(weekly_revenue.drop(*WEEK_KEY), ["store_key"]).join(
        weeks, "week_no"
    )
    store_window = Window.partitionBy("store_key").orderBy("week_no")
    rolling_window = store_window.rowsBetween(-3, Window.currentRow)
    ytd_window = Window.partitionBy("store_key", "yr_num").orderBy("week_no")
    prev_revenue = lag("revenue").over(store_window)
    return series.select(
        "store_key",
        *WEEK_KEY,
        "revenue",
        prev_revenue.alias("prev_revenue"),
        (
            100
            * divide_if_positive(
                round_measure(col("revenue") - prev_revenue), prev_revenue
            )
        ).alias("growth_pct"),
        safe_divide(
            round_measure(F.sum("revenue").over(rolling_window)),
            count("*").over(rolling_window),
        ).alias("avg_4_weeks"),
        round_measure(F.sum("revenue").over(ytd_window)).alias("ytd_revenue"),
    )


def store_profit_bridge(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Decompose each store's week-over-week profit change into four effects.

    Products with a positive quantity in both weeks contribute to the volume, price and unit cost
    effects. All others, such as new or discontinued products, contribute to the range effect. Each
    weekly row is exploded into its own week and the following week, which avoids an outer join.
    """
    weeks = number_weeks(calendar)
    is_prev_week = col("ahead") == 1
    week_over_week = (
        inner_join_calendar(sales.dropna(subset="store_key"), calendar, "trans_dt")
        .groupBy(*STORE_PRODUCT_KEY, *WEEK_KEY)
        .agg(
            total("sales_qty").alias("qty"),
            revenue().alias("amt"),
            expenses().alias("cost"),
        )
        .join(weeks, list(WEEK_KEY))
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy(*STORE_PRODUCT_KEY, (col("week_no") + col("ahead")).alias("week_no"))
        .agg(
            *(
                total(name, ~is_prev_week).alias(name)
                for name in ("qty", "amt", "cost")
            ),
            *(
                total(name, is_prev_week).alias(f"prev_{name}")
                for name in ("qty", "amt", "cost")
            ),
            bool_or(~is_prev_week).alias("sold_now"),
            bool_or(is_prev_week).alias("sold_before"),
        )
    )
    qty, prev_qty = col("qty"), col("prev_qty")
    current_profit = col("amt") - col("cost")
    prev_profit = col("prev_amt") - col("prev_cost")
    sold_in_both_weeks = (qty > 0) & (prev_qty > 0)

    def sum_effect(contribution: Column) -> Column:
        total_effect = F.sum(when(sold_in_both_weeks, contribution))
        return when(F.abs(total_effect) >= MIN_EFFECT, total_effect).otherwise(0.0)

    metrics = {
        "prev_profit": total(prev_profit),
        "profit": total(current_profit),
        "volume_effect": sum_effect(
            (qty - prev_qty) * safe_divide(prev_profit, prev_qty)
        ),
        "price_effect": sum_effect(
            col("amt") - qty * safe_divide("prev_amt", prev_qty)
        ),
        "cost_effect": sum_effect(
            qty * safe_divide("prev_cost", prev_qty) - col("cost")
        ),
        "range_effect": total(current_profit - prev_profit, ~sold_in_both_weeks),
    }
    has_both_weeks = bool_or("sold_now") & bool_or("sold_before")
    return (
        week_over_week.groupBy("store_key", "week_no")
        .agg(
            has_both_weeks.alias("has_both"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .where("has_both")
        .join(weeks, "week_no")
        .select("store_key", *WEEK_KEY, *metrics)
    )
