"""The weekly fact table: thirteen metrics at the week, store and product grain.

Each feed is read once and pre-aggregated map-side, which reduces hot keys before any shuffle:

1. Aggregate inventory to one row per store, product and week, holding each day's stock count.
2. Aggregate sales by store, product, day and quantity, as low stock depends on the line's quantity.
3. Join each sales row to its weekly stock row, look up its day, and aggregate by week.

The stock side is unique on the join key, so duplicates and recounts cause no fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, get, when

from tillstock.fact.metrics import (
    STOCK_LEVELS,
    STOCK_MEASURES,
    percent_of_week,
    sales_sums,
    with_sales_metrics,
)
from tillstock.functions.measures import (
    as_double,
    clip_lower,
    safe_divide,
    total,
    cast_decimals_to_double,
)
from tillstock.operators.week_grid import (
    WEEK_POSITION_COLUMNS,
    WeekGrid,
    count_days_with_value,
)
from tillstock.schemas import FACT_KEY, STORE_PRODUCT_KEY, WEEK_KEY

STORE_PRODUCT_WEEK_KEY = ("prod_key", "store_key", "week_start")


def weekly_fact(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table with one row per week, store and product that has sales.

    Stock metrics are null for weeks without inventory rows. ``scope`` lists additional grouping
    columns present in both feeds, such as the delivery date.
    """
    grid = WeekGrid(calendar)
    return aggregate_weekly_fact(
        _join_weekly_stock(sales, inventory, grid, scope), grid, scope
    )


def low_stock_value_impact(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the low-stock sales value not covered by the day's stock, per week, store and product.

    The fact table's potential impact subtracts a quantity from an amount. Here stock is first
    valued at each line's unit price, so the result is monetary. Negative stock is treated as zero.
    """
    purchases = sales.where("sales_qty > 0 AND sales_amt > 0")
    on_hand = get("on_hand_by_day", "day_no")
    qty = col("line_qty")
    amount = col("sales_amt")
    return (
        _join_weekly_stock(purchases, inventory, WeekGrid(calendar))
        .where(on_hand < qty)
        .groupBy(*FACT_KEY)
        .agg(
            F.sum("priced_lines").alias("low_lines"),
            total(amount).alias("low_sales_amt"),
            F.sum(clip_lower(on_hand, 0) * amount / qty).alias("stock_on_hand_amt"),
        )
        .withColumn("impact_amt", col("low_sales_amt") - col("stock_on_hand_amt"))
    )


def _join_weekly_stock(
    sales: DataFrame, inventory: DataFrame, grid: WeekGrid, scope: Sequence[str] = ()
) -> DataFrame:
    """Left-join aggregated sales to weekly stock.

    The join is keyed on the week's start date, while the surrounding aggregations use its number.
    Sharing a partitioning would save two small shuffles, but prevent adaptive execution from
    splitting a skewed store-product key with many distinct sale quantities.
    """
    join_keys = [*STORE_PRODUCT_WEEK_KEY, *scope]
    weekly_stock = (
        select_stock_counts(inventory, grid, scope)
        .groupBy(*join_keys, *WEEK_KEY)
        .agg(*weekly_stock_aggregates(grid))
    )
    daily_sales = grid.place(
        aggregate_sales_by_quantity(sales, [*scope, "trans_dt"]), "trans_dt"
    )
    return daily_sales.join(weekly_stock.drop(*WEEK_KEY), join_keys, "left")


def aggregate_sales_by_quantity(
    sales: DataFrame, day_columns: Sequence[str]
) -> DataFrame:
    """Aggregate sales lines by store, product, ``day_columns`` and ``line_qty``."""
    grouped = sales.groupBy(
        *STORE_PRODUCT_KEY, *day_columns, as_double("sales_qty").alias("line_qty")
    )
    return grouped.agg(*sales_sums(), count("sales_amt").alias("priced_lines"))


def select_stock_counts(
    inventory: DataFrame, grid: WeekGrid, scope: Sequence[str] = ()
) -> DataFrame:
    """Select the columns the fact table needs from inventory rows that can join to a sale."""
    with_weeks = grid.place_listed(inventory.dropna(subset=STORE_PRODUCT_KEY))
    return cast_decimals_to_double(
        with_weeks.select(
            *scope, *STORE_PRODUCT_KEY, *WEEK_POSITION_COLUMNS, *STOCK_MEASURES
        )
    )


def weekly_stock_aggregates(grid: WeekGrid) -> list[Column]:
    """Return weekly aggregates over ``select_stock_counts``. Recounted days use their maxima."""
    on_hand, on_order, flags = (
        grid.per_day(F.max, col(name)) for name in STOCK_MEASURES
    )
    last_day = F.max("day_no")
    return [
        on_hand.alias("on_hand_by_day"),
        flags.alias("flag_by_day"),
        get(on_hand, last_day).alias("inventory_on_hand_qty"),
        get(on_order, last_day).alias("inventory_on_order_qty"),
        when(last_day.isNotNull(), count_days_with_value(flags, 1))
        .cast("bigint")
        .alias("out_days"),
    ]


def aggregate_weekly_fact(
    joined_df: DataFrame, grid: WeekGrid, scope: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows from ``aggregate_sales_by_quantity`` output joined to weekly stock."""
    on_hand = get("on_hand_by_day", "day_no")
    is_low_stock = on_hand < col("line_qty")
    is_out_of_stock = get("flag_by_day", "day_no") == 1
    weekly_totals = joined_df.groupBy(*scope, *FACT_KEY).agg(
        *sales_sums(),
        *(F.max(name).alias(name) for name in (*STOCK_LEVELS, "out_days")),
        count_days_with_value(grid.per_day(bool_or, is_low_stock), True)
        .cast("bigint")
        .alias("low_days"),
        total(
            col("sales_amt") - col("priced_lines") * on_hand, where=is_low_stock
        ).alias("low_amt"),
        total("sales_amt", where=is_out_of_stock).alias("out_amt"),
    )
    out_days = col("out_days")
    low_days = col("low_days")
    has_stock_data = out_days.isNotNull()
    return with_sales_metrics(weekly_totals).select(
        *scope,
        *FACT_KEY,
        "total_sales_qty",
        "total_sales_amt",
        "avg_sales_price",
        *STOCK_LEVELS,
        "total_weekly_cost",
        percent_of_week(out_days).alias("out_of_stock_pct"),
        (out_days + low_days).alias("total_low_stock_impact"),
        when(has_stock_data, col("low_amt")).alias("potential_low_stock_impact"),
        when(has_stock_data, col("out_amt")).alias("no_stock_impact"),
        when(has_stock_data, low_days).alias("low_stock_instances"),
        out_days.alias("no_stock_instances"),
        safe_divide("inventory_on_hand_qty", "sales_qty").alias("weeks_on_hand_supply"),
    )
