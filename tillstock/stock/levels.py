"""Inventory levels and valuation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    lead,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from tillstock.functions.measures import (
    MULTIPLICATION_SCALE,
    as_double,
    round_measure,
    exact_sum,
    latest_value,
    zero_if_null,
    safe_divide,
)
from tillstock.operators.joins import as_of_join
from tillstock.operators.periods import inner_join_calendar
from tillstock.operators.shelf_days import (
    store_product_window,
    join_daily_sales_and_stock,
    ordered_store_product_window,
    stock_days,
)
from tillstock.operators.week_grid import WeekGrid
from tillstock.schemas import FACT_KEY, STORE_PRODUCT_KEY
from tillstock.sources.warehouse import filter_through_date


def get_closing_stock(inventory_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return the last stock date and its maximum on-hand quantity per week and store-product.

    Only weeks in the fiscal calendar are included.
    """
    grid = WeekGrid(calendar_df)
    daily_on_hand = grid.per_day(F.max, as_double("inventory_on_hand_qty"))
    return (
        grid.place_listed(inventory_df)
        .groupBy(*FACT_KEY)
        .agg(
            F.max("cal_dt").alias("stock_dt"),
            get(daily_on_hand, F.max("day_no")).alias("inventory_on_hand_qty"),
        )
    )


def inventory_gap_fill(inventory_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Forward-fill stock over the calendar from each store-product's first count to its last."""
    valid_df = inner_join_calendar(
        inventory_df.dropna(subset="inventory_on_hand_qty"), calendar_df
    )
    days_to_next = datediff(
        lead("cal_dt").over(ordered_store_product_window()), "cal_dt"
    )
    filled_df = (
        stock_days(valid_df)
        .withColumn("holes", zero_if_null(days_to_next - 1))
        .withColumn("age", explode(sequence(lit(0), "holes")))
        .withColumns({"counted_dt": col("cal_dt"), "cal_dt": date_add("cal_dt", "age")})
    )
    return inner_join_calendar(filled_df, calendar_df, periods=()).select(
        *STORE_PRODUCT_KEY,
        "cal_dt",
        "inventory_on_hand_qty",
        "counted_dt",
        (col("age") > 0).alias("is_filled"),
    )


def week_end_stock_value(
    sales_df: DataFrame, inventory_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Value weekly closing stock at each store-product's last selling price, however old."""
    prices_df = (
        sales_df.where("sales_qty > 0 AND sales_amt > 0")
        .groupBy(*STORE_PRODUCT_KEY, col("trans_dt").alias("price_dt"))
        .agg(
            safe_divide(exact_sum("sales_amt"), exact_sum("sales_qty")).alias(
                "unit_price"
            )
        )
        .withColumn("stock_dt", col("price_dt"))
    )
    return (
        as_of_join(
            get_closing_stock(inventory_df, calendar_df),
            prices_df,
            STORE_PRODUCT_KEY,
            "stock_dt",
        )
        .select(
            *FACT_KEY, "stock_dt", "inventory_on_hand_qty", "price_dt", "unit_price"
        )
        .withColumn(
            "stock_on_hand_amt", col("inventory_on_hand_qty") * col("unit_price")
        )
    )


def dead_stock(
    sales_df: DataFrame,
    inventory_df: DataFrame,
    products_df: DataFrame,
    run_date: date,
    min_idle_days: int,
) -> DataFrame:
    """Return on-hand stock with no sales for at least ``min_idle_days``, valued at list price.

    A store-product that has never sold counts as idle since its first stock count.
    """
    store_products_df = (
        filter_through_date(inventory_df, "cal_dt", run_date)
        .dropna(subset=STORE_PRODUCT_KEY)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            F.min("cal_dt").alias("first_stock_dt"),
            F.max("cal_dt").alias("stock_dt"),
            as_double(latest_value("inventory_on_hand_qty", "cal_dt")).alias(
                "inventory_on_hand_qty"
            ),
        )
    )
    last_sales_df = (
        filter_through_date(sales_df.where("sales_qty > 0"), "trans_dt", run_date)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(F.max("trans_dt").alias("last_sale_dt"))
    )
    on_hand = col("inventory_on_hand_qty")
    idle_days = datediff(lit(run_date), coalesce("last_sale_dt", "first_stock_dt"))
    return (
        store_products_df.join(last_sales_df, list(STORE_PRODUCT_KEY), "left")
        .where((on_hand > 0) & (idle_days >= min_idle_days))
        .join(products_df.select("prod_key", "list_price"), "prod_key", "left")
        .select(
            *STORE_PRODUCT_KEY,
            "stock_dt",
            on_hand,
            "last_sale_dt",
            idle_days.alias("idle_days"),
            round_measure(on_hand * col("list_price"), MULTIPLICATION_SCALE).alias(
                "list_value"
            ),
        )
    )


def phantom_stock(
    sales_df: DataFrame, inventory_df: DataFrame, run_date: date, threshold: float
) -> DataFrame:
    """Return store-products with recorded stock whose no-sale probability is below ``threshold``.

    Only *stocked days* count: those with a positive on-hand quantity and any sale in the store.
    ``chance`` is the probability of no sales on all such days since the last sale, given the
    store-product's own sales frequency.
    """
    valid_sales_df = sales_df.dropna(subset=STORE_PRODUCT_KEY).where("sales_qty > 0")
    valid_sales_df = filter_through_date(valid_sales_df, "trans_dt", run_date)
    trading_days_df = valid_sales_df.select(
        "store_key", col("trans_dt").alias("cal_dt")
    ).distinct()
    on_hand = col("inventory_on_hand_qty")
    cal_date = col("cal_dt")
    has_sales = col("line_count") > 0
    is_stocked = (on_hand > 0) & col("is_trading")
    count_date = when(on_hand.isNotNull(), cal_date)
    no_sale_probability = F.pow(
        1 - safe_divide("selling_days", "stocked_days"), "silent_days"
    )
    return (
        join_daily_sales_and_stock(
            valid_sales_df, filter_through_date(inventory_df, "cal_dt", run_date)
        )
        .join(
            trading_days_df.withColumn("is_trading", lit(True)),
            ["store_key", "cal_dt"],
            "left",
        )
        .withColumn(
            "last_sale_dt",
            F.max(when(has_sales, cal_date)).over(store_product_window()),
        )
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            F.max(count_date).alias("stock_dt"),
            max_by(on_hand, count_date).alias("inventory_on_hand_qty"),
            F.max("last_sale_dt").alias("last_sale_dt"),
            count_if(is_stocked).alias("stocked_days"),
            count_if(is_stocked & has_sales).alias("selling_days"),
            count_if(is_stocked & (cal_date > col("last_sale_dt"))).alias(
                "silent_days"
            ),
        )
        .withColumn("chance", no_sale_probability)
        .where(
            (least(on_hand, "selling_days", "silent_days") > 0)
            & (col("chance") < threshold)
        )
    )
