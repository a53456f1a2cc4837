"""Product substitution within a category during stockouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    weekday,
    when,
)

from tillstock.functions.measures import zero_if_null, safe_divide, total
from tillstock.operators.joins import aggregate_per_key
from tillstock.operators.shelf_days import join_daily_sales_and_stock, stock_days
from tillstock.products.pricing import EPSILON
from tillstock.schemas import STORE_PRODUCT_KEY

_STORE_CATEGORY_DAY_KEY = ["store_key", "category_name", "cal_dt"]


def substitution_on_stockout(
    sales: DataFrame, inventory: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate each product's extra daily units per out-of-stock product in its store and category.

    Stockouts tend to occur on busy days, when all sales are higher. To control for this, in-stock
    days are compared only within the same store, product, weekday and promotion flag. Each day is
    joined to its category's stockout count, which avoids a pairwise product join.

    Products with no category, or with no variation in stockout count across comparable days, are
    omitted. ``correlation`` is null if the product's sales do not vary across comparable days.
    """
    categories = products.select("prod_key", "category_name").dropna()
    stockouts = stock_days(inventory.where("out_of_stock_flg >= 1")).where(
        "out_of_stock_flg = 1"
    )
    stockout_counts = aggregate_per_key(
        stockouts.join(categories, "prod_key"),
        _STORE_CATEGORY_DAY_KEY,
        count("*").alias("gaps"),
    )
    stratum_stats = (
        join_daily_sales_and_stock(sales, inventory, units=total("sales_qty"))
        .where("out_of_stock_flg = 0")
        .join(categories, "prod_key")
        .join(stockout_counts, _STORE_CATEGORY_DAY_KEY, "left")
        .withColumn("gaps", zero_if_null("gaps"))
        .groupBy(
            *STORE_PRODUCT_KEY, "category_name", weekday("cal_dt"), "promotion_flg"
        )
        .agg(
            count("*").alias("stocked_days"),
            count_if(col("gaps") > 0).alias("gap_days"),
            regr_sxx("units", "gaps").alias("xx"),
            regr_sxy("units", "gaps").alias("xy"),
            regr_syy("units", "gaps").alias("yy"),
        )
    )
    day_count_columns = ("stocked_days", "gap_days")
    sxx = col("xx")
    syy = col("yy")
    return (
        stratum_stats.groupBy("prod_key", "category_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*day_count_columns, "xx", "xy", "yy")
            )
        )
        .where(sxx >= EPSILON)
        .select(
            "prod_key",
            "category_name",
            *day_count_columns,
            safe_divide("xy", sxx).alias("units_per_gap"),
            when(syy >= EPSILON, safe_divide("xy", sqrt(sxx * syy))).alias(
                "correlation"
            ),
        )
    )
