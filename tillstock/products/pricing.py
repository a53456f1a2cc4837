"""Promotion lift and price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, ln, regr_sxx, regr_sxy, when

from tillstock.fact.metrics import weekly_sums
from tillstock.functions.measures import (
    exact_sum,
    divide_if_positive,
    safe_divide,
    total,
)
from tillstock.operators.shelf_days import join_daily_sales_and_stock
from tillstock.schemas import FACT_KEY, STORE_PRODUCT_KEY

# Price variation and slopes below this threshold are treated as rounding noise.
EPSILON = 1e-6


def promotion_lift(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare each product's mean daily units and margin on in-stock promotion and regular days."""
    measures = {"units": exact_sum("sales_qty"), "margin": exact_sum("sales_mgrn")}
    day_types = {
        "promo": col("promotion_flg") == 1,
        "regular": col("promotion_flg") == 0,
    }
    day_counts = [
        count_if(condition).alias(f"{day_type}_days")
        for day_type, condition in day_types.items()
    ]
    daily_means = [
        safe_divide(total(measure, where=condition), count_if(condition)).alias(
            f"{day_type}_{measure}"
        )
        for measure in measures
        for day_type, condition in day_types.items()
    ]
    return (
        join_daily_sales_and_stock(sales, inventory, **measures)
        .where("out_of_stock_flg = 0")
        .groupBy("prod_key")
        .agg(*day_counts, *daily_means)
        .where("promo_days > 0 AND regular_days > 0")
        .withColumn("lift", divide_if_positive("promo_units", "regular_units"))
    )


def price_elasticity(
    sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Regress log weekly quantity on log price per category, with store-product fixed effects.

    Demeaning within each store-product pair keeps expensive products and small stores from
    confounding the price effect. The demeaned sums come directly from each pair's variance and
    covariance, so no second pass over the data is needed.
    """
    store_product_stats = (
        weekly_sums(sales.where("sales_qty > 0 AND sales_amt > 0"), calendar)
        .dropna(subset=FACT_KEY)
        .withColumns(
            {"x": ln(safe_divide("sales_amt", "sales_qty")), "y": ln("sales_qty")}
        )
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            count("*").alias("points"),
            regr_sxx("y", "x").alias("xx"),
            regr_sxy("y", "x").alias("xy"),
        )
    )
    slope = when(F.sum("xx") >= EPSILON, safe_divide(F.sum("xy"), F.sum("xx")))
    return (
        store_product_stats.join(
            products.select("prod_key", "category_name"), "prod_key", "left"
        )
        .groupBy("category_name")
        .agg(
            F.sum("points").alias("points"),
            when(F.abs(slope) < EPSILON, 0.0).otherwise(slope).alias("elasticity"),
        )
    )
