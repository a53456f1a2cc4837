"""Estimate each store's effect on stockouts, controlling for its product mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillstock.operators.joins import broadcast_if_small
from tillstock.operators.shelf_days import stock_days
from tillstock.schemas import STORE_PRODUCT_KEY
from tillstock.sources.scratch import stage


def fit_store_stockout_effects(inventory: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit stockout days as product rate times store factor, using alternating updates.

    A factor of 1 is average. Store-product rows are shuffled by product once, and every iteration
    reuses that shuffle, broadcasting only the factors. Each iteration references the previous one
    once, so the query plan grows linearly.
    """
    store_products = stage(
        stock_days(inventory)
        .where("out_of_stock_flg IN (0, 1)")
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(count("*").alias("days"), F.sum("out_of_stock_flg").alias("outs")),
        "shelves",
    )
    store_effects = (
        store_products.select("store_key")
        .distinct()
        .withColumn("store_factor", lit(1.0))
    )
    store_count = store_effects.count()

    by_product = store_products.repartition("prod_key")
    product_window = Window.partitionBy("prod_key")
    product_rate = F.sum("outs").over(product_window) / F.sum(
        col("days") * col("store_factor")
    ).over(product_window)
    expected_stockout_days = F.sum(col("days") * col("rate"))
    aggregates = [
        F.sum("days").alias("stock_days"),
        F.sum("outs").alias("out_days"),
        expected_stockout_days.alias("expected_out_days"),
        ((F.sum("outs") + 1) / (expected_stockout_days + 1)).alias("store_factor"),
    ]
    for _ in range(iterations):
        factors = broadcast_if_small(
            store_effects.select("store_key", "store_factor"), store_count
        )
        rates_df = by_product.join(factors, "store_key").withColumn(
            "rate", product_rate
        )
        store_effects = rates_df.groupBy("store_key").agg(*aggregates)
    return store_effects
