"""Approximate distinct receipt and product counts from stored, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tillstock.operators.periods import inner_join_calendar
from tillstock.operators.rollups import aggregate_by_level
from tillstock.schemas import MONTH_KEY

# 2^14 registers give a standard error below 1% and use at most 16 KB per sketch.
SKETCH_BITS = 14


def basket_sketches(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count sales lines and build receipt and product sketches per store and month."""
    return (
        inner_join_calendar(
            sales.dropna(subset="store_key"), calendar, "trans_dt", MONTH_KEY
        )
        .groupBy("store_key", *MONTH_KEY)
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("trans_id", SKETCH_BITS).alias("receipt_sketch"),
            hll_sketch_agg("prod_key", SKETCH_BITS).alias("product_sketch"),
        )
    )


def estimate_distinct_baskets(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts by store-month, store, month and overall without rereading sales."""
    levels = {
        "store_month": ("store_key", *MONTH_KEY),
        "store": ["store_key"],
        "month": MONTH_KEY,
        "total": [],
    }
    return aggregate_by_level(
        sketches,
        "group_level",
        levels,
        line_count=F.sum("line_count"),
        receipts=hll_sketch_estimate(hll_union_agg("receipt_sketch")),
        products_sold=hll_sketch_estimate(hll_union_agg("product_sketch")),
    )
