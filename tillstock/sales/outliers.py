"""Outlier detection for weekly sales quantities per store and product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline,
    sort_array,
    struct,
    transform,
    when,
)

from tillstock.functions.measures import round_measure, exact_sum, safe_divide
from tillstock.operators.periods import inner_join_calendar
from tillstock.schemas import FACT_KEY, STORE_PRODUCT_KEY

# Quantities have two decimal places; the median and the MAD can each add one when dividing by 2.
_DECIMAL_PLACES = 4


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    lower, upper = (get(sorted_values, (n / 2).cast("int")) for n in (size - 1, size))
    return round_measure((lower + upper) / 2, _DECIMAL_PLACES)


def weekly_sales_outliers(
    sales: DataFrame, calendar: DataFrame, min_weeks: int = 8, max_score: int = 5
) -> DataFrame:
    """Find weeks over ``max_score`` median absolute deviations (MAD) from the store-product median.

    Sales are aggregated to one value per week before each series is collected into an array.
    """

    def subtract_median(quantity: Column) -> Column:
        return round_measure(quantity - col("median_qty"), _DECIMAL_PLACES)

    quantities = col("weeks.total_sales_qty")
    weekly_sales = (
        inner_join_calendar(
            sales.dropna(subset=[*STORE_PRODUCT_KEY, "sales_qty"]), calendar, "trans_dt"
        )
        .groupBy(*FACT_KEY)
        .agg(exact_sum("sales_qty").alias("total_sales_qty"))
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(collect_list(struct("yr_num", "wk_num", "total_sales_qty")).alias("weeks"))
        .where(F.size("weeks") >= min_weeks)
        .withColumn("median_qty", _median(quantities))
        .withColumn(
            "mad_qty",
            _median(transform(quantities, lambda qty: F.abs(subtract_median(qty)))),
        )
        .select(*STORE_PRODUCT_KEY, "median_qty", "mad_qty", inline("weeks"))
    )
    deviation = subtract_median(col("total_sales_qty"))
    mad = col("mad_qty")
    threshold = when(mad > 0, round_measure(max_score * mad, _DECIMAL_PLACES))
    return weekly_sales.where(F.abs(deviation) > threshold).select(
        *FACT_KEY,
        "total_sales_qty",
        "median_qty",
        mad,
        safe_divide(deviation, mad).alias("score")
    )
