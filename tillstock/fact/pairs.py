"""Metrics over *pairs*: a sale line and a stock row with the same store, product and calendar date.

A pair is *low* if the stock on hand is below the quantity sold, and *ample* otherwise, including
when either is null. Duplicates on either side each form their own pairs, so a join would be
quadratic on a hot key. Pairs are therefore counted without being materialized: both sides are
reduced to their distinct quantities and sorted together, and a running sum gives the number of
stock rows below each quantity sold.

To bound each task's sort, quantities are bucketed into *bands* of width ``BAND_UNITS``. They have
two decimal places, so a band has a bounded number of distinct values. Nearly all fall in the band
around zero. Every other band is compared internally in a separate task, then collapsed to a single
quantity for the day-level comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    nullifzero,
    size,
    when,
)

from tillstock.fact.metrics import sales_sums
from tillstock.functions.measures import as_double, exact_sum, zero_if_null
from tillstock.operators.periods import inner_join_calendar, with_periods
from tillstock.operators.shelf_days import union_feeds, store_product_window
from tillstock.schemas import FACT_KEY, STORE_PRODUCT_KEY, WEEK_KEY

BAND_UNITS = 1024


def compare_sales_to_stock(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return a row for each distinct ``qty`` sold or on hand per store, product and day.

    ``copies`` is the source row count. Sales rows carry their ``low_pairs`` count and ``low_amt``,
    and every row carries the daily totals. Stock rows are also grouped by ``extra_keys``.
    """
    quantities = _distinct_quantities(sales, inventory, calendar, extra_keys)
    # Referencing ``copies`` blocks filter pushdown, so both branches reuse the aggregation's shuffle.
    band = when(col("copies") > 0, zero_if_null(floor(col("qty") / BAND_UNITS + 0.5)))
    outlier_bands = (
        _with_low_pairs(quantities.withColumn("band", band).where("band != 0"), "band")
        .groupBy(*FACT_KEY, "cal_dt", "band", "is_stock", *extra_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("copies", "priced", "low_pairs")),
            *(exact_sum(name).alias(name) for name in ("held", "low_amt")),
            *sales_sums(),
        )
        .withColumn("qty", as_double("band") * BAND_UNITS)
    )
    # Repartition by fact key so the downstream weekly aggregation needs no further shuffle.
    combined = (
        quantities.where(band == 0)
        .unionByName(outlier_bands.drop("band"))
        .repartition(*FACT_KEY)
    )
    day_window = _ascending_qty_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _with_low_pairs(
        combined,
        day_stock_rows=F.sum(_stock_row_count()).over(day_window),
        day_has_sales=bool_or(~col("is_stock")).over(day_window),
        day_amt=F.sum("sales_amt").over(day_window),
    )


def _distinct_quantities(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    extra_keys: Sequence[str],
) -> DataFrame:
    """Aggregate both feeds by fact key, date and quantity.

    Sales with a null key or week cannot form pairs, so they collapse into one row per key.
    """
    combined = with_periods(union_feeds(sales, inventory), calendar)
    is_stock = col("is_stock")
    has_complete_key = least(*map(isnotnull, FACT_KEY))
    qty = as_double(coalesce("sales_qty", "inventory_on_hand_qty"))
    date_and_qty = when(has_complete_key, col("cal_dt")).alias("cal_dt"), when(
        has_complete_key, qty
    ).alias("qty")
    return (
        combined.where(has_complete_key | ~is_stock)
        .groupBy(*FACT_KEY, *date_and_qty, is_stock, *extra_keys)
        .agg(
            count("*").alias("copies"),
            count("sales_amt").alias("priced"),
            *sales_sums(),
        )
        .withColumns(
            {
                "held": _stock_row_count() * col("qty"),
                "low_pairs": lit(0).cast("bigint"),
                "low_amt": lit(None).cast("double"),
            }
        )
    )


def _stock_row_count() -> Column:
    return when(col("is_stock"), col("copies"))


def _ascending_qty_window(*extra_keys: str) -> WindowSpec:
    """Return a window per store, product, day and ``extra_keys``, ordered by quantity.

    Sales sort first on ties, so only strictly lower stock precedes a sale.
    """
    return store_product_window(*WEEK_KEY, "cal_dt", *extra_keys).orderBy(
        asc_nulls_first("qty"), "is_stock"
    )


def _with_low_pairs(
    df: DataFrame, *extra_keys: str, **extra_columns: Column
) -> DataFrame:
    """Accumulate each sale's ``low_pairs`` and ``low_amt`` within its day and ``extra_keys``."""
    running_window = _ascending_qty_window(*extra_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    non_null_count = when(isnotnull("qty"), _stock_row_count())
    running_sums = {
        "rows_below": F.sum(non_null_count).over(running_window),
        "held_below": F.sum("held").over(running_window),
    }
    rows_below = when(~col("is_stock"), col("rows_below"))
    previous_amt = col("low_amt")
    amount = col("sales_amt") * rows_below - col("priced") * col("held_below")
    updated_totals = {
        "low_pairs": col("low_pairs") + zero_if_null(col("copies") * rows_below),
        "low_amt": coalesce(previous_amt + amount, previous_amt, amount),
    }
    return (
        df.withColumns(running_sums | extra_columns)
        .withColumns(updated_totals)
        .drop(*running_sums)
    )


def low_pair_totals() -> list[Column]:
    """Return ``has_ample``, ``has_low`` and ``low_amt`` aggregates for ``compare_sales_to_stock``."""
    pair_count = when(~col("is_stock"), col("copies") * col("day_stock_rows"))
    return [
        bool_or(col("low_pairs") < pair_count).alias("has_ample"),
        bool_or(col("low_pairs") > 0).alias("has_low"),
        exact_sum("low_amt").alias("low_amt"),
    ]


def low_flags(has_ample: Column, has_low: Column) -> Column:
    """Return the distinct low-stock flags of a week's pairs: 0 for ample and 1 for low."""
    flags_if_ample = when(has_low, lit([0, 1])).otherwise(lit([0]))
    return when(has_ample, flags_if_ample).when(has_low, lit([1])).otherwise(array())


def flagged_impact(flag: Column, amount: Column) -> Column:
    """Return ``amount`` when ``flag`` is 1, and 0 otherwise."""
    return when(flag == 1, amount).otherwise(0.0)


def total_impact(low_stock_flag: str, out_of_stock_flag: str, row_count: str) -> Column:
    """Multiply the sum of both flags by the week's stock row count for that out-of-stock flag."""
    return (col(low_stock_flag) + as_double(out_of_stock_flag)) * col(row_count)


def no_stock_instances() -> Column:
    """Sum the out-of-stock flag over a week's combinations of low-stock and out-of-stock flags."""
    return nullifzero(size("low_flags")) * as_double("distinct_flag_sum")


def potential_low_stock_impact(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Sum sales amount minus stock on hand over low pairs, per fact key and low-stock flag."""
    flag = col("low_stock_flg")
    valid_sales = inner_join_calendar(
        sales.dropna(subset=STORE_PRODUCT_KEY), calendar, "trans_dt", periods=()
    )
    return (
        compare_sales_to_stock(valid_sales, inventory, calendar)
        .groupBy(*FACT_KEY)
        .agg(*low_pair_totals())
        .withColumn(
            "low_stock_flg", explode(low_flags(col("has_ample"), col("has_low")))
        )
        .select(
            *FACT_KEY,
            flag,
            flagged_impact(flag, col("low_amt")).alias("potential_low_stock_impact"),
            flag.cast("bigint").alias("low_stock_instance"),
        )
    )
