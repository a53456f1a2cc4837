"""The weekly fact in its *as-coded* layout, for reports that depend on that layout.

Several metrics have multiple values per week, store and product, one for each flag or closing
stock row, and the layout contains their Cartesian product. Summing it therefore overstates
sales; new reports should read ``tillstock.fact.weekly``.

Each feed is scanned once, with no joins between metrics. Each fact key is aggregated into a
single row with an array per metric, and the arrays are exploded only in the final step.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode_outer,
    isnotnull,
    row_number,
    struct,
    transform,
    when,
)

from tillstock.fact import metrics, pairs
from tillstock.functions.measures import as_double, clip_lower, round_measure, exact_sum
from tillstock.operators.partitioning import hash_repartition
from tillstock.operators.repeat import repeat_rows
from tillstock.operators.shelf_days import store_product_window
from tillstock.schemas import FACT_KEY, WEEK_KEY

# Map each independently exploded column to its source array. The no-stock instance count is the
# same for every element, but its explodes still duplicate the row. An empty array yields one null.
_CLOSING_EXPLODE_COLUMNS = {"held": "closing_rows", "ordered": "closing_rows"}
_OTHER_EXPLODE_COLUMNS = {
    "weeks_on_hand_supply": "supplies",
    "low_stock_flg": "low_flags",
    "impact_low": "low_flags",
    "impact_stock": "stock_flags",
    "paired": "paired_flags",
    "low_stock_instance": "low_flags",
    "instances_low": "low_flags",
    "instances_stock": "stock_flags",
}

# Each combination of closing rows fans out to on the order of a hundred fact rows.
_COMBINATIONS_PER_CHUNK = 200


def rows_per_key(**size_columns: str) -> Column:
    """Return the row count for a fact key, given the columns that hold its array sizes."""
    array_columns = (_CLOSING_EXPLODE_COLUMNS | _OTHER_EXPLODE_COLUMNS).values()
    return math.prod(
        clip_lower(size_columns[name], 1).cast("bigint") for name in array_columns
    )


def weekly_fact_as_coded(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the fact with multiple rows per key. Keys with a null get only the two sales totals."""
    weekly_df = metrics.with_sales_metrics(
        _aggregate_weeks(_pre_aggregate(sales, inventory, calendar))
    )
    has_complete_key = reduce(operator.and_, map(isnotnull, FACT_KEY))
    weekly_metrics = {
        "avg_sales_price": when(has_complete_key, col("avg_sales_price")),
        "total_weekly_cost": when(has_complete_key, col("total_weekly_cost")),
        "store_in_stock_percent": metrics.percent_of_week("flag_sum"),
        "no_stock_instances": pairs.no_stock_instances(),
        "supplies": transform("closing_levels", _weeks_of_supply),
    }
    low_flag = col("low_stock_flg")
    low_impact = when(
        low_flag.isNotNull(), pairs.flagged_impact(low_flag, col("low_amt"))
    )
    total_impact = pairs.total_impact(
        "impact_low", "impact_stock.flag", "impact_stock.flag_rows"
    )
    return _expand_combinations(weekly_df.withColumns(weekly_metrics)).select(
        *FACT_KEY,
        "total_sales_qty",
        "total_sales_amt",
        "avg_sales_price",
        col("held.on_hand").alias("inventory_on_hand_qty"),
        col("ordered.on_order").alias("inventory_on_order_qty"),
        "total_weekly_cost",
        "store_in_stock_percent",
        low_flag,
        low_impact.alias("potential_low_stock_impact"),
        total_impact.alias("total_low_stock_impact"),
        "paired.no_stock_impact",
        col("low_stock_instance").cast("bigint"),
        "no_stock_instances",
        "weeks_on_hand_supply",
    )


def _pre_aggregate(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Pre-aggregate by fact key, out-of-stock flag and distinct closing stock levels.

    Sale lines are grouped under the null flag. Reducing the data with simple aggregates first
    leaves few rows for the slower ``collect_list`` aggregates.
    """
    is_stock = col("is_stock")
    is_closing = col("is_closing")
    last_stock_date = F.max(when(is_stock, col("cal_dt"))).over(
        store_product_window(*WEEK_KEY)
    )
    stock_row_count = when(is_stock, col("copies"))
    return (
        pairs.compare_sales_to_stock(sales, inventory, calendar, metrics.STOCK_MEASURES)
        .withColumn("is_closing", is_stock & (col("cal_dt") == last_stock_date))
        .groupBy(
            *FACT_KEY,
            col("out_of_stock_flg").alias("flag"),
            is_closing,
            when(is_closing, as_double("inventory_on_hand_qty")).alias("on_hand"),
            when(is_closing, as_double("inventory_on_order_qty")).alias("on_order"),
        )
        .agg(
            *metrics.sales_sums(),
            *pairs.low_pair_totals(),
            bool_or(~is_stock).alias("has_sales"),
            F.sum(stock_row_count).alias("stock_rows"),
            bool_or(is_stock & col("day_has_sales")).alias("has_pairs"),
            exact_sum(stock_row_count * col("day_amt")).alias("paired_amt"),
        )
    )


def _aggregate_weeks(pre_aggregated: DataFrame) -> DataFrame:
    """Aggregate to one row of totals and arrays for each fact key with sales."""

    def collect_structs(condition: Column, *fields: str) -> Column:
        return collect_list(when(condition, struct(*fields)))

    # Window functions with the same ordering run in one pass, even if their frames differ.
    flag = col("flag")
    flag_window = store_product_window(*WEEK_KEY, "flag").orderBy("is_closing")
    full_flag_window = flag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flag_totals = {
        "is_first": row_number().over(flag_window) == 1,
        "flag_rows": F.sum("stock_rows").over(full_flag_window),
        "has_pairs": bool_or("has_pairs").over(full_flag_window),
        "no_stock_impact": pairs.flagged_impact(
            flag, round_measure(F.sum("paired_amt").over(full_flag_window))
        ),
    }
    level_window = store_product_window(*WEEK_KEY, "is_closing", "on_hand")
    level_totals = {
        "is_level": col("is_closing")
        & (row_number().over(level_window.orderBy("on_hand")) == 1),
        "sharing": F.sum("stock_rows").over(level_window.orderBy("on_hand")),
    }
    is_first_for_flag = col("is_first")
    stock_flags = collect_structs(
        is_first_for_flag & isnotnull("flag_rows"), "flag", "flag_rows"
    )
    paired_flags = collect_structs(
        is_first_for_flag & col("has_pairs"), "no_stock_impact"
    )
    return (
        pre_aggregated.withColumns(flag_totals | level_totals)
        .groupBy(*FACT_KEY)
        .agg(
            *metrics.sales_sums(),
            bool_or("has_sales").alias("has_sales"),
            exact_sum("low_amt").alias("low_amt"),
            F.sum(flag * col("stock_rows")).alias("flag_sum"),
            F.sum(when(is_first_for_flag, flag)).alias("distinct_flag_sum"),
            pairs.low_flags(bool_or("has_ample"), bool_or("has_low")).alias(
                "low_flags"
            ),
            # Stock flags only apply together with a low-stock flag, so they are null without pairs.
            when(bool_or("has_pairs"), stock_flags).alias("stock_flags"),
            paired_flags.alias("paired_flags"),
            collect_structs(
                col("is_closing"), "on_hand", "on_order", "stock_rows"
            ).alias("closing_rows"),
            collect_structs(col("is_level"), "on_hand", "sharing").alias(
                "closing_levels"
            ),
        )
        .where("has_sales")
    )


def _weeks_of_supply(level: Column) -> Column:
    return metrics.weeks_of_supply(level.on_hand, level.sharing)


def _explode_columns(df: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    for output_column, array_column in column_mapping.items():
        df = df.withColumn(output_column, explode_outer(array_column))
    return df


def _expand_combinations(weekly_df: DataFrame) -> DataFrame:
    """Explode each week's arrays into their Cartesian product.

    To limit skew, closing rows are repartitioned before their quadratic expansion. Duplicates,
    stored as a count until now, are then materialized and also distributed across tasks.
    """
    repeat_count = clip_lower(col("held.stock_rows") * col("ordered.stock_rows"), 1)
    on_hand_df = hash_repartition(
        weekly_df.withColumn("held", explode_outer("closing_rows")), *FACT_KEY, "held"
    )
    combinations = on_hand_df.withColumn("ordered", explode_outer("closing_rows"))
    combinations = combinations.withColumn("copies", repeat_count)
    repeated = repeat_rows(
        combinations,
        "copies",
        [*FACT_KEY, *_CLOSING_EXPLODE_COLUMNS],
        _COMBINATIONS_PER_CHUNK,
    )
    return _explode_columns(repeated, _OTHER_EXPLODE_COLUMNS)
