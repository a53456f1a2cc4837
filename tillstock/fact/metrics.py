"""Weekly metrics computed from a single feed or from the weekly totals of both feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnull,
    rank,
    spark_partition_id,
)

from tillstock.functions.measures import (
    as_double,
    round_measure,
    exact_sum,
    safe_divide,
    cast_decimals_to_double,
)
from tillstock.operators.joins import null_safe_join
from tillstock.operators.periods import with_periods
from tillstock.operators.shelf_days import store_product_window
from tillstock.schemas import (
    FACT_KEY,
    SALE_COLUMNS,
    STORE_PRODUCT_DAY_KEY,
    STOCK_COLUMNS,
    WEEK_KEY,
)

# Sales and inventory columns used to compute the metrics.
SALES_MEASURES = ("sales_qty", "sales_amt", "sales_cost", "ship_cost")
STOCK_LEVELS = ("inventory_on_hand_qty", "inventory_on_order_qty")
STOCK_MEASURES = (*STOCK_LEVELS, "out_of_stock_flg")

SALES_METRICS = (
    "total_sales_qty",
    "total_sales_amt",
    "avg_sales_price",
    "total_weekly_cost",
)

DAYS_PER_WEEK = 7


def sales_sums() -> list[Column]:
    """Return a sum per sales measure, keeping its name so partial sums can be re-aggregated."""
    return [exact_sum(name).alias(name) for name in SALES_MEASURES]


def with_sales_metrics(totals: DataFrame) -> DataFrame:
    """Add the ``SALES_METRICS`` columns to rows aggregated with ``sales_sums``."""
    return totals.withColumns(
        {
            "total_sales_qty": col("sales_qty"),
            "total_sales_amt": col("sales_amt"),
            "avg_sales_price": safe_divide("sales_amt", "sales_qty"),
            # Null for a store that never reports shipping costs: an unknown cost is not 0.
            "total_weekly_cost": round_measure(col("sales_cost") + col("ship_cost")),
        }
    )


def percent_of_week(days: Column | str) -> Column:
    """Return ``days`` as a percentage of seven, regardless of how many days have data."""
    return 100 * as_double(days) / DAYS_PER_WEEK


def _insert_week_columns(columns: list[str], date_column: str) -> list[str]:
    index = columns.index(date_column) + 1
    return [*columns[:index], *WEEK_KEY, *columns[index:]]


def sales_enriched(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return every sale line with its fiscal year and week."""
    columns = _insert_week_columns(list(SALE_COLUMNS), "trans_dt")
    return cast_decimals_to_double(
        with_periods(sales, calendar, "trans_dt").select(*columns)
    )


def inventory_enriched(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return every stock row with its fiscal year and week."""
    columns = _insert_week_columns(list(STOCK_COLUMNS), "cal_dt")
    return cast_decimals_to_double(with_periods(inventory, calendar).select(*columns))


def weekly_sums(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum the sales measures per week, store and product. Null keys form their own groups."""
    return (
        with_periods(sales, calendar, "trans_dt").groupBy(*FACT_KEY).agg(*sales_sums())
    )


def weekly_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return quantity, amount, average price and cost per week, store and product."""
    return with_sales_metrics(weekly_sums(sales, calendar)).select(
        *FACT_KEY, *SALES_METRICS
    )


def weekly_goods_cost(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return cost of goods excluding shipping per fact key, with total and null-cost line counts."""
    return (
        with_periods(sales, calendar, "trans_dt")
        .groupBy(*FACT_KEY)
        .agg(
            exact_sum("sales_cost").alias("goods_cost"),
            count("*").alias("line_count"),
            count_if(isnull("sales_cost")).alias("uncosted_lines"),
        )
    )


def end_of_week_stock(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the latest stock rows for each week, store and product, including ties.

    Each input partition first keeps only its latest rows per key. Most fall on the last day of the
    week and need no further check. The rest are semi-joined to the keys whose latest date is
    earlier. Spark can split that join when ties skew a key, which it cannot do for a global rank.
    """
    week_end = F.max("cal_dt").over(Window.partitionBy(*WEEK_KEY))
    calendar_days = calendar.dropna(subset=WEEK_KEY).withColumn("week_end", week_end)
    stock = cast_decimals_to_double(
        inventory.dropna(subset=STORE_PRODUCT_DAY_KEY).select(
            *STORE_PRODUCT_DAY_KEY, *STOCK_LEVELS
        )
    )
    stock = with_periods(stock, calendar_days, periods=(*WEEK_KEY, "week_end"))
    rank_window = store_product_window(*WEEK_KEY, "reader").orderBy(desc("cal_dt"))
    candidates = (
        stock.withColumn("reader", spark_partition_id())
        .withColumn("rank_no", rank().over(rank_window))
        .where("rank_no = 1")
    )
    is_last_day = col("cal_dt").eqNullSafe(col("week_end"))
    latest_dates = stock.groupBy(*FACT_KEY, "week_end").agg(
        F.max("cal_dt").alias("cal_dt")
    )
    midweek_dates = latest_dates.where(~is_last_day)
    # A null-safe join pushes no filter into the candidates, so both branches reuse one shuffle.
    midweek_stock = null_safe_join(
        candidates.where(~is_last_day), midweek_dates, STORE_PRODUCT_DAY_KEY, "semi"
    )
    closing_stock = candidates.where(is_last_day).unionByName(midweek_stock)
    return closing_stock.select(*FACT_KEY, "cal_dt", *STOCK_LEVELS)


def closing_levels(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each fact key's distinct closing on-hand quantities, with row counts in ``sharing``."""
    grouped = end_of_week_stock(inventory, calendar).groupBy(
        *FACT_KEY, "inventory_on_hand_qty"
    )
    return grouped.agg(count("*").alias("sharing"))


def store_in_stock_percent(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return flagged stock rows as a percentage of seven days: time out of stock, despite the name."""
    return (
        with_periods(inventory, calendar)
        .groupBy(*FACT_KEY)
        .agg(percent_of_week(F.sum("out_of_stock_flg")).alias("store_in_stock_percent"))
    )


def weeks_of_supply(on_hand: Column, row_count: Column) -> Column:
    """Divide closing stock by the week's ``sales_qty``, counted once per row at that stock level."""
    return safe_divide(on_hand, row_count * col("sales_qty"))


def weeks_on_hand_supply(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return weeks of supply for each distinct closing stock level at the week's sales rate."""
    on_hand = col("inventory_on_hand_qty")
    supply = weeks_of_supply(on_hand, col("sharing"))
    return (
        closing_levels(inventory, calendar)
        .join(weekly_sums(sales, calendar), list(FACT_KEY))
        .select(*FACT_KEY, on_hand, supply.alias("weeks_on_hand_supply"))
    )
