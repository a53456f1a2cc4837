"""Completeness checks for missing and late-arriving feed data."""

from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    when,
)

from tillstock.fact.metrics import DAYS_PER_WEEK
from tillstock.functions.measures import zero_if_null, sum_counts, total
from tillstock.landing.arrivals import DEADLINE
from tillstock.operators.periods import combine_date_time, inner_join_calendar
from tillstock.operators.shelf_days import union_feeds
from tillstock.operators.week_grid import WeekGrid, count_days_with_value, sum_over_days
from tillstock.schemas import FACT_KEY, STORE_PRODUCT_KEY, WEEK_KEY

# Each day's rows are due in the following nightly load.
MAX_ON_TIME_DELAY_DAYS = 1

_STORE_FEED_KEY = ("feed", "store_key")


def _get_feed_rows_in_calendar(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    feed_rows = inner_join_calendar(union_feeds(sales, inventory), calendar, periods=())
    return feed_rows.withColumn(
        "feed", when(col("is_stock"), "inventory").otherwise("sales")
    )


def weekly_coverage_gaps(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find store-product weeks with only stock rows, only sales, or missing stock days."""
    grid = WeekGrid(calendar)
    is_stock = col("is_stock")
    weekly_coverage = (
        grid.place_listed(
            union_feeds(sales, inventory).dropna(subset=STORE_PRODUCT_KEY)
        )
        .groupBy(*FACT_KEY)
        .agg(
            count_if(~is_stock).alias("line_count"),
            grid.per_day(count_if, ~is_stock).alias("lines"),
            grid.per_day(bool_or, is_stock).alias("counted"),
        )
    )
    stock_day_count = count_days_with_value(col("counted"), True).cast("bigint")
    unmatched_lines = sum_over_days(
        lambda line_count, has_stock: when(~has_stock, line_count), "lines", "counted"
    )
    gap_kind = (
        when(col("line_count") == 0, "no_sales")
        .when(stock_day_count == 0, "no_stock")
        .when(stock_day_count < DAYS_PER_WEEK, "partial_week")
    )
    return weekly_coverage.where(gap_kind.isNotNull()).select(
        *FACT_KEY,
        gap_kind.alias("gap_kind"),
        "line_count",
        stock_day_count.alias("stock_dates"),
        zero_if_null(unmatched_lines).cast("bigint").alias("unmatched_lines"),
    )


def store_feed_gaps(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find date ranges with no rows between two reported dates, per feed and store."""
    feed_rows = _get_feed_rows_in_calendar(sales, inventory, calendar).dropna(
        subset="store_key"
    )
    reported_dates = feed_rows.select(*_STORE_FEED_KEY, "cal_dt").distinct()
    next_date = lead("cal_dt").over(
        Window.partitionBy(*_STORE_FEED_KEY).orderBy("cal_dt")
    )
    return reported_dates.select(
        *_STORE_FEED_KEY,
        date_add("cal_dt", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "cal_dt") - 1).alias("gap_days"),
    ).where("gap_days > 0")


def late_arrival_profile(
    sales: DataFrame, inventory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Summarize the delay in days between event date and load date, per feed and store.

    The 99th percentile is exact, computed from a histogram with one row per day of delay.
    """
    histogram = (
        _get_feed_rows_in_calendar(sales, inventory, calendar)
        .groupBy(*_STORE_FEED_KEY, datediff("loaded_at", "cal_dt").alias("delay"))
        .count()
    )
    delay = col("delay")
    window = Window.partitionBy(*_STORE_FEED_KEY)
    cumulative_count = F.sum("count").over(window.orderBy(delay))
    total_count = F.sum("count").over(window)
    return (
        histogram.withColumn("covers_99", 100 * cumulative_count >= 99 * total_count)
        .groupBy(*_STORE_FEED_KEY)
        .agg(
            sum_counts("count").alias("row_count"),
            sum_counts("count", where=delay > MAX_ON_TIME_DELAY_DAYS).alias(
                "late_rows"
            ),
            F.min(when(col("covers_99"), delay)).alias("p99_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def weekly_sales_restatements(
    sales: DataFrame, calendar: DataFrame, deadline: time = DEADLINE
) -> DataFrame:
    """Find weekly totals restated since their first publication, the night after the week ends."""
    publication_date = date_add(F.max("cal_dt").over(Window.partitionBy(*WEEK_KEY)), 1)
    schedule = calendar.withColumn(
        "published_at", combine_date_time(publication_date, deadline)
    )
    is_on_time = col("loaded_at") <= col("published_at")
    return (
        inner_join_calendar(sales, schedule, "trans_dt", (*WEEK_KEY, "published_at"))
        .groupBy(*FACT_KEY)
        .agg(
            when(bool_or(is_on_time), "revised")
            .otherwise("added")
            .alias("change_kind"),
            count_if(~is_on_time).alias("late_lines"),
            total("sales_qty", where=is_on_time).alias("first_qty"),
            total("sales_amt", where=is_on_time).alias("first_amt"),
            total("sales_qty").alias("final_qty"),
            total("sales_amt").alias("final_amt"),
            F.max("loaded_at").cast("date").alias("settled_dt"),
        )
        .where("late_lines > 0")
    )
