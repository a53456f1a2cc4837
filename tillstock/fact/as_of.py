"""Point-in-time snapshots of the weekly fact for several run dates, from one pass over the feeds.

A completed week is identical in every later run. Each week is therefore computed once in full,
plus once for each run date that truncates it, rather than once per run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, least, lit, when

from tillstock.fact.weekly import weekly_fact
from tillstock.operators.periods import with_periods
from tillstock.schemas import WEEK_KEY
from tillstock.sources.warehouse import filter_through_date


def facts_as_of(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Build the fact for each ``run_date`` from the rows dated on or before it."""
    run_literals = [lit(run_date) for run_date in sorted(set(run_dates))]
    calendar_days = calendar.withColumn(
        "week_end", F.max("cal_dt").over(Window.partitionBy(*WEEK_KEY))
    )

    def get_cutoff_date(run_date: Column) -> Column:
        """Cap the run date at ``week_end``. Dates missing from the calendar use the run date."""
        return least(run_date, col("week_end"))

    def explode_by_cutoff(df: DataFrame, date_column: str) -> DataFrame:
        cutoffs = [
            when(col(date_column) <= run, get_cutoff_date(run)) for run in run_literals
        ]
        filtered = filter_through_date(df, date_column, max(run_dates))
        return (
            with_periods(filtered, calendar_days, date_column, ["week_end"])
            .withColumn("seen_through", explode(array_distinct(array(*cutoffs))))
            .dropna(subset="seen_through")
        )

    feeds = explode_by_cutoff(sales, "trans_dt"), explode_by_cutoff(inventory, "cal_dt")
    week_ends = calendar_days.where("cal_dt = week_end").select(*WEEK_KEY, "week_end")
    return (
        weekly_fact(*feeds, calendar, scope=["seen_through"])
        .join(week_ends, list(WEEK_KEY), "left")
        .withColumn("run_date", explode(array(*run_literals)))
        .where(col("seen_through") == get_cutoff_date(col("run_date")))
        .drop("seen_through", "week_end")
    )
