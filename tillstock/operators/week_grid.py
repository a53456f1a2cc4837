"""Pivot daily measures into one row per week.

Grouping a daily feed by day combines almost nothing map-side, so nearly every row is shuffled.
Grouping it by week, with one aggregate for each day of the week, keeps the same detail in a seventh
of the rows, and lets two feeds be compared day by day after a join at weekly grain.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    row_number,
    size,
    when,
    zip_with,
)

from tillstock.operators.periods import inner_join_calendar, with_periods
from tillstock.schemas import WEEK_KEY

WEEK_POSITION_COLUMNS = (*WEEK_KEY, "week_start", "day_no")

# Builds an expression from the same day's elements of two ``per_day`` arrays.
DayTerm = Callable[[Column, Column], Column]


class WeekGrid:
    """Maps dates to ``WEEK_POSITION_COLUMNS``: the week, its start date and a zero-based ``day_no``.

    ``length`` is the number of days in the longest week. It is computed from the calendar, since
    fiscal weeks may be irregular.
    """

    def __init__(self, calendar: DataFrame):
        days = calendar.select("cal_dt", *WEEK_KEY).dropna()
        longest_week = days.groupBy(*WEEK_KEY).count().orderBy(desc("count")).first()
        self.length = longest_week["count"] if longest_week else 1
        week_window = Window.partitionBy(*WEEK_KEY).orderBy("cal_dt")
        self._days = days.select(
            "*",
            F.min("cal_dt").over(week_window).alias("week_start"),
            (row_number().over(week_window) - 1).alias("day_no"),
        )
        self._is_day = [col("day_no") == day_no for day_no in range(self.length)]

    def place(self, df: DataFrame, date_column: str = "cal_dt") -> DataFrame:
        """Add ``WEEK_POSITION_COLUMNS``, null where the date is null or not in the calendar."""
        return with_periods(df, self._days, date_column, WEEK_POSITION_COLUMNS)

    def place_listed(self, df: DataFrame, date_column: str = "cal_dt") -> DataFrame:
        """Add ``WEEK_POSITION_COLUMNS``, keeping only rows whose date is in the calendar."""
        return inner_join_calendar(df, self._days, date_column, WEEK_POSITION_COLUMNS)

    def per_day(self, agg_func: Callable[[Column], Column], value: Column) -> Column:
        """Aggregate ``value`` into an array with one element per day. Rows must have ``day_no``."""
        return array(*(agg_func(when(is_day, value)) for is_day in self._is_day))

    def on_any_day(self, predicate: DayTerm, left: str, right: str) -> Column:
        """Return whether two ``per_day`` arrays satisfy ``predicate`` on any day; null is false."""
        left_array = col(left)
        right_array = col(right)
        results = (
            predicate(left_array[day_no], right_array[day_no])
            for day_no in range(self.length)
        )
        return greatest(lit(False), *results)


def count_days_with_value(daily_values: Column, value: object) -> Column:
    """Count the elements of a ``per_day`` array that equal ``value``."""
    return size(daily_values) - size(array_remove(daily_values, value))


def sum_over_days(term: DayTerm, left: str, right: str) -> Column:
    """Sum ``term`` over two ``per_day`` arrays, ignoring nulls. Return null if all terms are null."""
    return aggregate(
        zip_with(left, right, term),
        lit(None).cast("double"),
        lambda acc, x: coalesce(acc + x, acc, x),
    )
