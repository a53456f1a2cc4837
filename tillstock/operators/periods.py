"""Helpers for fiscal periods, always taken from the calendar, and nightly snapshot sequences."""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tillstock.schemas import WEEK_KEY


def _days(calendar: DataFrame, date_column: str, periods: Sequence[str]) -> DataFrame:
    return calendar.select("cal_dt", *periods).withColumnRenamed("cal_dt", date_column)


def with_periods(
    df: DataFrame,
    calendar: DataFrame,
    date_column: str = "cal_dt",
    periods: Sequence[str] = WEEK_KEY,
) -> DataFrame:
    """Add calendar columns; they are null where the date is null or not in the calendar.

    The calendar has one row per day, far below Spark's broadcast threshold, so ``df`` is not
    shuffled.
    """
    return df.join(_days(calendar, date_column, periods), date_column, "left")


def inner_join_calendar(
    df: DataFrame,
    calendar: DataFrame,
    date_column: str = "cal_dt",
    periods: Sequence[str] = WEEK_KEY,
) -> DataFrame:
    """Add calendar columns, keeping only rows whose date is in the calendar."""
    return df.join(_days(calendar, date_column, periods), date_column)


def combine_date_time(day: Column, time_of_day: time) -> Column:
    """Combine a date and a time of day into a timestamp without a time zone."""
    return concat(day.cast("string"), lit(f" {time_of_day}")).cast("timestamp_ntz")


def number_weeks(calendar: DataFrame) -> DataFrame:
    """Return the calendar's weeks with a zero-based ``week_no`` that continues across years."""
    weeks = calendar.agg(sort_array(collect_set(struct(*WEEK_KEY))).alias("weeks"))
    return weeks.select(posexplode("weeks").alias("week_no", "week")).select(
        "week_no", "week.*"
    )


def fill_missing_weeks(
    df: DataFrame, key: Sequence[str], through: int | None = None
) -> DataFrame:
    """Fill gaps in each key's ``week_no`` from its first week to its last, or to ``through``.

    All other columns are treated as measures and set to 0 in the added rows.
    """
    week_no = col("week_no")
    week_offset = col("step")
    end_week = week_no if through is None else lit(through)
    next_week = lead(week_no).over(Window.partitionBy(*key).orderBy(week_no))
    measures = [name for name in df.columns if name not in (*key, "week_no")]
    return (
        df.withColumn("last_step", coalesce(next_week - 1, end_week) - week_no)
        .withColumn("step", explode(sequence(lit(0), "last_step")))
        .select(
            *key,
            (week_no + week_offset).alias("week_no"),
            *(
                when(week_offset == 0, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def build_snapshot_sequence(df: DataFrame, snapshot_column: str) -> DataFrame:
    """Return each distinct value of a nightly snapshot column, paired with the next value.

    The result has the columns ``<snapshot_column>``, ``next_<snapshot_column>`` and ``is_first``.
    It grows by one row a day regardless of the size of ``df``, and derives from a single aggregate
    row, so Spark broadcasts it.
    """
    position = col("place")
    return (
        df.select(snapshot_column)
        .distinct()
        .agg(sort_array(collect_list(snapshot_column)).alias("nights"))
        .select("nights", posexplode("nights").alias("place", snapshot_column))
        .select(
            snapshot_column,
            get("nights", position + 1).alias(f"next_{snapshot_column}"),
            (position == 0).alias("is_first"),
        )
    )
