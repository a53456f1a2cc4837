"""Reporting on conflicting stock counts for the same store, product and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillstock.functions.measures import latest_value, total
from tillstock.operators.periods import inner_join_calendar
from tillstock.schemas import STORE_PRODUCT_DAY_KEY, WEEK_KEY


def recount_corrections(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Summarize conflicting stock counts and their impact on the fact table, per week and store.

    The fact table uses each day's maximum count. ``overstated_qty`` is the difference between that
    and the most recently loaded count, summed over the ``overstated_days``.
    """
    on_hand = "inventory_on_hand_qty"
    daily_counts = (
        inventory.dropna(subset=on_hand)
        .groupBy(*STORE_PRODUCT_DAY_KEY)
        .agg(
            (F.max(on_hand) > F.min(on_hand)).alias("is_conflicting"),
            (F.max(on_hand) - latest_value(on_hand, "loaded_at")).alias("excess"),
        )
    )
    return (
        inner_join_calendar(daily_counts, calendar)
        .groupBy(*WEEK_KEY, "store_key")
        .agg(
            count("*").alias("counted_days"),
            count_if("is_conflicting").alias("conflicting_days"),
            count_if(col("excess") > 0).alias("overstated_days"),
            total("excess").alias("overstated_qty"),
        )
    )
