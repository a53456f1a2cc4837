"""Row-level data quality checks: a violation report and quarantine tables for invalid rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from tillstock.functions.measures import sum_counts
from tillstock.operators.joins import broadcast_if_small
from tillstock.operators.periods import with_periods
from tillstock.schemas import SALE_COLUMNS, STORE_PRODUCT_KEY, STORE_PRODUCT_DAY_KEY
from tillstock.sources.partitions import write_partitions
from tillstock.sources.scratch import stage_and_count


def _with_calendar_match(
    df: DataFrame, calendar: DataFrame, date_column: str
) -> DataFrame:
    """Add ``listed_date``, which is null if the row's date is not in the calendar."""
    calendar_dates = calendar.withColumn("listed_date", col("cal_dt"))
    return with_periods(df, calendar_dates, date_column, ["listed_date"])


def _with_dimension_matches(
    df: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``known_store`` and ``known_product``, which are null for unmatched dimension keys."""
    store_keys = stores.select("store_key", lit(True).alias("known_store"))
    product_keys = products.select("prod_key", lit(True).alias("known_product"))
    return df.join(store_keys, "store_key", "left").join(
        product_keys, "prod_key", "left"
    )


def _count_unmatched(key_column: str, match_column: str) -> Column:
    return sum_counts("copies", where=isnotnull(key_column) & isnull(match_column))


def input_quality_report(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
    stores: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Count failing rows per table and check, scanning each table once."""

    def build_report(
        table_name: str,
        grouped: DataFrame,
        date_column: str,
        table_checks: Mapping[str, Column],
    ) -> DataFrame:
        """Weight ``grouped`` rows by ``copies`` and look up keys once per store-product pair."""
        checks = {
            "unlisted_date": _count_unmatched(date_column, "listed_date"),
            **table_checks,
        }
        store_product_counts = (
            _with_calendar_match(grouped, calendar, date_column)
            .groupBy(*STORE_PRODUCT_KEY)
            .agg(
                sum_counts("copies").alias("copies"),
                *(checks[name].alias(name) for name in checks),
            )
        )
        totals = _with_dimension_matches(store_product_counts, stores, products).agg(
            sum_counts("copies").alias("total_rows"),
            _count_unmatched("store_key", "known_store").alias("unknown_store"),
            _count_unmatched("prod_key", "known_product").alias("unknown_product"),
            *(sum_counts(name).alias(name) for name in checks),
        )
        return totals.unpivot("total_rows", None, "check_name", "failed_rows").select(
            lit(table_name).alias("table_name"),
            "check_name",
            "failed_rows",
            "total_rows",
        )

    sales_report = build_report(
        "pos_sales",
        _deduplicate_sales_with_counts(sales),
        "trans_dt",
        _sales_violation_counts(),
    )
    stock_report = build_report(
        "store_inventory",
        _aggregate_daily_stock_checks(inventory),
        "cal_dt",
        _stock_violation_counts(),
    )
    return sales_report.unionByName(stock_report)


def _deduplicate_sales_with_counts(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*SALE_COLUMNS).agg(count("*").alias("copies"))


def _sales_violation_counts() -> dict[str, Column]:
    has_null_key = isnull("store_key") | isnull("prod_key") | isnull("trans_dt")
    has_margin_mismatch = col("sales_mgrn") != col("sales_amt") - col("sales_cost")
    return {
        "null_key": sum_counts("copies", where=has_null_key),
        "margin_mismatch": sum_counts("copies", where=has_margin_mismatch),
        "repeated_row": sum_counts("copies") - count("*"),
    }


def _has_stock_flag_mismatch() -> Column:
    on_hand = col("inventory_on_hand_qty")
    flag = col("out_of_stock_flg")
    return ((flag == 1) & (on_hand > 0)) | ((flag == 0) & (on_hand <= 0))


def _aggregate_daily_stock_checks(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy(*STORE_PRODUCT_DAY_KEY).agg(
        count("*").alias("copies"),
        count_if(col("inventory_on_hand_qty") < 0).alias("negative"),
        count_if(_has_stock_flag_mismatch()).alias("contradicted"),
    )


def _stock_violation_counts() -> dict[str, Column]:
    return {
        "repeated_key": sum_counts("copies") - count("*"),
        "negative_stock": sum_counts("negative"),
        "flag_mismatch": sum_counts("contradicted"),
    }


def screen_sales(
    sales: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the ``reasons`` to exclude each sales line from the fact table (empty if valid)."""
    reasons = concat_ws(
        ",",
        when(isnull("listed_date"), "date"),
        when(isnull("known_store"), "store"),
        when(isnull("known_product"), "product"),
        when(isnull("sales_qty") | isnull("sales_amt"), "measure"),
    )
    with_matches = _with_dimension_matches(
        _with_calendar_match(sales, calendar, "trans_dt"), stores, products
    )
    return with_matches.select(*sales.columns, reasons.alias("reasons"))


def screen_inventory(
    inventory: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the ``reasons`` to exclude each stock row from the fact table (empty if valid).

    A stock count is a ``conflict`` if a different count for the same store, product and date was
    loaded at the same time or later.
    """
    on_hand = col("inventory_on_hand_qty")
    on_order = col("inventory_on_order_qty")
    flag = col("out_of_stock_flg")
    is_superseded = on_hand != col("last_count")
    is_conflicting = on_hand.isNotNull() & (col("loaded_at") <= col("disputed_at"))
    reasons = concat_ws(
        ",",
        when(isnull("listed_date"), "date"),
        when(isnull("known_store"), "store"),
        when(isnull("known_product"), "product"),
        when(on_hand.isNull() | on_order.isNull() | flag.isNull(), "measure"),
        when((on_hand < 0) | (on_order < 0), "negative"),
        when(~flag.isin(0, 1) | _has_stock_flag_mismatch(), "flag"),
        when(is_superseded | is_conflicting, "conflict"),
    )
    with_conflicts = inventory.join(
        _find_conflicting_counts(inventory), list(STORE_PRODUCT_DAY_KEY), "left"
    )
    with_matches = _with_dimension_matches(
        _with_calendar_match(with_conflicts, calendar, "cal_dt"), stores, products
    )
    return with_matches.select(*inventory.columns, reasons.alias("reasons"))


def _find_conflicting_counts(inventory: DataFrame) -> DataFrame:
    """Find store-product days with conflicting stock counts, which are expected to be rare.

    ``last_count`` is the latest count; ``disputed_at`` is when a different count was last loaded.
    """
    on_hand = col("inventory_on_hand_qty")
    stock_counts = inventory.where(on_hand.isNotNull())
    daily_counts = stock_counts.groupBy(*STORE_PRODUCT_DAY_KEY).agg(
        (F.min(on_hand) < F.max(on_hand)).alias("differ"),
        max_by(on_hand, "loaded_at").alias("last_count"),
    )
    latest_counts = broadcast_if_small(
        *stage_and_count(daily_counts.where("differ"), "conflicts")
    )
    superseded_counts = stock_counts.join(
        latest_counts, list(STORE_PRODUCT_DAY_KEY)
    ).where(on_hand != col("last_count"))
    conflicts = superseded_counts.groupBy(*STORE_PRODUCT_DAY_KEY, "last_count").agg(
        F.max("loaded_at").alias("disputed_at")
    )
    return broadcast_if_small(*stage_and_count(conflicts, "conflicts"))


def write_clean_and_quarantine(screened: DataFrame, output_dir: str) -> DataFrame:
    """Write ``verdict=clean`` and ``verdict=quarantine`` anew in one pass; returns the second."""
    verdict = when(col("reasons") == "", "clean").otherwise("quarantine")
    classified = screened.withColumn("verdict", verdict)
    write_partitions(classified, output_dir, "verdict", ["clean", "quarantine"])
    return classified.sparkSession.read.schema(screened.schema).parquet(
        f"{output_dir}/verdict=quarantine"
    )
