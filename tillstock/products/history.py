"""Product version history, point-in-time attributes and successor chains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, max_by, struct, when

from tillstock.functions.measures import (
    MULTIPLICATION_SCALE,
    zero_if_null,
    sum_counts,
    total,
    cast_decimals_to_double,
)
from tillstock.operators.graph import resolve_chains
from tillstock.operators.joins import as_of_join
from tillstock.operators.periods import build_snapshot_sequence, with_periods
from tillstock.schemas import PRODUCT_SNAPSHOTS_SCHEMA, PRODUCT_VALUES, WEEK_KEY


def build_product_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 product history from full nightly snapshots.

    A version ends when an attribute changes or the product is missing from a snapshot.
    ``valid_to`` is the first snapshot date after the version (exclusive), or null if it is current.
    """
    product_window = Window.partitionBy("prod_key").orderBy("snapshot_dt")
    attributes = struct(*PRODUCT_VALUES)
    is_consecutive = (
        lag("next_snapshot_dt").over(product_window).eqNullSafe(col("snapshot_dt"))
    )
    is_unchanged = lag(attributes).over(product_window).eqNullSafe(attributes)
    versions = (
        snapshots.select(*PRODUCT_SNAPSHOTS_SCHEMA)
        .distinct()
        .join(build_snapshot_sequence(snapshots, "snapshot_dt"), "snapshot_dt")
        .withColumn("is_new", ~(is_consecutive & is_unchanged))
        .withColumn("version_no", count_if("is_new").over(product_window).cast("int"))
        .groupBy("prod_key", "version_no", *PRODUCT_VALUES)
        .agg(
            F.min("snapshot_dt").alias("valid_from"),
            max_by("next_snapshot_dt", "snapshot_dt").alias("valid_to"),
        )
        .select("prod_key", "version_no", "valid_from", "valid_to", *PRODUCT_VALUES)
    )
    return cast_decimals_to_double(versions)


def compute_category_sales_as_of(
    sales: DataFrame, snapshots: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate weekly sales using each product's category and list price as of the sale date."""
    daily_sales = sales.groupBy("prod_key", col("trans_dt").alias("cal_dt")).agg(
        count("*").alias("lines"),
        total("sales_amt").alias("amount"),
        total("sales_qty").alias("units"),
    )
    product_attributes = snapshots.select(
        "prod_key", col("snapshot_dt").alias("cal_dt"), "category_name", "list_price"
    ).distinct()
    return (
        with_periods(
            as_of_join(daily_sales, product_attributes, ["prod_key"], "cal_dt"),
            calendar,
        )
        .groupBy(*WEEK_KEY, "category_name")
        .agg(
            sum_counts("lines").alias("line_count"),
            total("amount").alias("revenue"),
            total(col("units") * col("list_price"), places=MULTIPLICATION_SCALE).alias(
                "list_value"
            ),
        )
    )


def compute_product_successor_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each product's final successor, its own revenue and its product line's revenue.

    A product whose successor chain leads into a cycle is treated as its own product line.
    """
    edges = products.select("prod_key", "replaced_by_key").toDF("node", "successor")
    chains = resolve_chains(edges).withColumnRenamed("node", "prod_key")
    product_revenue = sales.groupBy("prod_key").agg(total("sales_amt").alias("revenue"))
    is_resolved = col("ended")
    members = chains.join(product_revenue, "prod_key", "left").select(
        "prod_key",
        when(is_resolved, col("target"))
        .otherwise(col("prod_key"))
        .alias("final_prod_key"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("in_loop"),
        zero_if_null("revenue").alias("own_revenue"),
    )
    # Aggregate and join back to avoid a skewed window: one line may contain many of the products.
    line_revenue = members.groupBy("final_prod_key").agg(
        total("own_revenue").alias("line_revenue")
    )
    return members.join(line_revenue, "final_prod_key").select(
        *members.columns, "line_revenue"
    )
