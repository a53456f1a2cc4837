"""Ranks and running totals that never sort a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, row_number, spark_partition_id

from tillstock.sources.scratch import stage


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked in ``rank_no``.

    Spark applies the limit map-side, so a skewed group shuffles only a few rows from each task.
    """
    rank_no = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).where(col("rank_no") <= limit)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_column: str
) -> DataFrame:
    """Add a global ``rank_no``, and the ``running`` and ``grand_total`` sums of ``amount_column``.

    ``order_by`` must be a total order. Rows are range-partitioned by it and summed per partition.
    Only the partition totals go through a single task, and are broadcast back as offsets. The
    partitions are materialized, because Spark would sample different bounds for each consumer.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "range_no", spark_partition_id()
    )
    staged_df = stage(partitioned_df, "ranges")
    partition_totals = staged_df.groupBy("range_no").agg(
        count("*").alias("size"), F.sum(amount_column).alias("sum")
    )
    offset_window = Window.orderBy("range_no")
    offsets = partition_totals.select(
        "range_no",
        (F.sum("size").over(offset_window) - col("size")).alias("rows_before"),
        (F.sum("sum").over(offset_window) - col("sum")).alias("amount_before"),
        F.sum("sum").over(Window.partitionBy()).alias("grand_total"),
    )
    cumulative_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return staged_df.join(broadcast(offsets), "range_no").select(
        *df.columns,
        (col("rows_before") + row_number().over(cumulative_window)).alias("rank_no"),
        (col("amount_before") + F.sum(amount_column).over(cumulative_window)).alias(
            "running"
        ),
        "grand_total",
    )
