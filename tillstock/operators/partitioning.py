"""Partitioning helpers for stages that cost more than their input size suggests."""

import math

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_repartition(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that explodes them.

    The count is explicit, or adaptive query execution would coalesce the small input into one task.
    """
    return df.repartition(get_shuffle_partitions(df), *columns)


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a multiple of the core count that gives each task at most about ``rows_per_task``.

    Intended for stages that sort or aggregate their rows repeatedly. Spark would size their tasks
    by compressed bytes, and never create more tasks than there are shuffle partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / (rows_per_task * cores)))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle, before parsing its text.

    A highly compressed table has many rows in a few splits. A table with enough splits, which
    includes any large table, is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df
