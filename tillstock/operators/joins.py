"""Join helpers that have no built-in Spark equivalent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    last,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

BROADCAST_BYTES = 64 << 20

_SLOT_BYTES = 8
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def broadcast_if_small(lookup: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a lookup if its measured size fits ``BROADCAST_BYTES``; otherwise return it as is.

    Intended for small DataFrames derived from large ones, whose size the planner overestimates.
    Passing ``row_count`` skips the sizing scan if all columns are fixed-width.
    """
    fixed_row_bytes = _SLOT_BYTES * (2 + len(lookup.columns))
    variable_column_bytes = [
        coalesce(_content_bytes(col(name), dtype), lit(0)).cast("bigint")
        for name, dtype in lookup.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    if variable_column_bytes or row_count is None:
        total_bytes = (
            lookup.agg(F.sum(sum(variable_column_bytes, lit(fixed_row_bytes)))).first()[
                0
            ]
            or 0
        )
    else:
        total_bytes = row_count * fixed_row_bytes
    return broadcast(lookup) if total_bytes <= BROADCAST_BYTES else lookup


def _content_bytes(value: Column, kind: str) -> Column:
    if kind.startswith(("string", "binary")):
        return octet_length(value)
    if kind.startswith("array<") and not kind.removeprefix("array<").startswith(
        _VARIABLE_WIDTH_TYPES
    ):
        return _SLOT_BYTES * array_size(value).cast("bigint")
    return octet_length(to_json(value))


def aggregate_per_key(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row of ``aggregates`` per key, for joining back to data that may be skewed.

    Adaptive query execution splits a skewed partition only if both join sides come directly from
    a shuffle. Wrapping the key in a no-op expression hides the existing partitioning from Spark.
    """
    aggregated_df = df.groupBy(*key).agg(count("*").alias("key_rows"), *aggregates)
    wrapped_keys = {name: when(col("key_rows") > 0, col(name)) for name in key}
    return aggregated_df.withColumns(wrapped_keys).drop("key_rows")


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` with null-safe equality, keeping the key columns of ``left``."""
    right_key_aliases = {name: f"other_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_conditions, how
    ).drop(*right_key_aliases.values())


def as_of_join(
    df: DataFrame, history: DataFrame, key: Sequence[str], moment: str
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key at or before ``moment``.

    Both sides are unioned and sorted, and history values are forward-filled, so the work is
    linear where a range join would pair every row with all earlier ones. Reduce both sides to
    one row per ``key`` and ``moment`` first. Rows with a null in either never match.
    """
    value_columns = [name for name in history.columns if name not in (*key, moment)]
    states = history.dropna(subset=[*key, moment]).select(
        *key, moment, struct(*value_columns).alias("state")
    )
    cumulative_window = (
        Window.partitionBy(*key)
        .orderBy(moment, "is_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(states, allowMissingColumns=True)
        .withColumn("is_asked", isnull("state"))
        .withColumn("found", last("state", ignorenulls=True).over(cumulative_window))
        .where("is_asked")
        .select(*df.columns, "found.*")
    )
