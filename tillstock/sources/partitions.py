"""Overwrite selected partitions of a Parquet dataset in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from tillstock.sources.filesystem import SUCCESS_MARKER, Location


def write_partitions(
    df: DataFrame, root: str, partition_col: str, values: Sequence[str], **options: str
) -> None:
    """Overwrite ``<root>/<partition_col>=<value>`` for each value, leaving other paths intact.

    Dynamic partition overwrite only replaces partitions that receive rows, so empty ones are
    written separately afterwards. Each partition gets its own success marker.
    """
    row_counts = Observation()
    observed_df = df.observe(
        row_counts, *(count_if(col(partition_col) == v).alias(v) for v in values)
    )
    writer = observed_df.write.options(partitionOverwriteMode="dynamic", **options)
    writer.parquet(root, mode="overwrite", partitionBy=partition_col)
    for value in values:
        partition_dir = Location(df.sparkSession, f"{root}/{partition_col}={value}")
        if row_counts.get[value]:
            (partition_dir / SUCCESS_MARKER).write_text("")
        else:
            df.drop(partition_col).limit(0).write.options(**options).parquet(
                partition_dir.path, "overwrite"
            )
