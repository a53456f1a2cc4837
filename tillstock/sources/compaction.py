"""Small-file compaction for Parquet data read from ``part=<label>`` partition directories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, regexp_extract, struct

from tillstock.operators.joins import broadcast_if_small

MAX_FILE_ROWS = 1_000_000


def _files(df: DataFrame) -> DataFrame:
    """Return each ``file`` with its ``part`` and ``file_rows``, without reading data columns."""
    grouped_by_file = df.groupBy(col("_metadata.file_path").alias("file"))
    partition = regexp_extract("file", r"/part=([^/]*)/[^/]*$", 1)
    return grouped_by_file.agg(count("*").alias("file_rows")).withColumn(
        "part", partition
    )


def find_fragmented_partitions(df: DataFrame, max_file_rows: int) -> list[str]:
    """Return partitions with an oversized file or at least twice the minimum number of files."""
    min_file_count = ceil(F.sum("file_rows") / max_file_rows)
    is_fragmented = (count("*") >= 2 * min_file_count) | (
        F.max("file_rows") > max_file_rows
    )
    partitions = _files(df).groupBy("part").agg(is_fragmented.alias("is_fragmented"))
    return sorted(row.part for row in partitions.where("is_fragmented").collect())


def repartition_for_compaction(df: DataFrame, max_file_rows: int) -> DataFrame:
    """Add ``part`` and repartition so that all rows of an output file go to the same task.

    Rows are numbered across a partition's files and split into chunks of ``max_file_rows``, so a
    large partition is spread over many tasks.
    """
    cumulative_rows = F.sum("file_rows").over(
        Window.partitionBy("part").orderBy("file")
    )
    file_offsets = _files(df).withColumn(
        "file_start", cumulative_rows - col("file_rows")
    )
    metadata_columns = col("_metadata.file_path").alias("file"), col(
        "_metadata.row_index"
    )
    with_metadata = df.select(struct("*").alias("row"), *metadata_columns)
    output_file_index = floor((col("file_start") + col("row_index")) / max_file_rows)
    repartitioned = with_metadata.join(
        broadcast_if_small(file_offsets), "file"
    ).repartition("part", output_file_index)
    return repartitioned.select("row.*", "part")
