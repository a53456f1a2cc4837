"""Replicate rows according to a count column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from tillstock.operators.partitioning import hash_repartition

COPIES_PER_CHUNK = 20_000


def repeat_rows(
    df: DataFrame, count_column: str, key: Sequence[str], chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 0 in ``copy_no``.

    Copies are split into chunks and repartitioned by ``key`` and chunk, so a row with a billion
    copies is expanded by the whole cluster rather than by one task.
    """
    last_copy_no = col(count_column).cast("bigint") - 1
    chunk_starts = when(last_copy_no >= 0, sequence(lit(0), last_copy_no, lit(chunk)))
    chunks = df.withColumn("chunk_start", explode(chunk_starts))
    chunk_end = least(col("chunk_start") + (chunk - 1), last_copy_no)
    return hash_repartition(chunks, *key, "chunk_start").select(
        *df.columns, explode(sequence("chunk_start", chunk_end)).alias("copy_no")
    )
