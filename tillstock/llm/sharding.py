"""Shard a corpus with best-fit-decreasing bin packing, keeping each group in a single shard.

Groups of the same size are interchangeable, so the packing is planned on a histogram of group
sizes, and Spark maps each group to its placement in that plan. Sizes are rounded up to
``SIZE_BITS`` significant bits. This overestimates a group's size by at most 0.013% and limits the
histogram to 8,192 entries per doubling of size, regardless of the number of groups. Texts are read
once and never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from tillstock.llm.batches import map_batches
from tillstock.llm.best_fit import Placement, best_fit_decreasing, pack_into_bins
from tillstock.llm.ragged import sizes_to_offsets
from tillstock.operators.joins import null_safe_join, aggregate_per_key
from tillstock.operators.partitioning import get_shuffle_partitions
from tillstock.operators.repeat import repeat_rows
from tillstock.sources.scratch import stage

# Storage overhead per record for the length prefix.
RECORD_BYTES = 8
SIZE_BITS = 14

_SALTS_PER_PARTITION = 4
_RECORD_COLUMNS = ["doc_id", "size", "text_crc32"]


def assign_shards(
    documents: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, and zero-based ``shard`` and ``slot``.

    Pass either ``capacity``, the shard size in bytes, to keep the shard count low, or ``shards``,
    the maximum shard count, to use roughly the smallest capacity that fits. Rows with the same
    value in the ``group`` column share a shard, and an oversized group gets its own shard.

    A null text or group is treated as empty. Every row gets a slot within its shard, including
    duplicates and rows with a null id. Ties are broken by hash, so the result does not depend on
    row order. Other columns are ignored, and empty input yields no rows.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    digest = unhex(sha2(coalesce(col(group).cast("string"), lit("")), 256))
    records_df = stage(
        documents.select(*_record_columns(), digest.alias("digest")), "records"
    )
    sizes_df = records_df.groupBy("digest").agg(F.sum("size").alias("size"))
    groups_df = stage(
        sizes_df.withColumn("size", _round_up_size(col("size"))), "groups"
    )
    histogram = dict(groups_df.groupBy("size").count().collect())
    plan = (
        pack_into_bins(histogram, shards)
        if shards
        else best_fit_decreasing(histogram, capacity)
    )
    assigned_df = _apply_shard_plan(
        _number_rows_per_key(groups_df, "size", ["digest"], lit(1), "rank"), plan
    )
    # Salting cannot separate exact duplicates, so collapse them to a row count to assign slots.
    sharded_df = stage(
        records_df.join(assigned_df, "digest")
        .groupBy(*_RECORD_COLUMNS, "shard")
        .count(),
        "sharded",
    )
    first_slots_df = _number_rows_per_key(
        sharded_df, "shard", _RECORD_COLUMNS, col("count"), "slot"
    )
    slot = (col("slot") + col("copy_no")).alias("slot")
    return repeat_rows(first_slots_df, "count", _RECORD_COLUMNS).select(
        *_RECORD_COLUMNS, "shard", slot
    )


def write_shards(
    documents: DataFrame, assignment_df: DataFrame, output_dir: str
) -> None:
    """Write full rows in slot order as Parquet under a new ``output_dir/shard=N``.

    Any existing ``shard`` column in ``documents`` is replaced.
    """
    slots_df = aggregate_per_key(
        assignment_df, _RECORD_COLUMNS, F.min(struct("shard", "slot")).alias("place")
    )
    content_df = documents.drop("shard").select(
        *_record_columns(), struct("*").alias("row")
    )
    joined_df = null_safe_join(content_df, slots_df, _RECORD_COLUMNS).select(
        "row", "place.*"
    )
    sorted_df = joined_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select("row.*", "shard").write.parquet(output_dir, partitionBy="shard")


def _record_columns() -> list[Column]:
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = octet_length(text_bytes).cast("bigint") + RECORD_BYTES
    return [col("doc_id"), size.alias("size"), crc32(text_bytes).alias("text_crc32")]


def _round_up_size(size: Column) -> Column:
    dropped_bits = greatest(length(F.bin(size)) - SIZE_BITS, lit(0))
    return size + pmod(-size, F.pow(2, dropped_bits).cast("bigint"))


def _number_rows_per_key(
    df: DataFrame, key: str, id_cols: list[str], span: Column, output_col: str
) -> DataFrame:
    """Number each key's distinct rows from 0, reserving ``span`` consecutive numbers per row.

    Keys are salted across all tasks, and only the per-salt counts are brought together per key.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    row_hash = pmod(xxhash64(*id_cols), lit(1 << 32))
    # Salts are ranges of the hash used for ordering, so the salt count does not affect the result.
    salted_df = df.withColumn("salt", shiftright(row_hash * num_salts, 32))
    salt_totals_df = salted_df.groupBy(key, "salt").agg(F.sum(span).alias("span"))
    salt_offset = F.sum("span").over(Window.partitionBy(key).orderBy("salt")) - col(
        "span"
    )
    offsets_df = salt_totals_df.select(key, "salt", salt_offset.alias("before"))
    running_total = F.sum(span).over(
        Window.partitionBy(key, "salt").orderBy(row_hash, *id_cols)
    )
    row_number = col("before") + running_total - span
    return salted_df.join(offsets_df, [key, "salt"]).select(
        *df.columns, row_number.alias(output_col)
    )


def _apply_shard_plan(groups_df: DataFrame, plan: list[Placement]) -> DataFrame:
    """Look up each group's shard in the plan by its ``size`` and its ``rank`` within that size."""
    sizes, group_counts, shards = np.array(plan, np.int64).reshape(-1, 3).T
    broadcast_plan = groups_df.sparkSession.sparkContext.broadcast(
        (-sizes, sizes_to_offsets(group_counts), shards)
    )

    def assign_batch(batch: pa.RecordBatch) -> dict:
        negated_sizes, offsets, shard_by_step = broadcast_plan.value
        first_step = np.searchsorted(negated_sizes, -batch["size"].to_numpy())
        step = (
            np.searchsorted(
                offsets, offsets[first_step] + batch["rank"].to_numpy(), "right"
            )
            - 1
        )
        return {"digest": batch["digest"], "shard": shard_by_step[step]}

    return map_batches(groups_df, assign_batch, "digest binary, shard int")
