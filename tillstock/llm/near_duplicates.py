"""Near-duplicate document detection, using connected components of similar shingle sets.

1. Documents with identical sets are linked directly and reduced to one representative.
2. LSH banding assigns the representatives to buckets. Each member is compared only with the pivot,
   one text of the bucket's smallest id, which connects a group of close duplicates in linear time.
3. In buckets that still span several components, the members outside the largest are compared
   with all others. Candidates are never capped, yet pairs within a component are never generated.

Each comparison runs a Bayesian test on the signatures, then an exact test on the full sets.

A text that is null or has no words has no shingles and is never linked. Rows with a null
``doc_id`` are never linked either, and are kept. Rows that share an id count as one document,
linked to the matches of any of their texts. Other columns are ignored. Empty input produces empty
output.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from tillstock.llm.batches import map_batches
from tillstock.llm.components import find_connected_components
from tillstock.llm.minhash import VALUE_BYTES, MinHash
from tillstock.llm.ragged import Ragged
from tillstock.llm.text import mix64
from tillstock.llm.verification import MEMBER_KEY, SLICE_LOAD, Verifier, load
from tillstock.operators.joins import broadcast_if_small, aggregate_per_key
from tillstock.sources.scratch import stage, stage_and_count

_SET_DIGEST_COLUMNS = ["set_sum", "set_check"]
_SKETCH_SCHEMA = (
    "doc_id bigint, row_hash bigint, n_shingles bigint, set_sum bigint, set_check bigint, "
    "signature binary"
)
# Small enough for a batch's shingles to stay in the CPU cache across all hash functions.
_SKETCH_BATCH_BYTES = 1 << 18


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), slice_load: int = SLICE_LOAD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    The component id is the smallest id reachable through similar documents, and that document is
    the one kept. ``slice_load`` bounds per-task memory and does not affect the result.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    texts = texts.withColumn("row_hash", xxhash64("doc_id", "text"))
    sketches = stage(_compute_sketches(texts, minhash), "sketches")
    valid = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = [any_value(name).alias(name) for name in ("n_shingles", "signature")]
    key_aggs = [min_by(name, "doc_id").alias(name) for name in MEMBER_KEY]
    unique_sets = stage(
        valid.groupBy(*_SET_DIGEST_COLUMNS).agg(*key_aggs, *sketch_aggs), "sets"
    )
    members = stage(_shared_buckets(unique_sets, minhash), "buckets")
    verifier = Verifier(
        *_select_candidates(members, unique_sets, texts), minhash, slice_load
    )

    pivot_components = find_connected_components(
        verifier.links_within(_group_by_pivot(members))
    )
    exact_matches = valid.select(
        *_SET_DIGEST_COLUMNS, col("doc_id").alias("high")
    ).join(unique_sets, _SET_DIGEST_COLUMNS)
    components = find_connected_components(
        verifier.links_within(
            _find_unresolved_buckets(members, pivot_components, verifier)
        )
        .union(pivot_components.select("component", "doc_id"))
        .union(exact_matches.where("doc_id < high").select("doc_id", "high"))
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        isnull("component").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one full row per group. If several rows have the kept id, take the maximum text."""
    groups = near_duplicate_groups(documents, minhash).where("doc_id IS NOT NULL")
    ids = (
        groups.groupBy("doc_id", "kept")
        .count()
        .where("count > 1 OR NOT kept")
        .drop("count")
    )
    duplicate_ids, repeated_count = stage_and_count(ids, "duplicate_ids", col("kept"))
    rows = documents.select("doc_id", struct("*").alias("row"))
    deduped = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
    if repeated_count:
        repeated = broadcast_if_small(duplicate_ids.where("kept"), repeated_count)
        max_row = max_by("row", coalesce("row.text", lit(""))).alias("row")
        deduped = deduped.union(
            rows.join(repeated, "doc_id", "semi").groupBy("doc_id").agg(max_row)
        )
    return deduped.select("row.*")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each text's signature, and two sums that form a 128-bit digest of its shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles = minhash.shingles(batch["text"])
        signatures = minhash.signatures(shingles)
        offsets = minhash.length * np.arange(len(batch) + 1)
        return {
            **{name: batch[name] for name in MEMBER_KEY},
            "n_shingles": shingles.sizes,
            "set_sum": shingles.sums().view(np.int64),
            "set_check": shingles.holding(mix64(shingles.values)).sums().view(np.int64),
            "signature": Ragged(signatures.ravel(), offsets).to_binary(),
        }

    return map_batches(texts, sketch_batch, _SKETCH_SCHEMA, _SKETCH_BATCH_BYTES)


def _band_hashes(num_bands: int, width: int) -> Column:
    """Hash the index and values of each band of ``width`` signature positions."""
    band_bytes = VALUE_BYTES * width
    bands = [
        substring("signature", i * band_bytes + 1, band_bytes) for i in range(num_bands)
    ]
    return array(*(xxhash64(lit(i), band) for i, band in enumerate(bands)))


def _shared_buckets(unique_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each multi-member bucket, with its size and its ``pivot`` row hash."""
    buckets = posexplode(_band_hashes(minhash.bands, minhash.band_width)).alias(
        "band", "bucket"
    )
    members = unique_sets.select(*MEMBER_KEY, "n_shingles", buckets)
    pivot = min_by("row_hash", "doc_id").alias("pivot")
    size = count("*").alias("size")
    bucket_sizes = members.groupBy("bucket").agg(pivot, size)
    shared = stage_and_count(bucket_sizes.where("size > 1"), "bucket_sizes")
    return members.join(broadcast_if_small(*shared), "bucket")


def _select_candidates(
    members: DataFrame, unique_sets: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the signatures and distinct texts of only the documents that share a bucket."""
    keys, key_count = stage_and_count(
        members.select(*MEMBER_KEY).distinct(), "candidates"
    )
    join_keys = broadcast_if_small(keys, key_count)
    signatures = unique_sets.select(*MEMBER_KEY, "signature").join(
        join_keys, MEMBER_KEY, "semi"
    )
    rows, row_count = stage_and_count(
        texts.join(join_keys, MEMBER_KEY, "semi"), "candidate_texts"
    )
    return stage(signatures, "signatures"), (
        rows.distinct() if row_count > key_count else rows
    )


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Build one bucket per pivot across all bands, with only the pivot marked ``is_open``."""
    deduped = members.select(
        col("pivot").alias("bucket"), *MEMBER_KEY, "n_shingles"
    ).distinct()
    is_pivot = col("row_hash") == col("bucket")
    member_columns = {"band": lit(0), "component": col("doc_id"), "is_open": is_pivot}
    return stage(deduped.withColumns(member_columns), "pivots")


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, verifier: Verifier
) -> DataFrame:
    """Return the buckets whose non-pivot members span several components.

    Members outside the largest component are marked ``is_open``.
    """
    non_pivots = (
        members.where("size > 2 AND row_hash != pivot")
        .join(components, "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
        .drop("pivot", "size")
    )
    component_loads = non_pivots.groupBy("bucket", "component").agg(
        load(lit(True)).alias("load")
    )
    mixed_buckets = aggregate_per_key(
        component_loads,
        ["bucket"],
        F.max(struct("load", "component")).component.alias("largest"),
        (F.sum("load") - F.max("load")).alias("open_load"),
    ).where("open_load > 0")
    marked = non_pivots.join(mixed_buckets, "bucket").select(
        *non_pivots.columns,
        (col("component") != col("largest")).alias("is_open"),
        (col("open_load") > verifier.slice_load).alias("is_crowded"),
    )
    unresolved, oversized_count = stage_and_count(
        marked, "unsettled", col("is_crowded")
    )
    return _prune_large_buckets(unresolved, verifier) if oversized_count else unresolved


def _prune_large_buckets(members: DataFrame, verifier: Verifier) -> DataFrame:
    """Prune oversized buckets in linear time without losing any pair that would pass the test.

    Shared boilerplate puts many otherwise dissimilar documents in one bucket. If too many of a
    document's signature values are unique to it, it cannot have enough matches with any other.
    """
    minhash = verifier.minhash
    signatures = verifier.signatures.join(
        members.where("is_crowded"), MEMBER_KEY, "semi"
    )
    values = signatures.select(
        *MEMBER_KEY, explode(_band_hashes(minhash.length, 1)).alias("value")
    )
    shared = aggregate_per_key(values, ["value"], count("*").alias("holders")).where(
        "holders > 1"
    )
    match_counts = values.join(shared, "value", "semi").groupBy(*MEMBER_KEY).count()
    candidates = match_counts.where(
        col("count") >= minhash.agreements_needed(minhash.length)
    )
    retained = members.where("is_crowded").join(candidates, MEMBER_KEY, "semi")
    return stage(members.where("NOT is_crowded").unionByName(retained), "thinned")
