"""Pack documents into training sequences with balanced compute cost.

With attention masked at document boundaries, the cost of a piece of n tokens is linear in n for
the dense layers and quadratic in n for attention. A full sequence with one long piece therefore
costs more than one with many short pieces, and a training step waits for the slowest sequence.

Documents are hash-partitioned by id into pools of a few megabytes, and each pool is packed
independently, so the result does not depend on input order or partitioning. Rows that share an id
and would overflow a pool are salted individually, even if they are exact duplicates.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    inline,
    lit,
    octet_length,
    pmod,
    substr,
    transform,
    xxhash64,
)

from tillstock.llm.batches import map_groups, whole
from tillstock.llm.byte_pairs import BytePairTokenizer
from tillstock.llm.ragged import Ragged, sizes_to_offsets, ranges
from tillstock.operators.joins import broadcast_if_small
from tillstock.operators.partitioning import get_shuffle_partitions
from tillstock.operators.repeat import repeat_rows
from tillstock.sources.scratch import stage_and_count

POOL_BYTES = 1 << 21

_ROW_BYTES = 16
_SEQUENCE_BITS = 32
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, tokens binary, cost double, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class AttentionCost:
    """Relative compute cost of a piece. Defaults model a causal transformer of hidden size 1,024."""

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def __call__(self, length: int | np.ndarray) -> float | np.ndarray:
        return length * (self.linear + self.quadratic * length)


class Piece(NamedTuple):
    document: int
    start: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer: BytePairTokenizer,
    capacity: int,
    end_id: int,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``tokens``, ``cost`` and ``pieces``.

    ``tokens`` holds at most ``capacity`` token ids as little-endian uint32, without padding.
    ``end_id`` is appended to every document, so null or empty text yields only that id. Each piece
    records its ``start`` in the document and its ``offset`` in the sequence. Unused capacity is
    less than one sequence per pool. All rows are packed, including duplicates and rows with a null
    ``doc_id``; ties are broken by id and text. Other columns are ignored, and empty input produces
    no sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts_df = documents.select(col("doc_id").cast("bigint"), "text")
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_pool(pool: pa.Table) -> dict:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = broadcast_tokenizer.value.encode(pool["text"])
        terminated_ids = Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            sizes_to_offsets(ids.sizes + 1),
        )
        sequences = pack_balanced(terminated_ids.sizes.tolist(), capacity, cost)
        first_id = pool["pool"][0].as_py() << _SEQUENCE_BITS
        return _sequence_columns(
            sequences, first_id, whole(pool["doc_id"]), terminated_ids, cost
        )

    return map_groups(
        _partition_by_pool(texts_df, pool_bytes), "pool", pack_pool, _SEQUENCE_SCHEMA
    )


def _partition_by_pool(texts_df: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign each row a ``pool`` id and repartition by it."""
    hashed_df = texts_df.withColumn(
        "draw", xxhash64(coalesce("doc_id", xxhash64("text")))
    )
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + _ROW_BYTES
    is_skewed = (count("*") > 1) & (F.sum(size) > pool_bytes)
    key_stats_df = hashed_df.groupBy("draw").agg(
        F.sum(size).alias("size"), is_skewed.alias("is_crowded")
    )
    total_bytes, num_skewed_keys = key_stats_df.agg(
        F.sum("size"), count_if("is_crowded")
    ).first()
    if num_skewed_keys:
        hashed_df = _salt_skewed_keys(
            hashed_df, key_stats_df.where("is_crowded").select("draw")
        )
    num_pools = math.ceil((total_bytes or 1) / pool_bytes)
    pooled_df = hashed_df.select(
        "doc_id", "text", pmod("draw", lit(num_pools)).cast("int").alias("pool")
    )
    # Assign pools round-robin; hashing would give some tasks several times as many pools as others.
    return pooled_df.repartitionById(
        min(num_pools, get_shuffle_partitions(pooled_df)), "pool"
    )


def _salt_skewed_keys(hashed_df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Rehash each row of a skewed key. Exact duplicates are counted and salted by copy number."""
    keys_df = broadcast_if_small(*stage_and_count(skewed_keys_df, "crowded_draws"))
    columns = ["doc_id", "text"]
    counts_df = hashed_df.join(keys_df, "draw", "semi").groupBy(*columns).count()
    salted_hash = xxhash64(*columns, "copy_no").alias("draw")
    salted_df = repeat_rows(counts_df, "count", columns).select(*columns, salted_hash)
    return hashed_df.join(keys_df, "draw", "anti").unionByName(salted_df)


def pack_balanced(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[list[Piece]]:
    """Pack documents of the given lengths into the fewest sequences, balancing their cost.

    Long documents first fill whole sequences. The remainders are assigned, longest first, to the
    lowest-cost sequence with enough space. Any that do not fit are then split to fill the gaps.
    """
    full_sequences, remainders = [], []
    for doc_index, length in enumerate(lengths):
        split_at = length - length % capacity
        full_sequences += [
            [Piece(doc_index, start, capacity)]
            for start in range(0, split_at, capacity)
        ]
        if split_at < length:
            remainders.append(Piece(doc_index, split_at, length - split_at))
    num_sequences = math.ceil(sum(piece.length for piece in remainders) / capacity)
    sequences = [[] for _ in range(num_sequences)]
    cost_heap = [(0.0, index, capacity) for index in range(num_sequences)]
    deferred_heap, unplaced = [], []
    for piece in sorted(remainders, key=lambda piece: -piece.length):
        while deferred_heap and -deferred_heap[0][0] >= piece.length:
            heapq.heappush(cost_heap, heapq.heappop(deferred_heap)[1])
        while cost_heap and cost_heap[0][2] < piece.length:
            entry = heapq.heappop(cost_heap)
            heapq.heappush(deferred_heap, (-entry[2], entry))
        if not cost_heap:
            unplaced.append(piece)
            continue
        current_cost, index, free_space = cost_heap[0]
        sequences[index].append(piece)
        heapq.heapreplace(
            cost_heap,
            (current_cost + cost(piece.length), index, free_space - piece.length),
        )
    _fill_gaps(sequences, unplaced, capacity)
    return full_sequences + sequences


def _fill_gaps(
    sequences: list[list[Piece]], pieces: list[Piece], capacity: int
) -> None:
    gaps = [(capacity - sum(piece.length for piece in seq), seq) for seq in sequences]
    largest_gaps = iter(sorted(gaps, key=lambda gap: -gap[0]))
    free_space = 0
    for doc_index, start, length in pieces:
        while length:
            if not free_space:
                free_space, sequence = next(largest_gaps)
            chunk_size = min(free_space, length)
            sequence.append(Piece(doc_index, start, chunk_size))
            start = start + chunk_size
            length = length - chunk_size
            free_space = free_space - chunk_size


def _sequence_columns(
    sequences: list[list[Piece]],
    first_id: int,
    doc_ids: pa.Array,
    ids: Ragged,
    cost: AttentionCost,
) -> dict:
    doc_index, start, length = np.array([piece for seq in sequences for piece in seq]).T
    lengths = Ragged(
        length, sizes_to_offsets(np.array([len(seq) for seq in sequences]))
    )
    piece_offsets = sizes_to_offsets(length)
    pieces = {
        "doc_id": doc_ids.take(doc_index),
        "start": start,
        "length": length,
        "doc_tokens": ids.sizes[doc_index],
        "offset": piece_offsets[:-1] - piece_offsets[lengths.offsets[lengths.owners]],
    }
    tokens = ids.values[ranges(ids.offsets[doc_index] + start, length)].astype(
        "<u4", copy=False
    )
    return {
        "sequence_id": first_id + np.arange(len(sequences)),
        "tokens": Ragged(tokens, piece_offsets[lengths.offsets]).to_binary(),
        "cost": lengths.holding(cost(length)).sums(),
        "pieces": pa.LargeListArray.from_arrays(
            lengths.offsets, pa.record_batch(pieces).to_struct_array()
        ),
    }


def build_piece_manifest(
    sequences_df: DataFrame, with_tokens: bool = False
) -> DataFrame:
    """Explode ``pack_documents`` output to one row per piece, with the CRC-32 of its ``tokens``."""

    def add_piece_tokens(piece: Column) -> Column:
        start_byte = (4 * piece.offset + 1).cast("int")
        num_bytes = (4 * piece.length).cast("int")
        return piece.withField("tokens", substr("tokens", start_byte, num_bytes))

    pieces_df = sequences_df.select(
        "sequence_id", inline(transform("pieces", add_piece_tokens))
    )
    checksum = crc32("tokens").alias("ids_crc32")
    columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return (
        pieces_df.select(*columns, "tokens")
        if with_tokens
        else pieces_df.select(*columns)
    )
