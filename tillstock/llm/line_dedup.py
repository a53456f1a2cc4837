"""Cross-document line deduplication, for boilerplate such as menus, footers and licence notes.

A line's *key* is the line lowercased and stripped of surrounding whitespace. A key of at least
``min_chars`` characters that occurs in several documents is kept only in the one with the
smallest id.

Most lines are unique and are never shuffled. The per-task Bloom filters of keys seen once and seen
twice are merged first, and only lines that match the seen-twice filter become candidates for
comparison by SHA-256. That filter is broadcast and capped at ``filter_bytes``; one megabyte covers
about a million repeated keys. Beyond that, false positives increase but the result is unchanged.

Rows that share a ``doc_id`` count as one document, but each produces an output row. Rows with a
null id pass through unchanged. A null text counts as one empty line and stays null. Empty input
produces empty output.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstock.llm.batches import to_byte_strings, fold_groups, map_batches
from tillstock.llm.bloom import BloomFilter, SeenFilters, next_power_of_two
from tillstock.llm.ragged import Ragged, sizes_to_offsets
from tillstock.operators.joins import broadcast_if_small, aggregate_per_key
from tillstock.operators.partitioning import get_shuffle_partitions
from tillstock.sources.scratch import stage

MIN_CHARS = 10
FILTER_BYTES = 32 << 20

# Bloom filter sizing: 16 bits per line, assuming 64 lines per document.
_WORDS_PER_DOCUMENT = 16
_WORDS_PER_SEGMENT = 1 << 21
_FILTER_BATCH_BYTES = 32 << 20
_ROW_KEY = ["doc_id", "text_hash"]


def dedup_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped`` per row."""
    marked = _mark_duplicate_lines(
        documents.select("doc_id", "text"), min_chars, filter_bytes
    )
    return marked.select(
        "row.doc_id",
        _remaining_text().alias("text"),
        coalesce(array_size("lines"), lit(1)).cast("bigint").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
    )


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Remove duplicate lines, keeping all columns and all rows, even those left with no text."""
    marked = _mark_duplicate_lines(documents, min_chars, filter_bytes)
    updated_row = col("row").withField("text", _remaining_text())
    return marked.select(updated_row.alias("row")).select("row.*")


def _remaining_text() -> Column:
    lines, dropped = col("lines"), col("dropped")
    kept_indices = array_except(sequence(lit(0), array_size(lines) - 1), dropped)
    deduped_text = array_join(transform(kept_indices, lambda index: lines[index]), "\n")
    return when(dropped.isNull(), col("row.text")).otherwise(deduped_text)


def _mark_duplicate_lines(
    documents: DataFrame, min_chars: int, filter_bytes: int
) -> DataFrame:
    """Return each ``row`` as a struct, with its ``lines`` and any ``dropped`` line numbers."""
    key_columns = [col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash")]
    texts = documents.select(*key_columns, "text").where("doc_id IS NOT NULL")
    bloom_filter = build_repeated_key_filter(texts, min_chars, filter_bytes)
    candidates = stage(
        suspected_lines(texts, bloom_filter, min_chars), "suspected_lines"
    )
    min_doc_ids = aggregate_per_key(
        candidates, ["digest"], F.min("doc_id").alias("first_holder")
    )
    duplicates = candidates.join(min_doc_ids, "digest").where("doc_id > first_holder")
    drops = duplicates.groupBy(*_ROW_KEY).agg(
        flatten(collect_set("numbers")).alias("dropped")
    )
    rows = documents.select(*key_columns, struct("*").alias("row"))
    marked = rows.join(
        broadcast_if_small(stage(drops, "dropped_lines")), _ROW_KEY, "left"
    )
    return marked.withColumn("lines", split("row.text", "\n"))


def _line_keys(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Map each key of at least ``min_chars`` characters to its line numbers in the text."""
    keys = {}
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            keys.setdefault(key, []).append(line_number)
    return keys


def _hash_keys(keys: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def build_repeated_key_filter(
    texts: DataFrame, min_chars: int, filter_bytes: int
) -> BloomFilter:
    """Build the corpus-wide seen-twice filter. One task merges each segment of its bit array."""
    num_words = next_power_of_two(texts.count() * _WORDS_PER_DOCUMENT)
    num_segments = max(get_shuffle_partitions(texts), num_words // _WORDS_PER_SEGMENT)
    segment_words = -(-num_words // num_segments)

    def build_partial_filters(batch: pa.RecordBatch) -> dict:
        keys = (
            key
            for text in to_byte_strings(batch["text"])
            for key in _line_keys(text, min_chars)
        )
        filters = SeenFilters.of(_hash_keys(keys), num_words)
        segment_ids, counts = np.unique(
            filters.words // segment_words, return_counts=True
        )
        offsets = sizes_to_offsets(counts)
        parts = {
            name: Ragged(words, offsets).to_binary()
            for name, words in vars(filters).items()
        }
        return {"segment": segment_ids, **parts}

    def merge_filters(batches: Iterator[pa.RecordBatch]) -> dict:
        filters = SeenFilters.of(np.empty(0, np.uint64), num_words)
        for batch in batches:
            words = Ragged.from_binary(batch["words"], "i8").values
            once, twice = (
                Ragged.from_binary(batch[n], "u8").values for n in ("once", "twice")
            )
            filters = SeenFilters.merge([filters, SeenFilters(words, once, twice)])
        nonzero = filters.twice != 0
        return {
            "word": filters.words[nonzero],
            "bits": filters.twice[nonzero].view(np.int64),
        }

    schema = "segment bigint, words binary, once binary, twice binary"
    partials = map_batches(
        texts.select("text"), build_partial_filters, schema, _FILTER_BATCH_BYTES
    )
    seen_twice = fold_groups(
        partials, "segment", merge_filters, "word bigint, bits bigint"
    )
    limit = min(num_words, next_power_of_two(filter_bytes // 16 + 1))
    folded = seen_twice.groupBy(col("word") % limit).agg(bit_or("bits")).toArrow()
    words, bits = (column.to_numpy() for column in folded.columns)
    return BloomFilter(
        words, bits.view(np.uint64), min(limit, next_power_of_two(2 * len(words)))
    )


def suspected_lines(
    texts: DataFrame, bloom_filter: BloomFilter, min_chars: int
) -> DataFrame:
    """Return the ``digest`` and line ``numbers`` per document and candidate duplicate key."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def find_candidates(batch: pa.RecordBatch) -> dict:
        lines = [
            (row, key, line_numbers)
            for row, text in enumerate(to_byte_strings(batch["text"]))
            for key, line_numbers in _line_keys(text, min_chars).items()
        ]
        hits = broadcast_filter.value.may_hold(_hash_keys(key for _, key, _ in lines))
        candidates = [lines[index] for index in np.flatnonzero(hits)]
        rows = np.array([row for row, _, _ in candidates], np.int64)
        return {
            **{name: batch[name].take(rows) for name in _ROW_KEY},
            "digest": [hashlib.sha256(key).digest() for _, key, _ in candidates],
            "numbers": [line_numbers for _, _, line_numbers in candidates],
        }

    schema = "doc_id bigint, text_hash bigint, digest binary, numbers array<int>"
    return map_batches(texts, find_candidates, schema)
