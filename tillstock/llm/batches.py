"""Run NumPy code in Spark tasks on Arrow batches of bounded size."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sized
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstock.sources.filesystem import Location
from tillstock.sources.scratch import scratch_folder

BATCH_BYTES = 1 << 19

Columns = Mapping[str, Any] | pa.RecordBatch | pa.Table
Part = TypeVar("Part", bound=Sized)

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was submitted as an archive."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if _PACKAGE.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            archive_path = Location(spark, scratch_folder(spark, "package")) / _ARCHIVE
            archive_path.write_bytes(_zip_sources())
            sc.addPyFile(archive_path.absolute())


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of approximately ``batch_bytes``."""
    return map_stream(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` receives all of a partition's batches to aggregate."""
    to_batch = _make_batch_converter(df, schema)

    def process_partition(batches):
        return map(to_batch, func(_resize_batches(batches, batch_bytes)))

    return df.mapInArrow(process_partition, schema)


def filter_batches(
    df: DataFrame, predicate: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorized ``predicate``, preserving all columns without a shuffle."""
    ship_package(df.sparkSession)

    def filter_partition(batches):
        return (
            batch.filter(pa.array(predicate(batch)))
            for batch in _resize_batches(batches, BATCH_BYTES)
        )

    # Temporarily rename all columns but "text", since a dot would be parsed as a nested field path.
    safe_names = (
        "text" if name == "text" else f"_{i}" for i, name in enumerate(df.columns)
    )
    renamed_df = df.toDF(*safe_names)
    return renamed_df.mapInArrow(filter_partition, renamed_df.schema).toDF(*df.columns)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    to_batch = _make_batch_converter(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(to_batch(func(group)))

    return df.groupBy(key).applyInArrow(process_group, schema)


def fold_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but ``func`` consumes each group as an iterator of batches."""
    to_batch = _make_batch_converter(df, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_batch(func(batches))

    return df.groupBy(key).applyInArrow(process_group, schema)


def _make_batch_converter(
    df: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            [_typed(columns[f.name], f.type) for f in arrow_schema], schema=arrow_schema
        )

    return to_batch


def _typed(values: Any, dtype: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array | pa.ChunkedArray):
        return whole(values).cast(dtype)
    return whole(pa.array(values, dtype))


def _resize_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size in bytes. A single text is never split, regardless of length."""
    for batch in filter(len, batches):
        if "text" in batch.schema.names:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        else:
            sizes = np.full(len(batch), batch.nbytes // len(batch))
        for start, end in chunk_ranges(sizes, batch_bytes):
            yield batch.slice(start, end - start)
    # The Python worker is reused and would otherwise retain freed memory into the next operator.
    release_free_memory()


def release_free_memory() -> None:
    """Return freed memory that this process's allocators still retain to the operating system.

    Arrow has its own memory pool. NumPy uses the C heap, which glibc rarely trims automatically.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total size exceeds ``limit`` by at most the last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def chunk_by_length(parts: Iterable[Part], target_length: int) -> Iterator[list[Part]]:
    """Chunk consecutive parts, yielding each chunk once its total length reaches the target."""
    chunk, total_length = [], 0
    for part in parts:
        chunk.append(part)
        total_length += len(part)
        if total_length >= target_length:
            yield chunk
            chunk, total_length = [], 0
    if chunk:
        yield chunk


def whole(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def to_byte_strings(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert texts to ``bytes`` objects, replacing nulls with empty bytes."""
    return (
        whole(texts)
        .cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
    )
