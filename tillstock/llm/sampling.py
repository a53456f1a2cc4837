"""Deterministic sampling and fold assignment, based only on row ids for reproducibility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, xxhash64

_HASH_RANGE = 1 << 62


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    A null ``doc_id`` belongs to every fold.
    """
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return coalesce(remainder == fold, lit(True))


def hash_sample(df: DataFrame, key: str, sample_size: int, row_count: int) -> DataFrame:
    """Return up to ``sample_size`` of ``row_count`` rows with the lowest key hashes, in hash order.

    The input is pre-filtered to about twice the sample size, so that each task does not send a
    full sample to the single task that applies the global limit.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    fraction = min(1.0, (2 * sample_size + 100) / max(row_count, 1))
    return (
        df.where(key_hash <= int(fraction * _HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(sample_size)
    )
