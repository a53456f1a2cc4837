"""Incrementally maintained token totals by source, language and tokenizer.

A ledger stores signed entries: an insert adds a document's count, a delete reverses it, and an
update does both. Totals are additive, so each batch is applied as a delta without a recount.
Commits are idempotent: a batch is stored atomically with its id, and known ids are skipped.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillstock.llm.batches import to_byte_strings, map_batches
from tillstock.llm.ragged import Ragged
from tillstock.llm.segments import ENCODING_BATCH_BYTES
from tillstock.llm.text import WORD_BYTES, Texts
from tillstock.operators.joins import null_safe_join
from tillstock.sources.scratch import stage
from tillstock.sources.stored_table import StoredTable

ROLLUP_KEY = ("source", "lang", "tokenizer")

_MEASURE_COLUMNS = ("n_docs", "n_tokens")
_COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)


def split_words(texts: pa.Array) -> Ragged:
    """Tokenize on whitespace, returning each token's start offset."""
    return Texts(to_byte_strings(texts)).spans(WORD_BYTES).starts


def count_tokens(
    documents: DataFrame, tokenizers: Mapping[str, Callable[[pa.Array], Ragged]]
) -> DataFrame:
    """Return ``doc_id``, the ``ROLLUP_KEY`` columns and ``n_tokens`` per row and tokenizer.

    ``tokenizers`` maps each version name to its ``encode`` function. Texts are counted in full, and
    null or empty texts count as 0. Other nulls are preserved and extra columns are ignored.
    """
    tokenizers_bc = documents.sparkSession.sparkContext.broadcast(dict(tokenizers))

    def count_batch(batch: pa.RecordBatch) -> dict:
        counts = {
            name: encode(batch["text"]).sizes
            for name, encode in tokenizers_bc.value.items()
        }
        row_idx = np.tile(np.arange(len(batch)), len(counts))
        return {
            **{
                name: batch[name].take(row_idx) for name in ("doc_id", "source", "lang")
            },
            "tokenizer": np.repeat(list(counts), len(batch)),
            "n_tokens": np.concatenate(list(counts.values())),
        }

    texts = documents.select("doc_id", "source", "lang", "text")
    return map_batches(texts, count_batch, _COUNTS_SCHEMA, ENCODING_BATCH_BYTES)


class TokenRollup:
    """Ledger and totals tables stored under one folder. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = StoredTable(spark, f"{folder}/ledger")
        self._totals = StoredTable(spark, f"{folder}/totals")
        self._no_entries = (
            spark.read.schema(f"{_COUNTS_SCHEMA}, n_docs bigint").parquet().limit(0)
        )

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per ``ROLLUP_KEY`` in use, including null keys."""
        return self._totals.read(
            like=self._no_entries.select(*ROLLUP_KEY, *_MEASURE_COLUMNS)
        )

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Commit a possibly empty batch and return whether it was new. Batch ids must increase.

        ``counts``, as returned by ``count_tokens``, is upserted by document and tokenizer, which
        can also change a document's source or language. The ``doc_id``s in ``deleted`` are removed
        for all tokenizers before the upsert; unknown ids are ignored. Rows in a batch that share
        an id are summed, and ids are matched null-safely. A null count is treated as 0, and extra
        columns are ignored.
        """
        self._follow_ledger()
        if self._ledger.has_batch(batch_id):
            return False
        entries = (
            self._no_entries
            if counts is None
            else stage(_to_ledger_entries(counts), "counts")
        )
        if self._ledger.progress:
            old = self._superseded(
                entries, self._no_entries if deleted is None else deleted
            )
            entries = entries.unionByName(
                old.withColumns({c: -col(c) for c in _MEASURE_COLUMNS})
            )
        deltas = _sum_ledger_entries(entries, "doc_id", *ROLLUP_KEY)
        self._ledger.append(
            deltas.withColumn("batch", lit(batch_id).cast("bigint")), batch=batch_id
        )
        self._follow_ledger()
        return True

    def _superseded(self, upserts: DataFrame, deleted: DataFrame) -> DataFrame:
        """Return the ledger entries a batch reverses. A small batch leaves the rest untouched."""
        deleted_ids = deleted.select(col("doc_id").cast("bigint"))
        upsert_key = ["doc_id", "tokenizer"]
        affected = self._ledger.touched_by(
            upserts.select("doc_id").union(deleted_ids), ["doc_id"]
        )
        existing = stage(
            _sum_ledger_entries(self._ledger.rows_of(affected), "doc_id", *ROLLUP_KEY),
            "known_counts",
        )
        retained = null_safe_join(existing, deleted_ids, ["doc_id"], "anti")
        replaced = null_safe_join(
            retained, upserts.select(*upsert_key), upsert_key, "semi"
        )
        return null_safe_join(existing, deleted_ids, ["doc_id"], "semi").union(replaced)

    def _follow_ledger(self) -> None:
        """Apply the latest ledger batch to the totals, unless it has already been applied."""
        batch_id = self._ledger.progress.get("batch")
        if batch_id is not None and not self._totals.has_batch(batch_id):
            entries = self._ledger.read().where(col("batch") == batch_id)
            deltas = entries.select(*ROLLUP_KEY, *_MEASURE_COLUMNS)
            self._totals.overwrite(
                _sum_ledger_entries(self.totals().union(deltas), *ROLLUP_KEY),
                batch=batch_id,
            )


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    return counts.select(
        col("doc_id").cast("bigint"),
        *(col(name).cast("string") for name in ROLLUP_KEY),
        coalesce("n_tokens", lit(0)).cast("bigint").alias("n_tokens"),
        lit(1).cast("bigint").alias("n_docs"),
    )


def _sum_ledger_entries(entries: DataFrame, *keys: str) -> DataFrame:
    sums = entries.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    )
    return sums.where("n_docs != 0 OR n_tokens != 0")
