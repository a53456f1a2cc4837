"""Parquet sink with atomic commits for the incremental and streaming jobs.

A job cannot overwrite files that it is reading, and must not expose partial writes. Each commit
therefore writes the affected partitions to a new directory, then records the active directories
and the job's progress in a small manifest. Until that manifest appears, readers see the
previous snapshot. A table supports only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pmod, trunc, xxhash64

from tillstock.operators.joins import broadcast_if_small, null_safe_join
from tillstock.schemas import STORE_PRODUCT_KEY, to_ddl
from tillstock.sources.compaction import (
    MAX_FILE_ROWS,
    find_fragmented_partitions,
    repartition_for_compaction,
)
from tillstock.sources.filesystem import Location

# An append compacts any partition it writes to that then spans more directories than this.
MAX_FOLDERS = 32

# Spark's placeholder for null in partition directory names.
_NULL_LABEL = "__HIVE_DEFAULT_PARTITION__"


def fiscal_week() -> Column:
    """Return the YYYYWW partition expression for tables with fiscal year and week columns."""
    return col("yr_num").cast("bigint") * 100 + col("wk_num")


def week_start_of(date_col: str) -> Column:
    """Return the Monday on or before a date, to partition tables that do not use the calendar."""
    return trunc(date_col, "week")


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


@dataclass(frozen=True)
class AffectedKeys:
    """A batch's distinct ``keys``, broadcast if small enough, and their ``partitions``."""

    keys: DataFrame
    partitions: Collection[str]

    def among(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, self.keys, self.keys.columns, "semi")

    def apart_from(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, self.keys, self.keys.columns, "anti")


class StoredTable:
    """A table under ``root``, partitioned by the date or numeric expression ``partition_by``.

    Each partition is hashed into ``buckets`` by store and product, to limit write amplification
    for small batches. The bucket count is fixed by the table's first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Column | None = None,
        buckets: int = 1,
    ):
        self.spark = spark
        self._root = Location(spark, root)
        self._made: set[str] = set()
        commits = [
            name for name in (self._root / "commits").names() if name.endswith(".json")
        ]
        self._state = {"version": 0, "folders": [], "progress": {}, "buckets": buckets}
        if commits:
            self._state = json.loads(
                (self._root / f"commits/{commits[-1]}").read_text()
            )
        partition_expr = lit(0) if partition_by is None else partition_by
        self._label = coalesce(partition_expr.cast("string"), lit(_NULL_LABEL))
        self.buckets = self._state.get("buckets", 1)
        if self.buckets > 1:
            bucket = pmod(xxhash64(*STORE_PRODUCT_KEY), lit(self.buckets))
            self._label = concat_ws("_", self._label, bucket)

    @property
    def progress(self) -> Mapping[str, Any]:
        """Progress metadata from the latest commit; empty for a new table."""
        return self._state["progress"]

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` is committed. The writer must record increasing batch IDs."""
        return "batch" in self.progress and batch <= self.progress["batch"]

    def read(
        self, partitions: Collection[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the whole table or selected partitions. A new table uses the schema of ``like``."""
        schema = self._state.get("schema")
        if schema is None and like is None:
            raise FileNotFoundError(f"Nothing has been stored under {self._root.path}")
        partition_filter = None if partitions is None else set(partitions)
        paths = [
            f"{self._root.path}/{folder}"
            for folder in self._state["folders"]
            if partition_filter is None
            or _parse_partition_value(folder) in partition_filter
        ]
        df = self.spark.read.schema(schema or like.schema).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
        return df if paths else df.limit(0)

    def last_written_partitions(self) -> list[str]:
        return [
            _parse_partition_value(folder) for folder in self._state.get("written", ())
        ]

    def touched_by(self, df: DataFrame, key: Sequence[str]) -> AffectedKeys:
        """Return the distinct keys of ``df`` and the partitions that may hold matching rows.

        Matching is null-safe. The key must determine the partition.
        """
        keys_df = df.select(*key).distinct()
        if not self._state["folders"]:
            return AffectedKeys(keys_df, ())
        key_counts = dict(keys_df.groupBy(self._label).count().collect())
        return AffectedKeys(
            broadcast_if_small(keys_df, sum(key_counts.values())), set(key_counts)
        )

    def rows_of(
        self, affected: AffectedKeys, like: DataFrame | None = None
    ) -> DataFrame:
        """Return stored rows matching the affected keys, filtering out the rest on read."""
        return affected.among(self.read(affected.partitions, like))

    def append(self, df: DataFrame, rebalance: bool = False, **progress: Any) -> None:
        """Append rows without modifying existing ones.

        Input in arrival order spans few partitions per task and is written without a shuffle.
        Set ``rebalance`` for shuffled input, so that not every task writes to every partition.
        """
        self._commit(self._labelled(df, rebalance), (), progress=progress)
        dir_counts = Counter(map(_parse_partition_value, self._state["folders"]))
        if fragmented := [
            p for p in self.last_written_partitions() if dir_counts[p] > MAX_FOLDERS
        ]:
            self.compact(partitions=fragmented)

    def overwrite(self, df: DataFrame, **progress: Any) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        all_partitions = set(map(_parse_partition_value, self._state["folders"]))
        self._commit(self._labelled(df), all_partitions, progress=progress)

    def upsert(
        self, changes: DataFrame, key: Sequence[str] | AffectedKeys, **progress: Any
    ) -> None:
        """Insert or replace rows by key. Other rows in their partitions are copied, not shuffled.

        Pass precomputed ``AffectedKeys`` to avoid an extra pass over the changes.
        """
        affected = (
            key if isinstance(key, AffectedKeys) else self.touched_by(changes, key)
        )
        unchanged_df = affected.apart_from(self.read(affected.partitions, like=changes))
        merged_df = self._labelled(changes, rebalance=True).unionByName(
            self._labelled(unchanged_df)
        )
        self._commit(merged_df, affected.partitions, progress=progress)

    def merge(
        self,
        changes: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        **progress: Any,
    ) -> None:
        """Union the changes with stored rows matching their keys, apply ``merge_fn`` and upsert."""
        affected = self.touched_by(changes, key)
        combined_df = self.rows_of(affected, like=changes).unionByName(changes)
        self.upsert(merge_fn(combined_df), affected, **progress)

    def compact(
        self,
        max_file_rows: int = MAX_FILE_ROWS,
        partitions: Collection[str] | None = None,
    ) -> list[str]:
        """Rewrite fragmented partitions into the fewest files and return those partitions.

        Rows and progress metadata are unchanged, so a replayed batch is still detected.
        """
        if not self._state["folders"]:
            return []
        if fragmented := find_fragmented_partitions(
            self.read(partitions), max_file_rows
        ):
            compacted_df = repartition_for_compaction(
                self.read(fragmented), max_file_rows
            )
            self._commit(
                compacted_df,
                set(fragmented),
                max_file_rows,
                written=self._state["written"],
            )
        return fragmented

    def retire(self) -> None:
        """Delete superseded directories written by this instance. Their readers must be done."""
        for folder in self._made.difference(self._state["folders"]):
            (self._root / folder).delete()
            self._made.remove(folder)

    def unused_folders(self) -> list[str]:
        """List directories left by old snapshots and uncommitted writes, for retention cleanup."""
        active_dirs = set(self._state["folders"])
        return [
            f"{self._root.path}/{folder}"
            for version_dir in (self._root / "data").names()
            for folder in self._partition_folders(f"data/{version_dir}")
            if folder not in active_dirs
        ]

    def _labelled(self, df: DataFrame, rebalance: bool = False) -> DataFrame:
        """Add the ``part`` partition column and optionally rebalance on it.

        Rebalancing splits a large partition across tasks and writes a small one as a single file.
        """
        with_partition_df = df.withColumn("part", self._label)
        return (
            with_partition_df.hint("rebalance", "part")
            if rebalance
            else with_partition_df
        )

    def _commit(
        self,
        df: DataFrame,
        replaced_partitions: Collection[str],
        max_file_rows: int = MAX_FILE_ROWS,
        **state: Any,
    ) -> None:
        """Atomically remove ``replaced_partitions`` from the table and add the rows of ``df``."""
        version = self._state["version"] + 1
        version_dir = f"data/{version:010d}-{uuid4().hex}"
        writer = df.write.option("maxRecordsPerFile", max_file_rows)
        writer.parquet(f"{self._root.path}/{version_dir}", partitionBy="part")
        retained_dirs = [
            folder
            for folder in self._state["folders"]
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        written_dirs = self._partition_folders(version_dir)
        self._made.update(written_dirs)
        state = {
            **self._state,
            "version": version,
            "schema": to_ddl(dict(df.drop("part").dtypes)),
            "folders": retained_dirs + written_dirs,
            "written": written_dirs,
            **state,
        }
        (self._root / f"commits/{version:010d}.json").create_atomically(
            json.dumps(state)
        )
        self._state = state

    def _partition_folders(self, version_dir: str) -> list[str]:
        names = (self._root / version_dir).names()
        return [f"{version_dir}/{name}" for name in names if name.startswith("part=")]


def find_stored_tables(spark: SparkSession, folder: str) -> dict[str, StoredTable]:
    """Return the stored tables in a job's directory, keyed by path, for reading or compaction."""
    root = Location(spark, folder)
    candidates = [root, *(root / name for name in root.names())]
    return {
        loc.path: StoredTable(spark, loc.path)
        for loc in candidates
        if (loc / "commits").exists()
    }
