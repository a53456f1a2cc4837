"""Published outputs: one ``date=YYYYMMDD`` partition per run, exposed as an external table.

Writing a run overwrites only that run's partition. A partition counts as published only once
it has a success marker, so an interrupted run is neither listed nor registered.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, translate

from tillstock.sources.csv_files import (
    MULTILINE_READ_OPTIONS,
    quote_identifier,
    write_csv,
)
from tillstock.sources.filesystem import Location
from tillstock.sources.partitions import write_partitions


def stamp(run_date: date) -> str:
    """Format a run date as YYYYMMDD for file and directory names."""
    return f"{run_date:%Y%m%d}"


def stamp_column(run_date: Column) -> Column:
    """Format a date column as YYYYMMDD strings, matching ``stamp``."""
    return translate(run_date.cast("string"), "-", "")


class DatedOutput(ABC):
    """An output partitioned by run date. A run's ID is its YYYYMMDD ``stamp``."""

    file_format: str
    read_options: Mapping[str, str]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def write(self, df: DataFrame, run_id: str) -> None:
        """Publish one run."""

    def folder(self, run_id: str) -> str:
        return f"{self.root}/date={run_id}"

    def runs(self) -> list[str]:
        """Return the IDs of fully published runs, oldest first."""
        root = Location(self.spark, self.root)
        return [
            name.removeprefix("date=")
            for name in root.names()
            if re.fullmatch(r"date=[0-9]{8}", name) and (root / name).is_complete()
        ]

    def newest_run(self) -> str:
        if run_ids := self.runs():
            return run_ids[-1]
        raise FileNotFoundError(f"Nothing has been published under {self.root}")

    def read(self, *run_ids: str) -> DataFrame:
        """Read published runs, adding ``run_date`` from their partition directory names.

        An existing ``run_date`` column is renamed to ``source_run_date``.
        """
        if missing := sorted(set(run_ids).difference(self.runs())):
            raise FileNotFoundError(
                f"Not published under {self.root}: {', '.join(missing)}"
            )

        def read_run(run_id: str) -> DataFrame:
            df = _rename_conflicting_column(self._stored(run_id), "run_date")
            return df.withColumn("run_date", lit(int(run_id)))

        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(read_run, run_ids),
        )

    def _stored(self, run_id: str) -> DataFrame:
        return self.spark.read.load(
            self.folder(run_id), self.file_format, **self.read_options
        )

    def register(self, table_name: str) -> None:
        """Register all published runs as one external table, partitioned by ``date``.

        A dimension's own ``date`` column is exposed as ``source_date``.
        """
        # The catalog would resolve a relative path against its own warehouse directory.
        root = Location(self.spark, self.root).absolute()
        if not self.spark.catalog.tableExists(table_name):
            self._create_table(table_name, root)
        property_df = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(?) ('published_from')", [table_name]
        )
        if property_df.first()["value"] != root:
            raise ValueError(f"Table {table_name} exists and does not lie over {root}")
        partition_specs = " ".join(
            f"PARTITION (date = {run_id})" for run_id in self.runs()
        )
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(?) ADD IF NOT EXISTS {partition_specs}",
            [table_name],
        )
        self.spark.catalog.refreshTable(table_name)

    def _create_table(self, table_name: str, root: str) -> None:
        latest_df = self._stored(self.newest_run())
        renamed_df, options = _rename_conflicting_column(latest_df, "date"), dict(
            self.read_options
        )
        if renamed_df.columns != latest_df.columns:
            options |= self._options_for_renamed_columns()
        columns_ddl = ", ".join(
            f"{quote_identifier(name)} {dtype}" for name, dtype in renamed_df.dtypes
        )
        options_ddl = ", ".join(f"'{option}' = :{option}" for option in options)
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({columns_ddl}, date int) USING {self.file_format} "
            f"OPTIONS ({options_ddl}) PARTITIONED BY (date) LOCATION :root "
            "TBLPROPERTIES ('published_from' = :root)",
            {"table": table_name, "root": root, **options},
        )

    def _options_for_renamed_columns(self) -> dict[str, str]:
        raise ValueError(
            f"A column under {self.root} is called 'date', as the partitions are"
        )


class FactOutput(DatedOutput):
    """A fact table published as gzip-compressed Parquet."""

    file_format = "parquet"
    read_options = {"mergeSchema": "false"}

    def write(self, df: DataFrame, run_id: str) -> None:
        df.write.parquet(self.folder(run_id), mode="overwrite", compression="gzip")

    def write_runs(self, df: DataFrame, run_ids: Sequence[str]) -> None:
        """Publish several runs in one pass, partitioning rows by the string column ``run``."""
        dated_df = df.withColumnRenamed("run", "date")
        write_partitions(dated_df, self.root, "date", run_ids, compression="gzip")


class DimensionOutput(DatedOutput):
    """A dimension table of any schema, published as CSV with a header under ``<folder>/<name>``."""

    file_format = "csv"
    read_options = MULTILINE_READ_OPTIONS

    def __init__(self, spark: SparkSession, folder: str, name: str):
        super().__init__(spark, f"{folder}/{name}")

    def write(self, df: DataFrame, run_id: str) -> None:
        write_csv(df, self.folder(run_id))

    def _options_for_renamed_columns(self) -> dict[str, str]:
        """Return options that resolve columns by position and skip header validation."""
        return {"enforceSchema": "true"}


def _rename_conflicting_column(df: DataFrame, name: str) -> DataFrame:
    """Prefix column ``name``, if present, with ``source_`` until the new name is unique."""
    existing_names, new_name = {column.lower() for column in df.columns}, name
    while new_name in existing_names:
        new_name = f"source_{new_name}"
    return df.toDF(
        *(new_name if column.lower() == name else column for column in df.columns)
    )
