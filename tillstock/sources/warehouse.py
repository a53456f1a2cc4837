"""Access to the warehouse, a directory with one Parquet file or subdirectory per table."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstock import schemas


@dataclass(frozen=True)
class Warehouse:
    """Typed access to warehouse tables. Explicit schemas avoid a schema inference job per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, schema: Mapping[str, str] | None = None) -> DataFrame:
        """Read a table with the given schema, or infer the schema if none is given."""
        reader = (
            self.spark.read.schema(schemas.to_ddl(schema))
            if schema
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    @property
    def sales(self) -> DataFrame:
        return self.table("pos_sales", schemas.SALES_SCHEMA)

    @property
    def inventory(self) -> DataFrame:
        return self.table("store_inventory", schemas.INVENTORY_SCHEMA)

    @property
    def calendar(self) -> DataFrame:
        return self.table("fiscal_calendar", schemas.CALENDAR_SCHEMA)

    @property
    def stores(self) -> DataFrame:
        return self.table("stores", schemas.STORES_SCHEMA)

    @property
    def products(self) -> DataFrame:
        return self.table("products", schemas.PRODUCTS_SCHEMA)

    @property
    def product_snapshots(self) -> DataFrame:
        return self.table("product_snapshots", schemas.PRODUCT_SNAPSHOTS_SCHEMA)

    @property
    def landing_objects(self) -> DataFrame:
        return self.table("landing_objects", schemas.LANDING_OBJECTS_SCHEMA)

    @property
    def landing_lines(self) -> DataFrame:
        return self.table("landing_lines", schemas.LANDING_LINES_SCHEMA)


def filter_through_date(df: DataFrame, date_col: str, end_date: date) -> DataFrame:
    """Keep rows dated on or before ``end_date``, regardless of load time. Drop null dates."""
    return df.where(col(date_col) <= end_date)


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build the literal from a string, since a ``datetime`` would undergo time zone conversion."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def filter_loaded_between(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep rows with ``loaded_at`` in ``[start, end)``. None leaves that side unbounded."""
    if start is not None:
        df = df.where(col("loaded_at") >= _timestamp_ntz_literal(start))
    if end is not None:
        df = df.where(col("loaded_at") < _timestamp_ntz_literal(end))
    return df


def iter_load_batches(
    df: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield disjoint batches in load order: one before each cutoff, then the remaining rows."""
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        yield filter_loaded_between(df, start, end)
