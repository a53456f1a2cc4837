"""Unload the warehouse to the landing folder as five dated CSV files with full history to date."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from tillstock.landing.folder import file_name, get_nightly_paths
from tillstock.session import run_concurrently
from tillstock.sources.csv_files import write_csv
from tillstock.sources.dated import stamp
from tillstock.sources.warehouse import Warehouse, filter_through_date

MAX_PIECE_BYTES = 107_772_160

# In unload order: extract name used in file names -> (warehouse table, run date filter column).
EXTRACTS = {
    "inventory": ("store_inventory", "cal_dt"),
    "sales": ("pos_sales", "trans_dt"),
    "store": ("stores", None),
    "product": ("products", None),
    "calendar": ("fiscal_calendar", None),
}


def extract(warehouse: Warehouse, name: str, end_date: date | None = None) -> DataFrame:
    """Read all columns of an extract's source table; ``end_date=None`` skips the date filter."""
    table_name, date_column = EXTRACTS[name]
    df = warehouse.table(table_name)
    return (
        filter_through_date(df, date_column, end_date)
        if date_column and end_date
        else df
    )


def unload(
    warehouse: Warehouse,
    landing_folder: str,
    run_date: date,
    names: Sequence[str] = tuple(EXTRACTS),
    all_dates: bool = False,
    max_piece_bytes: int = MAX_PIECE_BYTES,
    compression: str = "none",
) -> dict[str, int]:
    """Write the extracts, overwriting only this run date's files, and return their row counts."""
    paths = get_nightly_paths(landing_folder, stamp(run_date))

    def write_extract(name: str) -> int:
        df = extract(warehouse, name, None if all_dates else run_date)
        return write_csv(df, paths[name], max_piece_bytes, compression)

    row_counts = run_concurrently(
        warehouse.spark, [partial(write_extract, name) for name in names]
    )
    return dict(zip(names, row_counts))


def build_unload_report(
    spark: SparkSession, row_counts: Mapping[str, int], run_date: date
) -> DataFrame:
    """Convert the row counts returned by ``unload`` to a DataFrame with one row per file."""
    file_structs = [
        struct(
            lit(order).alias("unload_order"),
            lit(name).alias("table_name"),
            lit(file_name(name, stamp(run_date))).alias("file_name"),
            lit(count).cast("bigint").alias("rows_unloaded"),
        )
        for order, (name, count) in enumerate(row_counts.items(), start=1)
    ]
    return spark.tvf.inline(array(*file_structs))
