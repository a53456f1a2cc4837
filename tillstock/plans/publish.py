"""Build the weekly fact table and publish it with dimension snapshots under the run date."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstock.fact.as_coded import weekly_fact_as_coded
from tillstock.fact.as_of import facts_as_of
from tillstock.fact.metrics import SALES_MEASURES, STOCK_MEASURES
from tillstock.fact.weekly import weekly_fact
from tillstock.landing.arrivals import DEADLINE
from tillstock.landing.folder import read_lines
from tillstock.landing.records import FEED_COLUMNS, load_records
from tillstock.operators.periods import combine_date_time
from tillstock.plans.unload import extract
from tillstock.quality.checks import screen_sales
from tillstock.schemas import (
    CALENDAR_SCHEMA,
    INVENTORY_SCHEMA,
    SALES_SCHEMA,
    STORE_PRODUCT_KEY,
    WEEK_KEY,
    to_ddl,
    with_text_keys,
)
from tillstock.session import run_concurrently
from tillstock.sources.csv_files import as_written, read_csv, parse_columns
from tillstock.sources.dated import (
    DatedOutput,
    DimensionOutput,
    FactOutput,
    stamp,
    stamp_column,
)
from tillstock.sources.warehouse import Warehouse, filter_through_date

DIMENSIONS = ("store", "product", "calendar")

# Builds a fact table from the sales, inventory and calendar DataFrames.
FactLayout = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


class Layout(NamedTuple):
    """A fact table builder and the unique name used for its output folder and table."""

    output_name: str
    build: FactLayout


LAYOUTS = {
    "one-row": Layout("fact", weekly_fact),
    "as-coded": Layout("fact_as_coded", weekly_fact_as_coded),
}

_FACT_INPUTS = {
    "sales": {
        name: SALES_SCHEMA[name]
        for name in ("trans_dt", *STORE_PRODUCT_KEY, *SALES_MEASURES)
    },
    "inventory": {
        name: INVENTORY_SCHEMA[name]
        for name in ("cal_dt", *STORE_PRODUCT_KEY, *STOCK_MEASURES)
    },
    "calendar": {name: CALENDAR_SCHEMA[name] for name in ("cal_dt", *WEEK_KEY)},
}


def create_outputs(
    spark: SparkSession, fact_folder: str, dimension_folder: str
) -> dict[str, DatedOutput]:
    """Create the fact output and the three dimension outputs, keyed by name."""
    dimensions = {
        name: DimensionOutput(spark, dimension_folder, name) for name in DIMENSIONS
    }
    return {"fact": FactOutput(spark, fact_folder), **dimensions}


@dataclass(frozen=True)
class LandedFiles:
    """The five CSV input files of a nightly run, keyed by table name.

    Keys are read as strings because a cast would merge ``01`` with ``1`` and lose ``A1``.
    ``null_text`` is the source's null marker. Only files unloaded by this library (``own_unload``)
    are read back with the warehouse's data types.
    """

    spark: SparkSession
    paths: Mapping[str, str]
    own_unload: bool = False
    null_text: str = ""

    def output_rows(self, name: str, layout: FactLayout) -> DataFrame:
        """Return the fact table in the given layout, or a dimension exactly as delivered."""
        if name in DIMENSIONS:
            return self._text(name)
        return layout(
            *(self._typed(table, schema) for table, schema in _FACT_INPUTS.items())
        )

    def _text(self, name: str) -> DataFrame:
        return read_csv(
            self.spark, self.paths[name], name in DIMENSIONS, self.null_text
        )

    def _typed(self, name: str, schema: Mapping[str, str]) -> DataFrame:
        if self.own_unload:
            return parse_columns(self._text(name), schema, as_written)
        return parse_columns(self._text(name), with_text_keys(schema))


class DeliveredFiles(LandedFiles):
    """External files whose sales and inventory parts may have varying headers or malformed rows."""

    def _typed(self, name: str, schema: Mapping[str, str]) -> DataFrame:
        if name not in FEED_COLUMNS:
            return super()._typed(name, schema)
        folder, _, file_name = self.paths[name].rpartition("/")
        return load_records(read_lines(self.spark, folder, [file_name]), name).select(
            *schema
        )


def publish_from_files(
    files: LandedFiles,
    outputs: Mapping[str, DatedOutput],
    run_date: date,
    layout: FactLayout = weekly_fact,
) -> None:
    """Run the main job: build and publish the given outputs from the five landing files."""

    def publish(name: str) -> None:
        outputs[name].write(files.output_rows(name, layout), stamp(run_date))

    run_concurrently(files.spark, [partial(publish, name) for name in outputs])


def publish_from_tables(
    spark: SparkSession,
    sales_path: str,
    inventory_path: str,
    calendar_path: str,
    fact_folder: str,
    run_date: date,
) -> DataFrame:
    """Build the fact table from all rows of three Parquet tables, publish it and read it back."""
    inputs = zip((sales_path, inventory_path, calendar_path), _FACT_INPUTS.values())
    fact = weekly_fact(
        *(spark.read.schema(to_ddl(schema)).parquet(path) for path, schema in inputs)
    )
    output = FactOutput(spark, fact_folder)
    output.write(fact, stamp(run_date))
    return spark.read.schema(fact.schema).parquet(output.folder(stamp(run_date)))


def publish_as_known(
    warehouse: Warehouse, output: FactOutput, run_date: date, screened: bool = False
) -> None:
    """Publish the fact table from rows dated through ``run_date`` and loaded by its deadline.

    If ``screened`` is true, exclude sales that would be quarantined.
    """
    loaded_by_deadline = col("loaded_at") <= combine_date_time(lit(run_date), DEADLINE)
    sales = filter_through_date(warehouse.sales, "trans_dt", run_date).where(
        loaded_by_deadline
    )
    inventory = filter_through_date(warehouse.inventory, "cal_dt", run_date).where(
        loaded_by_deadline
    )
    if screened:
        dimensions = warehouse.calendar, warehouse.stores, warehouse.products
        sales = screen_sales(sales, *dimensions).where("reasons = ''")
    output.write(weekly_fact(sales, inventory, warehouse.calendar), stamp(run_date))


def backfill(
    warehouse: Warehouse, outputs: Mapping[str, DatedOutput], run_dates: Sequence[date]
) -> None:
    """Publish the given outputs directly from the warehouse, as of each run date."""
    runs = sorted({stamp(run_date) for run_date in run_dates})

    def publish(name: str) -> None:
        if name in DIMENSIONS:
            dimension_df = extract(warehouse, name)
            for run in runs:
                outputs[name].write(dimension_df, run)
        else:
            facts = facts_as_of(
                warehouse.sales, warehouse.inventory, warehouse.calendar, run_dates
            )
            facts_by_run = facts.withColumn("run", stamp_column(col("run_date"))).drop(
                "run_date"
            )
            outputs[name].write_runs(facts_by_run, runs)

    run_concurrently(warehouse.spark, [partial(publish, name) for name in outputs])
