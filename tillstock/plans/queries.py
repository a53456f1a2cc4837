"""Entry points that run each batch job in a scratch folder and return its stored output."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstock.defaults import LOAD_CUTOFFS, RUN_DATE
from tillstock.fact import as_coded
from tillstock.functions.measures import cast_decimals_to_double
from tillstock.landing.folder import file_name, get_nightly_paths, write_lines
from tillstock.landing.records import FEED_COLUMNS
from tillstock.plans import published
from tillstock.plans.archive import SalesArchive
from tillstock.plans.catch_up import catch_up, build_nightly_facts
from tillstock.plans.incremental import IncrementalFact
from tillstock.plans.merges import CurrentInventory, ProductDimension
from tillstock.plans.nightly import DeliveredFilesRun, MissingFilesError, NightlyRun
from tillstock.plans.publish import (
    DIMENSIONS,
    LAYOUTS,
    LandedFiles,
    backfill,
    create_outputs,
    publish_as_known,
    publish_from_files,
    publish_from_tables,
)
from tillstock.plans.unload import extract, unload, build_unload_report
from tillstock.schemas import FACT_KEY, INVENTORY_SCHEMA, SALES_SCHEMA
from tillstock.session import run_concurrently
from tillstock.sources.compaction import MAX_FILE_ROWS
from tillstock.sources.csv_files import as_written, read_csv, parse_columns, write_csv
from tillstock.sources.dated import DimensionOutput, FactOutput, stamp
from tillstock.sources.scratch import scratch_folder
from tillstock.sources.warehouse import Warehouse, iter_load_batches

_END_OF_NOVEMBER = date(2020, 11, 30)
_END_OF_YEAR = date(2020, 12, 31)
_DELIVERED_RUN_DATES = tuple(date(2020, 9, day) for day in range(13, 17))
_FORTNIGHTLY_CUTOFFS = tuple(
    datetime(2020, 10, 1) + timedelta(14 * i) for i in range(9)
)


def warehouse_unload(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Unload the five tables to dated CSV files, and report the row count of each."""
    row_counts = unload(
        Warehouse(spark, data_dir), scratch_folder(spark, "landing"), run_date
    )
    return build_unload_report(spark, row_counts, run_date)


def _unload_and_read(
    warehouse: Warehouse, name: str, schema: Mapping[str, str], run_date: date
) -> DataFrame:
    landing = scratch_folder(warehouse.spark, "landing")
    unload(warehouse, landing, run_date, names=[name])
    raw_df = read_csv(
        warehouse.spark, get_nightly_paths(landing, stamp(run_date))[name]
    )
    return cast_decimals_to_double(parse_columns(raw_df, schema, as_written))


def extract_sales(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Unload sales through the run date to CSV, and read all columns back."""
    return _unload_and_read(Warehouse(spark, data_dir), "sales", SALES_SCHEMA, run_date)


def extract_inventory(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Unload inventory through the run date to CSV, and read all columns back."""
    return _unload_and_read(
        Warehouse(spark, data_dir), "inventory", INVENTORY_SCHEMA, run_date
    )


def _publish_and_read_dimension(
    spark: SparkSession, data_dir: str, name: str, run_date: date
) -> DataFrame:
    output = DimensionOutput(spark, scratch_folder(spark, "dimensions"), name)
    output.write(extract(Warehouse(spark, data_dir), name, run_date), stamp(run_date))
    return output.read(stamp(run_date))


def dim_store(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish a dated CSV snapshot of the store dimension, and read it back as reports do."""
    return _publish_and_read_dimension(spark, data_dir, "store", run_date)


def dim_product(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish a dated CSV snapshot of the product dimension, and read it back as reports do."""
    return _publish_and_read_dimension(spark, data_dir, "product", run_date)


def dim_calendar(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish a dated CSV snapshot of the calendar dimension, and read it back as reports do."""
    return _publish_and_read_dimension(spark, data_dir, "calendar", run_date)


def weekly_fact(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build and publish the weekly fact: thirteen metrics, one row per week, store and product."""
    warehouse = Warehouse(spark, data_dir)
    paths = [
        warehouse.path(name)
        for name in ("pos_sales", "store_inventory", "fiscal_calendar")
    ]
    return publish_from_tables(spark, *paths, scratch_folder(spark, "fact"), run_date)


def weekly_fact_as_coded(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the dimensions and the as-coded fact (multiple rows per key) from five CSV files."""
    folder = scratch_folder(spark, "as_coded")
    landing = f"{folder}/landing"
    # Uncompressed, the five files would be larger than the job's shuffle and output combined.
    unload(
        Warehouse(spark, data_dir),
        landing,
        run_date,
        all_dates=True,
        compression="gzip",
    )
    files = LandedFiles(
        spark, get_nightly_paths(landing, stamp(run_date)), own_unload=True
    )
    outputs = create_outputs(spark, f"{folder}/fact", f"{folder}/dimensions")
    publish_from_files(files, outputs, run_date, as_coded.weekly_fact_as_coded)
    return outputs["fact"].read(stamp(run_date)).drop("run_date")


def weekly_fact_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one weekly fact snapshot from the raw files of each nightly delivery."""
    warehouse = Warehouse(spark, data_dir)
    output = FactOutput(spark, scratch_folder(spark, "fact"))
    if runs := catch_up(warehouse.landing_lines, warehouse.calendar, output):
        facts = output.read(*runs)
    else:
        empty_df = build_nightly_facts(
            warehouse.landing_lines, warehouse.calendar, runs
        )
        facts = empty_df.withColumn("run_date", col("run").cast("int")).drop("run")
    return facts.select("run_date", *facts.drop("run_date").columns)


def fact_snapshot_table(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (_END_OF_NOVEMBER, _END_OF_YEAR, RUN_DATE),
    rerun_date: date = _END_OF_YEAR,
) -> DataFrame:
    """Backfill fact snapshots, rerun one of them, and query the table across all runs."""
    warehouse = Warehouse(spark, data_dir)
    output = FactOutput(spark, scratch_folder(spark, "fact"))
    table_name = f"weekly_fact_{uuid4().hex}"
    for dates in (run_dates, [rerun_date]):
        backfill(warehouse, {"fact": output}, dates)
        output.register(table_name)
    return published.compute_totals_by_run(spark.table(table_name))


def nightly_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly job through the fact step, resume it, and summarize the registered tables."""
    folder = scratch_folder(spark, "night")
    pipeline = NightlyRun(
        Warehouse(spark, data_dir),
        f"{folder}/landing",
        f"{folder}/published",
        run_date,
        table_prefix=f"night_{uuid4().hex}_",
    )
    pipeline.run(stop_after="fact")
    pipeline.run()
    return published.summarize_run(spark, pipeline.tables, stamp(run_date))


def _restore_landing(warehouse: Warehouse, landing: str, nights: Sequence[str]) -> None:
    """Restore each night's recorded feed files unchanged, along with the three dimension files."""
    lines = warehouse.landing_lines
    feed_files = [file_name(feed, night) for feed in FEED_COLUMNS for night in nights]
    recorded_files = (
        lines.select("file_name")
        .where(col("file_name").isin(feed_files))
        .distinct()
        .collect()
    )
    write_actions = [
        partial(write_lines, lines, landing, name) for (name,) in recorded_files
    ]
    write_actions += [
        partial(
            write_csv, extract(warehouse, name), get_nightly_paths(landing, night)[name]
        )
        for name in DIMENSIONS
        for night in nights
    ]
    run_concurrently(warehouse.spark, write_actions)


def delivered_files_run(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = _DELIVERED_RUN_DATES
) -> DataFrame:
    """Publish both layouts from delivered files, and report each run's totals or missing files."""
    folder = scratch_folder(spark, "delivered")
    prefix = f"delivered_{uuid4().hex}_"
    folders = f"{folder}/landing", f"{folder}/published"
    _restore_landing(
        Warehouse(spark, data_dir), folders[0], list(map(stamp, run_dates))
    )

    def run_layouts(run_date: date, stop_after: str) -> list[str]:
        try:
            for layout in LAYOUTS:
                DeliveredFilesRun(spark, *folders, run_date, layout, prefix).run(
                    stop_after
                )
        except MissingFilesError as error:
            return error.names
        return []

    def register_and_summarize(run_date: date) -> DataFrame:
        if missing := run_layouts(run_date, "register"):
            notice_columns = map(lit, (int(stamp(run_date)), "none", ",".join(missing)))
            return (
                spark.range(1)
                .select(*notice_columns)
                .toDF("run_date", "output_name", "missing_files")
            )
        output_names = [
            *(layout.output_name for layout in LAYOUTS.values()),
            *DIMENSIONS,
        ]
        tables = {name: f"{prefix}{name}" for name in output_names}
        return published.summarize_run(
            spark, tables, stamp(run_date), published.REPORTED_MEASURES
        )

    # Runs are published concurrently, but only one at a time may create or alter the tables.
    run_concurrently(
        spark, [partial(run_layouts, run_date, "dimensions") for run_date in run_dates]
    )
    measures_ddl = ", ".join(f"{name} double" for name in published.REPORTED_MEASURES)
    schema = f"run_date int, output_name string, missing_files string, row_count bigint, {measures_ddl}"
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name,
        map(register_and_summarize, run_dates),
        spark.createDataFrame([], schema).limit(0),
    )


def published_run_changes(
    spark: SparkSession,
    data_dir: str,
    old_date: date = _END_OF_YEAR,
    new_date: date = RUN_DATE,
) -> DataFrame:
    """Publish two runs, excluding rejected sales from the newer, and list the keys that differ."""
    warehouse = Warehouse(spark, data_dir)
    output = FactOutput(spark, scratch_folder(spark, "fact"))
    screened_by_date = {old_date: False, new_date: True}
    run_concurrently(
        spark,
        [
            partial(publish_as_known, warehouse, output, *args)
            for args in screened_by_date.items()
        ],
    )
    return published.diff_runs(output, stamp(old_date), stamp(new_date))


def stored_table_compaction(
    spark: SparkSession,
    data_dir: str,
    max_file_rows: int = MAX_FILE_ROWS,
    compact_every: int = 5,
    cutoffs: Sequence[datetime] = _FORTNIGHTLY_CUTOFFS,
) -> DataFrame:
    """Append sales in batches with periodic compaction, and count the files per week."""
    warehouse = Warehouse(spark, data_dir)
    archive = SalesArchive(spark, scratch_folder(spark, "archive"), warehouse.calendar)
    for batch_id, sales in enumerate(
        iter_load_batches(warehouse.sales, cutoffs), start=1
    ):
        archive.append(sales, batch_id)
        if batch_id % compact_every == 0:
            archive.table.compact(max_file_rows)
            archive.table.retire()
    return archive.contents()


def published_fact_report(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (_END_OF_YEAR, RUN_DATE),
) -> DataFrame:
    """Publish several runs, and report on the latest by week, region and category."""
    folder = scratch_folder(spark, "published")
    outputs = create_outputs(spark, f"{folder}/fact", f"{folder}/dimensions")
    del outputs["calendar"]
    backfill(Warehouse(spark, data_dir), outputs, run_dates)
    return published.build_region_category_report(outputs)


def weekly_fact_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Load history into the fact table incrementally, updating only the keys each batch affects."""
    warehouse = Warehouse(spark, data_dir)
    fact = IncrementalFact(
        spark, scratch_folder(spark, "incremental"), warehouse.calendar
    )
    for cutoff in (*cutoffs, datetime.max):
        fact.load_until(warehouse.sales, warehouse.inventory, cutoff)
    return fact.read().select(
        *FACT_KEY,
        "total_sales_qty",
        "total_sales_amt",
        "inventory_on_hand_qty",
        "no_stock_instances",
        "last_batch",
    )


def inventory_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Upsert inventory batches and recounts, keeping one current row per day, store and product."""
    current_inventory = CurrentInventory(spark, scratch_folder(spark, "inventory"))
    for batch_df in iter_load_batches(Warehouse(spark, data_dir).inventory, cutoffs):
        current_inventory.merge(batch_df)
    return current_inventory.read()


def product_dim_merge(
    spark: SparkSession, data_dir: str, first_load_through: date = _END_OF_NOVEMBER
) -> DataFrame:
    """Merge nightly product snapshots into one dimension, soft-deleting removed products."""
    snapshots = Warehouse(spark, data_dir).product_snapshots
    dimension = ProductDimension(spark, scratch_folder(spark, "products"))
    is_first_load = col("snapshot_dt") <= first_load_through
    dimension.merge(snapshots.where(is_first_load))
    dimension.merge(snapshots.where(~is_first_load))
    return dimension.read()
