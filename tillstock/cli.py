"""Sales and stock jobs for a retail chain. Each command is one Spark application."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tillstock.catalog import Query, discover_queries
from tillstock.landing import arrivals, audit
from tillstock.landing.folder import (
    NIGHTLY_TABLES,
    list_feed_files,
    list_objects,
    read_lines,
)
from tillstock.plans import publish, published
from tillstock.plans.catch_up import catch_up_on_folder
from tillstock.plans.incremental import IncrementalFact
from tillstock.plans.merges import CurrentInventory, ProductDimension
from tillstock.plans.nightly import (
    STEPS,
    TABLE_PREFIX,
    DeliveredFilesRun,
    MissingFilesError,
    NightlyRun,
)
from tillstock.plans.unload import unload, build_unload_report
from tillstock.quality.checks import (
    screen_inventory,
    screen_sales,
    write_clean_and_quarantine,
)
from tillstock.session import session_builder
from tillstock.sources.compaction import MAX_FILE_ROWS
from tillstock.sources.dated import FactOutput, stamp
from tillstock.sources.stored_table import find_stored_tables
from tillstock.sources.warehouse import Warehouse
from tillstock.streaming.aggregates import RollingRevenue, StockPosition
from tillstock.streaming.lines import LowStockAlerts, SalesDedup
from tillstock.streaming.weekly import WeeklyFact, WeeklySales

WEEKLY_STREAMS = {"weekly-fact": WeeklyFact, "weekly-sales": WeeklySales}
OTHER_STREAMS = {
    "stock-position": StockPosition,
    "low-stock-alerts": LowStockAlerts,
    "sales-dedup": SalesDedup,
    "rolling-revenue": RollingRevenue,
}

_SETTING_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


class UsageError(ValueError):
    """Raised when the arguments parse but are invalid in combination."""


def _parse_settings(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` arguments into keyword arguments for the query."""
    parsers = {
        name: _SETTING_PARSERS[type(parameter.default)]
        for name, parameter in inspect.signature(query).parameters.items()
        if type(parameter.default) in _SETTING_PARSERS
    }
    pairs = (assignment.partition("=") for assignment in assignments)
    try:
        return {name: parsers[name](value) for name, _, value in pairs}
    except (KeyError, ValueError) as error:
        raise UsageError(
            f"Bad --set ({error}); this query takes {list(parsers)}"
        ) from error


def _new_check_folder(parent: str) -> str:
    """Return a timestamped output path, so a check does not overwrite earlier results."""
    return f"{parent}/checked_at={datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or write the full result as Parquet."""
    query = discover_queries()[args.name]
    _show_or_write(
        query(spark, args.warehouse, **_parse_settings(query, args.set)), args.output
    )


def _unload(spark: SparkSession, args: Namespace) -> None:
    """Unload the five warehouse tables to dated CSV files."""
    counts = unload(Warehouse(spark, args.warehouse), args.landing, args.run_date)
    build_unload_report(spark, counts, args.run_date).show(truncate=False)


def _check_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Write on-time deliveries to the outbox; fail if the run date's files missed the deadline."""
    objects = list_objects(spark, args.landing, args.time_zone)
    status = arrivals.arrival_status(objects, args.run_date)
    arrivals.write_outbox(status, args.landing, _new_check_folder(args.outbox))
    run_status = status.where(status.check_dt == args.run_date).first()
    if not run_status.ready:
        missing_files = run_status.missing_files.split(",")
        raise MissingFilesError(f"{args.landing} at the deadline", missing_files)


def _audit_landing(spark: SparkSession, args: Namespace) -> None:
    """Write an audit of the landed sales and inventory part files; quarantine malformed lines."""
    classified = audit.classify_lines(
        read_lines(spark, args.landing, list_feed_files(spark, args.landing))
    )
    folder = _new_check_folder(args.quarantine)
    audit.quarantine_malformed_lines(classified, f"{folder}/lines")
    audit.audit_file_parts(classified).write.parquet(f"{folder}/pieces")
    spark.read.parquet(f"{folder}/pieces").groupBy("sound").count().show()
    print("Stored in", folder)


def _build_fact(spark: SparkSession, args: Namespace) -> None:
    """Publish the weekly fact and the three dimensions from five CSV files."""
    paths = {table: getattr(args, table) for table in NIGHTLY_TABLES}
    files = publish.LandedFiles(spark, paths, args.own_unload, args.null_text)
    outputs = publish.create_outputs(spark, args.fact_folder, args.dimension_folder)
    publish.publish_from_files(
        files, outputs, args.run_date, publish.LAYOUTS[args.layout].build
    )


def _publish_fact(spark: SparkSession, args: Namespace) -> None:
    """Publish the weekly fact from three Parquet tables."""
    publish.publish_from_tables(
        spark,
        args.sales,
        args.inventory,
        args.calendar,
        args.fact_folder,
        args.run_date,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill and register the fact and dimensions for past run dates from the warehouse."""
    outputs = publish.create_outputs(spark, args.fact_folder, args.dimension_folder)
    publish.backfill(Warehouse(spark, args.warehouse), outputs, args.run_dates)
    for name, output in outputs.items():
        output.register(f"{args.table_prefix}{name}")


def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly pipeline, or resume an interrupted run."""
    settings = args.landing, args.output, args.run_date, args.layout, args.table_prefix
    NightlyRun(Warehouse(spark, args.warehouse), *settings).run(args.stop_after)


def _run_delivered(spark: SparkSession, args: Namespace) -> None:
    """Check, publish and register a nightly file delivery, or resume an interrupted run."""
    settings = args.landing, args.output, args.run_date, args.layout, args.table_prefix
    DeliveredFilesRun(spark, *settings).run(args.stop_after)


def _compare_runs(spark: SparkSession, args: Namespace) -> None:
    """List the fact keys that were added, changed or removed between two published runs."""
    output = FactOutput(spark, args.fact_folder)
    _show_or_write(
        published.diff_runs(output, stamp(args.old), stamp(args.new)), args.output
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Publish the fact for every run date that has landed files but no published output."""
    calendar = Warehouse(spark, args.warehouse).calendar
    output = FactOutput(spark, args.fact_folder)
    published_dates = catch_up_on_folder(args.landing, calendar, output)
    print("Published:", ", ".join(published_dates) or "nothing")


def _refresh_fact(spark: SparkSession, args: Namespace) -> None:
    """Merge the rows loaded since the last refresh into a stored weekly fact."""
    tables = Warehouse(spark, args.warehouse)
    fact = IncrementalFact(spark, args.folder, tables.calendar, args.buckets)
    fact.load_until(tables.sales, tables.inventory, args.loaded_before)


def _merge_inventory(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet delivery of stock rows into the current inventory."""
    CurrentInventory(spark, args.folder, args.buckets).merge(
        spark.read.parquet(args.delivery)
    )


def _merge_products(spark: SparkSession, args: Namespace) -> None:
    """Merge nightly product snapshots in Parquet into the product dimension."""
    ProductDimension(spark, args.folder).merge(spark.read.parquet(args.delivery))


def _validate_sales(spark: SparkSession, args: Namespace) -> None:
    """Validate sales and split them into clean and quarantine tables."""
    tables = Warehouse(spark, args.warehouse)
    validated = screen_sales(
        tables.sales, tables.calendar, tables.stores, tables.products
    )
    write_clean_and_quarantine(validated, args.folder).groupBy("reasons").count().show()


def _validate_inventory(spark: SparkSession, args: Namespace) -> None:
    """Validate stock rows and split them into clean and quarantine tables."""
    tables = Warehouse(spark, args.warehouse)
    validated = screen_inventory(
        tables.inventory, tables.calendar, tables.stores, tables.products
    )
    write_clean_and_quarantine(validated, args.folder).groupBy("reasons").count().show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a stopped merge or streaming job's tables without changing data."""
    for path, table in find_stored_tables(spark, args.folder).items():
        print(f"{path}: {len(table.compact(args.max_file_rows))} partitions rewritten")


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that a stopped job's tables no longer use, for a retention policy."""
    for table in find_stored_tables(spark, args.folder).values():
        for folder in table.unused_folders():
            print(folder)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job over folders of incoming Parquet files."""
    bucket_options = {"buckets": args.buckets} if args.buckets else {}
    if bucket_options and OTHER_STREAMS.get(args.name) is RollingRevenue:
        raise UsageError(
            f"{args.name} has one row per store and day, and takes no --buckets"
        )
    if args.name in OTHER_STREAMS:
        job = OTHER_STREAMS[args.name](spark, args.folder, **bucket_options)
    elif args.calendar:
        calendar = spark.read.parquet(args.calendar)
        job = WEEKLY_STREAMS[args.name](spark, args.folder, calendar, **bucket_options)
    else:
        raise UsageError(f"{args.name} needs --calendar")
    folders = {feed: getattr(args, feed) for feed in job.feeds}
    if not all(folders.values()):
        raise UsageError(
            f"{args.name} needs {' and '.join(f'--{feed}' for feed in folders)}"
        )
    job.start(folders, args.every, args.files_per_batch, args.retire).awaitTermination()


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *paths: str, dated: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--job-name", default=f"tillstock {name}", metavar="NAME"
        )
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, metavar="PATH")
        if dated:
            subparser.add_argument(
                "--run-date", type=date.fromisoformat, default=date.today()
            )
        return subparser

    subparser = add_command("query", _run_query, "warehouse")
    subparser.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    subparser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    subparser.add_argument(
        "--output", metavar="PATH", help="a folder that does not exist yet"
    )

    for subparser in (
        add_command(
            "nightly", _run_nightly, "warehouse", "landing", "output", dated=True
        ),
        add_command("run-delivered", _run_delivered, "landing", "output", dated=True),
    ):
        subparser.add_argument("--layout", choices=publish.LAYOUTS, default="one-row")
        subparser.add_argument("--table-prefix", default=TABLE_PREFIX)
        subparser.add_argument("--stop-after", choices=STEPS, default=STEPS[-1])

    add_command("unload", _unload, "warehouse", "landing", dated=True)
    subparser = add_command(
        "check-arrivals", _check_arrivals, "landing", "outbox", dated=True
    )
    subparser.add_argument(
        "--time-zone", type=ZoneInfo, default="UTC", help="that of the deadline"
    )
    add_command("audit-landing", _audit_landing, "landing", "quarantine")

    folders = ("fact-folder", "dimension-folder")
    subparser = add_command(
        "build-fact", _build_fact, *NIGHTLY_TABLES, *folders, dated=True
    )
    subparser.add_argument("--layout", choices=publish.LAYOUTS, default="one-row")
    subparser.add_argument(
        "--own-unload", action="store_true", help="the files come from 'unload'"
    )
    subparser.add_argument("--null-text", default="", help="how the files spell null")

    inputs = ("sales", "inventory", "calendar")
    add_command("publish-fact", _publish_fact, *inputs, "fact-folder", dated=True)
    subparser = add_command("backfill", _backfill, "warehouse", *folders)
    subparser.add_argument(
        "--run-dates", type=date.fromisoformat, nargs="+", required=True
    )
    subparser.add_argument("--table-prefix", default=TABLE_PREFIX)
    add_command("catch-up", _catch_up, "landing", "warehouse", "fact-folder")
    subparser = add_command("compare-runs", _compare_runs, "fact-folder")
    for run in ("old", "new"):
        subparser.add_argument(
            f"--{run}", type=date.fromisoformat, required=True, metavar="DATE"
        )
    subparser.add_argument(
        "--output", metavar="PATH", help="a folder that does not exist yet"
    )

    bucket_kwargs = {
        "type": int,
        "help": "parts into which a new table splits its shelves",
    }
    subparser = add_command("refresh-fact", _refresh_fact, "warehouse", "folder")
    subparser.add_argument("--buckets", default=1, **bucket_kwargs)
    subparser.add_argument(
        "--loaded-before",
        type=datetime.fromisoformat,
        required=True,
        help="a moment up to which the warehouse has finished loading",
    )
    subparser = add_command("merge-inventory", _merge_inventory, "delivery", "folder")
    subparser.add_argument("--buckets", default=1, **bucket_kwargs)
    add_command("merge-products", _merge_products, "delivery", "folder")
    add_command("screen-sales", _validate_sales, "warehouse", "folder")
    add_command("screen-inventory", _validate_inventory, "warehouse", "folder")
    subparser = add_command("compact", _compact, "folder")
    subparser.add_argument("--max-file-rows", type=int, default=MAX_FILE_ROWS)
    add_command("list-superseded", _list_superseded, "folder")

    subparser = add_command("stream", _run_stream, "folder")
    subparser.add_argument("name", choices=[*WEEKLY_STREAMS, *OTHER_STREAMS])
    for path in inputs:
        subparser.add_argument(f"--{path}", metavar="PATH")
    subparser.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument("--buckets", **bucket_kwargs)
    subparser.add_argument(
        "--retire", action="store_true", help="delete what this run supersedes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    try:
        args.run(session_builder(args.job_name).getOrCreate(), args)
    except (FileNotFoundError, MissingFilesError, UsageError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
