"""Backfill missed nightly runs: publish a fact table for each night whose raw files have landed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, collect_set

from tillstock.fact.weekly import weekly_fact
from tillstock.landing.folder import list_feed_files, file_name, read_lines
from tillstock.landing.records import FEED_COLUMNS, load_records, extract_date_stamp
from tillstock.sources.dated import FactOutput


def list_complete_nights(lines: DataFrame) -> list[str]:
    """Return the nights that have both a sales and an inventory file, oldest first."""
    sales_nights, inventory_nights = (
        collect_set(extract_date_stamp(feed)) for feed in ("sales", "inventory")
    )
    files = lines.select("file_name").distinct()
    return sorted(files.agg(array_intersect(sales_nights, inventory_nights)).first()[0])


def build_nightly_facts(
    lines: DataFrame, calendar: DataFrame, nights: Sequence[str]
) -> DataFrame:
    """Build the weekly fact for each night, identified by ``run``. Each file holds full history."""

    def load_feed(feed: str) -> DataFrame:
        is_requested_file = col("file_name").isin(
            [file_name(feed, night) for night in nights]
        )
        return load_records(lines.where(is_requested_file), feed).withColumn(
            "run", extract_date_stamp(feed)
        )

    return weekly_fact(
        load_feed("sales"), load_feed("inventory"), calendar, scope=["run"]
    )


def catch_up(
    lines: DataFrame, calendar: DataFrame, output: FactOutput, nights_per_pass: int = 7
) -> list[str]:
    """Publish the complete nights that are missing from ``output``, and return them.

    Several nights share one pass over the lines; an interruption loses at most the current pass.
    """
    published = set(output.runs())
    pending = [night for night in list_complete_nights(lines) if night not in published]
    for start in range(0, len(pending), nights_per_pass):
        nights = pending[start : start + nights_per_pass]
        output.write_runs(build_nightly_facts(lines, calendar, nights), nights)
    return pending


def catch_up_on_folder(
    landing_folder: str, calendar: DataFrame, output: FactOutput
) -> list[str]:
    """Run ``catch_up`` on a landing folder, without reading files for already published nights."""
    processed_files = {
        file_name(feed, night) for feed in FEED_COLUMNS for night in output.runs()
    }
    pending_files = [
        name
        for name in list_feed_files(output.spark, landing_folder)
        if name not in processed_files
    ]
    return catch_up(
        read_lines(output.spark, landing_folder, pending_files), calendar, output
    )
