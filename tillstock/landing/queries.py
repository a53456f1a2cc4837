"""Queries that validate and load landed files from a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstock.functions.measures import cast_decimals_to_double
from tillstock.landing import arrivals, audit, delta, records
from tillstock.sources.scratch import scratch_folder, stage
from tillstock.sources.warehouse import Warehouse


def landing_arrival_check(
    spark: SparkSession, data_dir: str, landing_folder: str = "landing"
) -> DataFrame:
    """Check whether each night's five files arrived by 03:00, and list those that did not."""
    status = stage(
        arrivals.arrival_status(Warehouse(spark, data_dir).landing_objects), "arrivals"
    )
    arrivals.write_outbox(status, landing_folder, scratch_folder(spark, "outbox"))
    return status


def load_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed sales records from raw files with schema drift and malformed values."""
    return cast_decimals_to_double(
        records.load_records(Warehouse(spark, data_dir).landing_lines, "sales")
    )


def load_inventory_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed inventory records from raw files with schema drift and malformed values."""
    return cast_decimals_to_double(
        records.load_records(Warehouse(spark, data_dir).landing_lines, "inventory")
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and malformed lines per file part, and quarantine those lines."""
    classified_lines = audit.classify_lines(Warehouse(spark, data_dir).landing_lines)
    audit.quarantine_malformed_lines(
        classified_lines, f"{scratch_folder(spark, 'audit')}/quarantine"
    )
    return audit.audit_file_parts(classified_lines)


def landing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed, blank and unparseable values per file and column."""
    return audit.audit_values(Warehouse(spark, data_dir).landing_lines)


def landed_sales_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed sales between snapshots to find dates to recompute."""
    return delta.landed_delta(Warehouse(spark, data_dir).landing_lines, "sales")


def landed_inventory_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed stock rows between snapshots to find past-day recounts."""
    return delta.landed_delta(Warehouse(spark, data_dir).landing_lines, "inventory")
