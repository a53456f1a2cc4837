"""Readiness check for the nightly run: verify that all five files arrived by the deadline."""

from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    format_string,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillstock.landing.folder import NIGHTLY_TABLES, file_name
from tillstock.operators.periods import combine_date_time
from tillstock.sources.dated import stamp_column

DEADLINE = time(3)


def _expected_file_name(table: str) -> Column:
    return format_string(file_name(table, "%s"), stamp_column(col("check_dt")))


def arrival_status(
    objects: DataFrame, run_date: date | None = None, deadline: time = DEADLINE
) -> DataFrame:
    """Return one row per date in the listing's range, with any missing or late files.

    File names must match exactly, including case, with no folder prefix or extra suffix. The
    range is extended to include ``run_date``, even if no files arrived on that date.
    """
    arrival_date = col("modified_at").cast("date")
    start_date = least(F.min(arrival_date), lit(run_date))
    end_date = greatest(F.max(arrival_date), lit(run_date))
    expected_files = (
        objects.agg(sequence(start_date, end_date).alias("nights"))
        .select(explode("nights").alias("check_dt"))
        .withColumn(
            "object_key", explode(array(*map(_expected_file_name, NIGHTLY_TABLES)))
        )
    )
    is_on_time = col("modified_at") <= combine_date_time(col("check_dt"), deadline)
    has_arrived = is_on_time.eqNullSafe(True)
    missing_files = sort_array(collect_list(when(~has_arrived, col("object_key"))))
    return (
        expected_files.join(objects, "object_key", "left")
        .groupBy("check_dt")
        .agg(
            count_if(has_arrived).cast("int").alias("files_arrived"),
            array_join(missing_files, ",").alias("missing_files"),
            bool_and(has_arrived).alias("ready"),
        )
    )


def write_outbox(status: DataFrame, landing_folder: str, outbox: str) -> None:
    """Write one JSON line per date to a new ``outbox`` for a scheduler or mailer to consume.

    ``<outbox>/runs`` holds the five input paths for each ready date, keyed by table name.
    ``<outbox>/notices`` lists the missing files for all other dates.
    """
    prefix = lit(f"{landing_folder}/")
    paths = [
        concat(prefix, _expected_file_name(table)).alias(table)
        for table in NIGHTLY_TABLES
    ]
    runs = status.where("ready").select("check_dt", struct(*paths).alias("paths"))
    runs.write.json(f"{outbox}/runs")
    notices = status.where("NOT ready").select("check_dt", "missing_files")
    notices.write.json(f"{outbox}/notices")
