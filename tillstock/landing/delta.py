"""Detect changes between consecutive nightly full-history snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, stack, when

from tillstock.landing.records import FEED_COLUMNS, load_records, extract_date_stamp
from tillstock.operators.periods import build_snapshot_sequence

_DATE_COLUMNS = {"sales": "trans_dt", "inventory": "cal_dt"}


def landed_delta(lines: DataFrame, feed: str) -> DataFrame:
    """Count unchanged, added and removed rows per file and date, against the feed's previous file.

    Files are compared as multisets of their parsed values. Each record is counted once under its
    own file and once under the next, so all snapshots are compared in a single aggregation.
    """
    snapshot_lines = lines.where(extract_date_stamp(feed).isNotNull())
    current_file = when(~col("is_first"), col("file_name"))
    comparison_sides = stack(
        lit(2), current_file, lit(True), "next_file_name", lit(False)
    )
    is_current = col("is_now")
    record_counts = (
        load_records(snapshot_lines, feed)
        .join(build_snapshot_sequence(snapshot_lines, "file_name"), "file_name")
        .select(*FEED_COLUMNS[feed], comparison_sides.alias("file_name", "is_now"))
        .dropna(subset="file_name")
        .groupBy("file_name", *FEED_COLUMNS[feed])
        .agg(count_if(is_current).alias("now"), count_if(~is_current).alias("before"))
    )
    unchanged_count = least("now", "before")
    return record_counts.groupBy("file_name", _DATE_COLUMNS[feed]).agg(
        F.sum(unchanged_count).alias("kept_rows"),
        F.sum(col("now") - unchanged_count).alias("added_rows"),
        F.sum(col("before") - unchanged_count).alias("removed_rows"),
    )
