"""File naming, listing and line-level I/O for the landing folder.

Each nightly delivery has one file per table, named ``<table>_YYYYMMDD.csv``. A file may be a
directory of parts, each with its own header.
"""

import re
from collections.abc import Sequence
from datetime import timezone, tzinfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)

from tillstock.schemas import LANDING_OBJECTS_SCHEMA, to_ddl
from tillstock.sources.filesystem import Location
from tillstock.sources.scratch import stage

NIGHTLY_TABLES = ("calendar", "inventory", "product", "sales", "store")

_FEED_FILE_PATTERN = r"(?:sales|inventory)_[^/]*\.csv"


def file_name(table: str, date_stamp: str) -> str:
    return f"{table}_{date_stamp}.csv"


def get_nightly_paths(landing_folder: str, date_stamp: str) -> dict[str, str]:
    """Return the five file paths of a nightly delivery, keyed by table."""
    return {
        table: f"{landing_folder}/{file_name(table, date_stamp)}"
        for table in NIGHTLY_TABLES
    }


def missing_files(
    spark: SparkSession, landing_folder: str, date_stamp: str
) -> list[str]:
    """Return the files of a nightly delivery that are missing or only partially written."""
    folder = Location(spark, landing_folder)
    names = [file_name(table, date_stamp) for table in NIGHTLY_TABLES]
    return [name for name in names if not (folder / name).is_complete()]


def list_objects(
    spark: SparkSession, landing_folder: str, tz: tzinfo = timezone.utc
) -> DataFrame:
    """List the fully written files (a few per night) with their arrival times in ``tz``."""
    folder = Location(spark, landing_folder)
    entries = {name: folder / name for name in folder.names()}
    listing = [
        (name, entry.completed_at().astimezone(tz).replace(tzinfo=None))
        for name, entry in entries.items()
        if entry.is_complete()
    ]
    return spark.createDataFrame(listing, to_ddl(LANDING_OBJECTS_SCHEMA))


def list_feed_files(spark: SparkSession, landing_folder: str) -> list[str]:
    """List the names of the fully written sales and inventory files."""
    folder = Location(spark, landing_folder)
    names = [name for name in folder.names() if re.fullmatch(_FEED_FILE_PATTERN, name)]
    return [name for name in names if (folder / name).is_complete()]


def read_lines(
    spark: SparkSession, landing_folder: str, names: Sequence[str]
) -> DataFrame:
    """Read files from ``list_feed_files`` as ``landing_lines`` rows, numbered within each part.

    A large part is read in multiple blocks. Lines are numbered within each block and offset by a
    running total of block line counts, so no part has to pass through a single task.
    """
    paths = [f"{landing_folder}/{name}" for name in names]
    raw_lines = spark.read.text(paths, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    lines = stage(raw_lines, "raw_lines")
    blocks = lines.groupBy("path", "block").agg(
        F.max("serial").alias("last_serial"), count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
    block_offsets = blocks.select(
        "path",
        "block",
        (last_line_no - col("last_serial")).alias("shift"),
        xxhash64("path").alias("piece_id"),
        regexp_extract("path", f".*/({_FEED_FILE_PATTERN})(?:/[^/]+)*$", 1).alias(
            "file_name"
        ),
    )
    line_no = (col("serial") + col("shift")).cast("int")
    return lines.join(stage(block_offsets, "blocks"), ["path", "block"]).select(
        "piece_id", line_no.alias("line_no"), "file_name", "line_text"
    )


def write_lines(lines: DataFrame, landing_folder: str, name: str) -> None:
    """Reconstruct a file from its ``landing_lines`` rows as a new directory of parts."""
    partitioned_lines = lines.where(col("file_name") == name).repartition("piece_id")
    sorted_lines = partitioned_lines.sortWithinPartitions("piece_id", "line_no").select(
        "piece_id", "line_text"
    )
    sorted_lines.write.partitionBy("piece_id").text(f"{landing_folder}/{name}")
