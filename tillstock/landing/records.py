"""Parse raw landed lines into typed records.

Parts of the same file may order, spell or omit columns differently, which Spark's CSV reader
cannot handle. Each part's header is therefore converted to a row of column positions, which is
used to extract the fields from that part's lines. Lines are never grouped by part.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tillstock.functions.csv_fields import field_value, header_names, split_fields
from tillstock.functions.parsing import parse_as
from tillstock.operators.joins import broadcast_if_small
from tillstock.operators.partitioning import ensure_min_parallelism
from tillstock.schemas import SALE_COLUMNS, STOCK_COLUMNS, with_text_keys

FILE_PART_KEY = ["file_name", "piece_id"]
FEED_COLUMNS: Mapping[str, Mapping[str, str]] = {
    "sales": with_text_keys(SALE_COLUMNS),
    "inventory": with_text_keys(STOCK_COLUMNS),
}

_LINE_KEY = ("piece_id", "line_no", "file_name")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse the first line of each file part into an array of column ``names``."""
    names = header_names(col("line_text"))
    return lines.where("line_no = 1").select(*FILE_PART_KEY, names.alias("names"))


def is_feed_file(feed: str) -> Column:
    return col("file_name").startswith(f"{feed}_")


def extract_date_stamp(feed: str) -> Column:
    """Extract the eight-digit date stamp from a feed's ``file_name``; null for any other name."""
    name = col("file_name")
    return when(name.rlike(rf"^{feed}_\d{{8}}\.csv\z"), name.substr(len(feed) + 2, 8))


def parse_text_records(lines: DataFrame, feed: str) -> DataFrame:
    """Return one row per non-empty data line of the ``sales`` or ``inventory`` files.

    ``texts`` holds the fields in ``FEED_COLUMNS`` order. Missing and blank fields are null, extra
    fields are ignored, and ``texts`` itself is null for a part without a header.
    """
    feed_lines = lines.where(is_feed_file(feed))
    columns = lit(list(FEED_COLUMNS[feed]))
    positions = transform(
        columns, lambda name: (array_position("names", name) - 1).cast("int")
    )
    layouts = parse_headers(feed_lines).select(
        *FILE_PART_KEY, positions.alias("places")
    )
    values = transform(transform("places", lambda pos: get("fields", pos)), field_value)
    return (
        ensure_min_parallelism(feed_lines.where("line_no > 1 AND line_text <> ''"))
        .join(broadcast_if_small(layouts), FILE_PART_KEY, "left")
        # Wrap the split in a generator so it is evaluated once per line, not once per column.
        .withColumn("fields", explode(array(split_fields(col("line_text")))))
        .select(*_LINE_KEY, values.alias("texts"))
    )


def load_records(lines: DataFrame, feed: str) -> DataFrame:
    """Convert the output of ``parse_text_records`` to typed columns.

    Unparseable values become null, so no line fails or is dropped. Keys remain unmodified strings.
    """

    def parse_record(values: Column) -> Column:
        columns = enumerate(FEED_COLUMNS[feed].items())
        return struct(
            *(parse_as(values[i], dtype).alias(name) for i, (name, dtype) in columns)
        )

    # As a plain projection, the parsers would be copied into every filter that Spark pushes down,
    # and fused into one method that is too long for the JVM to compile.
    record = inline(transform(array("texts"), parse_record))
    return parse_text_records(lines, feed).select(*_LINE_KEY, record)
