"""Data quality checks on the structure and raw values of landed file parts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    posexplode,
    size,
    when,
)

from tillstock.functions.csv_fields import split_fields
from tillstock.functions.measures import zero_if_null
from tillstock.functions.parsing import parse_as
from tillstock.landing.records import (
    FEED_COLUMNS,
    FILE_PART_KEY,
    parse_headers,
    is_feed_file,
    parse_text_records,
)
from tillstock.operators.joins import broadcast_if_small
from tillstock.schemas import LANDING_LINES_SCHEMA


def _missing_columns(names: Column) -> Column:
    """Return the feed's required columns missing from ``names``, sorted and comma-separated."""
    required_by_feed = (
        when(is_feed_file(feed), lit(sorted(FEED_COLUMNS[feed])))
        for feed in FEED_COLUMNS
    )
    return concat_ws(",", array_except(coalesce(*required_by_feed), names))


def _is_malformed() -> Column:
    return col("shape").isin("short", "long")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``shape`` relative to its file part's header, and any missing header columns.

    A part with no first line is treated as having a header with zero fields.
    """
    names, text = col("names"), col("line_text")
    headers = parse_headers(lines).select(
        *FILE_PART_KEY,
        size(names).alias("width"),
        _missing_columns(names).alias("lacking"),
    )
    field_count_diff = col("surplus")
    shape = (
        when(col("line_no") == 1, "header")
        .when(text == "", "empty")
        .when(field_count_diff < 0, "short")
        .when(field_count_diff > 0, "long")
        .otherwise("whole")
    )
    missing_columns = coalesce("lacking", _missing_columns(array()))
    return (
        lines.join(broadcast_if_small(headers), FILE_PART_KEY, "left")
        .withColumn("surplus", size(split_fields(text)) - zero_if_null("width"))
        .select(
            *LANDING_LINES_SCHEMA,
            missing_columns.alias("missing_columns"),
            shape.alias("shape"),
        )
    )


def audit_file_parts(classified_lines: DataFrame) -> DataFrame:
    """Report empty, short and long line counts, missing columns and validity per file part."""
    shape = col("shape")
    checks = {f"{issue}_lines": shape == issue for issue in ("empty", "short", "long")}
    part_stats = classified_lines.groupBy(*FILE_PART_KEY, "missing_columns").agg(
        count_if(shape != "header").alias("data_lines"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
        ((col("missing_columns") == "") & ~bool_or(_is_malformed())).alias("sound"),
    )
    return part_stats.select(
        *FILE_PART_KEY, "data_lines", *checks, "missing_columns", "sound"
    )


def quarantine_malformed_lines(classified_lines: DataFrame, output_dir: str) -> None:
    """Write short and long lines to a new directory, preserving their raw text and position."""
    malformed = classified_lines.where(_is_malformed()).select(
        *LANDING_LINES_SCHEMA, "shape"
    )
    malformed.write.parquet(output_dir)


def audit_values(lines: DataFrame) -> DataFrame:
    """Count parsed, blank and unparseable values per file and column.

    Blank and unparseable values both load as null, so only this audit distinguishes a sparse
    column from a corrupt one. Keys are strings, so they can be blank but never unparseable.
    """
    return reduce(
        DataFrame.unionByName,
        (_audit_feed_values(lines, feed) for feed in FEED_COLUMNS),
    )


def _audit_feed_values(lines: DataFrame, feed: str) -> DataFrame:
    names = list(FEED_COLUMNS[feed])
    dtypes = list(FEED_COLUMNS[feed].values())
    text = col("text")
    column_dtype = get(lit(dtypes), "place")
    is_parseable = coalesce(
        *(
            when(column_dtype == dtype, parse_as(text, dtype).isNotNull())
            for dtype in sorted(set(dtypes))
        )
    )
    return (
        parse_text_records(lines, feed)
        .select(
            "file_name", "texts", posexplode(lit(names)).alias("place", "column_name")
        )
        .withColumn("text", get("texts", "place"))
        .groupBy("file_name", "column_name")
        .agg(
            count_if(is_parseable).alias("read_values"),
            count_if(text.isNull()).alias("blank_values"),
            (count(text) - count_if(is_parseable)).alias("unreadable_values"),
        )
    )
