"""Lossless reading and writing of CSV files with a header."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, regexp_replace

from tillstock.functions.measures import zero_if_null
from tillstock.functions.parsing import parse_as

# Escape quotes by doubling them, treat backslashes as literals, and keep surrounding whitespace.
DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Fail on a part file with a mismatched header instead of silently misaligning its columns.
READ_OPTIONS = {**DIALECT, "enforceSchema": "false", "charToEscapeQuoteEscaping": '"'}
# An explicit line separator preserves carriage returns inside quoted values.
MULTILINE_READ_OPTIONS = {**READ_OPTIONS, "multiLine": "true", "lineSep": "\n"}

# Maximum string length of each fixed-width type.
_TEXT_WIDTHS = {"int": 11, "bigint": 20, "date": 14, "timestamp_ntz": 29}

Parser = Callable[[Column, str], Column]


def quote_identifier(name: str) -> str:
    """Quote a column name from a file so dots and other special characters are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def read_csv(
    spark: SparkSession, path: str, free_text: bool = False, null_text: str = ""
) -> DataFrame:
    """Read a CSV file or a directory of part files as string columns named by the header.

    ``free_text`` allows line breaks inside quoted values. Multiline files are not splittable, so
    it is meant for dimensions; sales and stock files are read in parallel splits.
    """
    reader = spark.read.options(
        **(MULTILINE_READ_OPTIONS if free_text else READ_OPTIONS)
    )
    rows = reader.csv(path, nullValue=null_text)
    if rows.columns and rows.columns[-1].endswith("\r"):
        return reader.csv(path, nullValue=null_text, lineSep="\r\n")
    return rows


def as_written(text: Column, kind: str) -> Column:
    """Cast values written by ``write_csv``, which need no format validation."""
    return text.try_cast(kind)


def parse_columns(
    df: DataFrame, columns: Mapping[str, str], parser: Parser = parse_as
) -> DataFrame:
    """Select columns by name, ignoring header order and case, and parse each to its type."""
    quoted_names = {name.lower(): quote_identifier(name) for name in df.columns}
    if missing := [name for name in columns if name not in quoted_names]:
        raise ValueError(f"The header lacks these columns: {', '.join(missing)}")
    return df.select(
        *(
            parser(col(quoted_names[name]), data_type).alias(name)
            for name, data_type in columns.items()
        )
    )


def write_csv(
    rows: DataFrame,
    path: str,
    max_piece_bytes: int | None = None,
    compression: str = "none",
) -> int:
    """Write or overwrite a directory of CSV part files and return the number of records written.

    ``max_piece_bytes`` limits each part file's uncompressed size, which bounds the work to read it.
    """
    options = {**DIALECT, "compression": compression}
    if max_piece_bytes is not None:
        options["maxRecordsPerFile"] = str(_records_per_piece(rows, max_piece_bytes))
    # Casting to string preserves full timestamp precision, unlike the writer's default formats.
    string_rows = rows.select(
        *(col(quote_identifier(name)).cast("string") for name in rows.columns)
    )
    observation = Observation()
    observed_rows = string_rows.observe(observation, count("*").alias("records"))
    observed_rows.write.options(**options).csv(path, mode="overwrite")
    return observation.get["records"]


def _records_per_piece(rows: DataFrame, max_piece_bytes: int) -> int:
    """Return how many maximum-size records fit in one part file, allowing for the header."""
    header_bytes = sum(
        len(name.encode()) + name.count('"') + 3 for name in rows.columns
    )
    max_records = (max_piece_bytes - header_bytes) // _estimate_max_record_bytes(rows)
    if max_records < 1:
        raise ValueError(
            f"A single record may not fit into a piece of {max_piece_bytes} bytes."
        )
    return max_records


def _estimate_max_record_bytes(rows: DataFrame) -> int:
    """Return an upper bound on record size in bytes. Only variable-width columns need a scan."""
    fixed_bytes = len(rows.columns)
    variable_widths = []
    for field in rows.schema:
        data_type = field.dataType.simpleString()
        if data_type in _TEXT_WIDTHS:
            fixed_bytes += _TEXT_WIDTHS[data_type]
        elif data_type.startswith("decimal"):
            fixed_bytes += field.dataType.precision + len("-0.")
        else:
            escaped = regexp_replace(
                col(quote_identifier(field.name)).cast("string"), '"', '""'
            )
            variable_widths.append(
                zero_if_null(octet_length(escaped).cast("bigint") + len('""'))
            )
    if not variable_widths:
        return fixed_bytes
    return fixed_bytes + rows.agg(zero_if_null(F.max(sum(variable_widths)))).first()[0]
