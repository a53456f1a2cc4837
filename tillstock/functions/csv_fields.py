"""Parse CSV lines whose field count and column order are only known at runtime."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    when,
)

from tillstock.functions.parsing import ascii_lower

# Raw field values that represent null.
_NULL_MARKERS = ("", '""', r"\N", r'"\N"')

# Matches a comma and the following field. An unclosed quote consumes the rest of the line.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def split_fields(line: Column) -> Column:
    """Split a line into raw fields on commas outside double quotes."""
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled inner quotes."""
    content = substring(field, 2, length(field) - 2)
    return when(field.like('"%"'), regexp_replace(content, '""', '"')).otherwise(field)


def field_value(field: Column) -> Column:
    """Return a raw field's text, or null if it is empty or the null marker, quoted or not."""
    return when(~field.isin(*_NULL_MARKERS), unquote(field))


def header_names(line: Column) -> Column:
    """Return the unquoted, lowercase column names from a header line."""
    return transform(split_fields(ascii_lower(line)), unquote)
