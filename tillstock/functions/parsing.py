"""Parse raw strings into typed values. Invalid input yields null instead of raising an error.

Spark's built-in casts are unsuitable for external data: they accept ``2020`` as a date and reject
``1.0`` as an integer. Each parser therefore validates the format first. Leading and trailing
spaces are allowed.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, translate, when

from tillstock.schemas import MEASURE_TYPE

_MANTISSA_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
# Exclude exponents of four or more digits, because the cast would expand the number in full.
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*\d{1,3})?"
_ZERO_OR_UNDERFLOW_PATTERN = (
    _MANTISSA_PATTERN + r"[eE]-0*+\d{4,}|[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++"
)
_INTEGER_PATTERN = r"[+-]?\d++"
_DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *+(?:{pattern}) *+\z")


def _significant_digits(text: Column) -> Column:
    return btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters. Spark's ``lower`` first spends seconds loading Unicode tables."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def parse_measure(text: Column) -> Column:
    """Parse a decimal with up to 16 integer digits, rounding half away from zero to two places."""
    parsed = when(_matches_pattern(text, _NUMBER_PATTERN), text.try_cast(MEASURE_TYPE))
    zero_or_underflow = when(
        _matches_pattern(text, _ZERO_OR_UNDERFLOW_PATTERN), 0
    ).cast(MEASURE_TYPE)
    return coalesce(parsed, zero_or_underflow)


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse an integral value: ``845.0`` and ``8.45e2`` yield 845, ``845.001`` yields null."""
    truncated = parse_measure(text).try_cast(kind)
    is_lossless = _significant_digits(text) == _significant_digits(
        truncated.cast("string")
    )
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast(kind)).when(
        is_lossless, truncated
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in YYYY-M-D format, with or without zero padding."""
    return when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def parse_as(text: Column, kind: str) -> Column:
    """Parse a string column as the given type. String targets are returned untrimmed."""
    if kind == MEASURE_TYPE:
        return parse_measure(text)
    if kind in ("int", "bigint"):
        return parse_integer(text, kind)
    if kind == "date":
        return parse_date(text)
    return text.try_cast(kind)
