"""Arithmetic on quantities and monetary amounts.

The feeds store both as decimals with scale 2. Spark sums high-precision decimals slowly, and a sum
of doubles depends on row order. Measures are therefore summed as integer hundredths stored in
doubles, which is exact in any order up to 90 trillion and cannot overflow beyond that. The result
is the double nearest to the decimal sum, so it can be compared, ranked and summed again.

Nothing here depends on ANSI mode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

# Decimal scale of the product of two measures, such as quantity times price.
MULTIPLICATION_SCALE = 4


def as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: as_double(name) for name in decimal_columns})


def exact_sum(
    value: Column | str, where: Column | None = None, places: int = 2
) -> Column:
    """Sum a measure over rows matching ``where``, returning null if there are no values."""
    scaled = rint(as_double(value) * 10**places)
    return F.sum(scaled if where is None else when(where, scaled)) / 10**places


def total(value: Column | str, where: Column | None = None, places: int = 2) -> Column:
    """Return ``exact_sum``, or 0 if there are no values."""
    return zero_if_null(exact_sum(value, where, places))


def sum_counts(column: str, where: Column | None = None) -> Column:
    """Sum a count column, returning a non-null integer."""
    return zero_if_null(F.sum(column if where is None else when(where, col(column))))


def round_measure(value: Column, places: int = 2) -> Column:
    """Round a sum or difference of measures to remove floating-point error and negative zero."""
    return rint(value * 10**places) / 10**places + 0.0


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clip_lower(value: Column | str, lower_bound: float) -> Column:
    """Clip a value to a lower bound. Nulls are replaced with the bound."""
    return greatest(value, lit(lower_bound))


def clip_upper(value: Column | str, upper_bound: float) -> Column:
    """Clip a value to an upper bound. Nulls are replaced with the bound."""
    return least(value, lit(upper_bound))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(as_double(numerator), as_double(denominator))


def divide_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return safe_divide(numerator, clip_lower(denominator, 0))


def latest_value(value: str, *order_by: str) -> Column:
    """Aggregate to the maximum non-null value among the latest rows, or null if they have none.

    Nulls sort first inside a struct, so a non-null value takes precedence when ``order_by`` ties,
    but nulls are never forward-filled from older rows.
    """
    return F.max(struct(*order_by, value))[value]
