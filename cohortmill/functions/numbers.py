"""Numeric expressions that never raise on dirty values, with ANSI mode on or off."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
MAX_AGE = 120

# A computed statistic within this tolerance of zero is treated as rounding error.
NOISE_LEVEL = 1e-9


def is_finite(value: Column) -> Column:
    """Check whether a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def exceeds(value: Column, bound: Column | float) -> Column:
    """Check whether ``value > bound``. NaN counts as greater, following Spark's ordering.

    The explicit NaN check is intentional. Many Parquet writers omit NaN from row group statistics,
    so predicate pushdown of a bare ``>`` would skip row groups whose only match is a NaN.
    """
    return (value > bound) | F.isnan(value)


def truncate_to_int(value: Column) -> Column:
    """Truncate toward zero to a 32-bit integer, returning null for NaN or out-of-range values."""
    in_range = (value > INT_MIN - 1) & (value < INT_MAX + 1)
    return F.when(in_range, value.try_cast("int"))


def as_number(df: DataFrame, column: str) -> Column:
    """Coerce a column to a numeric type, converting placeholders such as ``NA`` to null."""
    types = {field.name.lower(): field.dataType for field in df.schema}
    if isinstance(types.get(column.lower()), NumericType):
        return F.col(column)
    # Skip obviously non-numeric strings to avoid the exception overhead of a failed cast.
    text = F.col(column).cast("string")
    return F.when(text.rlike("(?i)[0-9]|nan|inf"), text.try_cast("double"))


def is_plausible_age(age: Column) -> Column:
    """Check whether an age is between 0 and ``MAX_AGE``, inclusive."""
    return age.between(0, MAX_AGE)


def age_decade(age: Column) -> Column:
    """Round an age down to a multiple of ten, returning null for implausible ages."""
    return F.when(is_plausible_age(age), (F.floor(age / 10) * 10).cast("int"))
