"""Integer arithmetic, rounding and strict number parsing."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType

# Plain or scientific notation. Spark's casts also accept strings such as "NaN" and "1d".
NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity even for negative values."""
    value = as_column(value)
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (value % divisor < 0).cast("long")


def single_bit_mask(value: Column | str) -> Column:
    """Return a 64-bit mask with only the bit at index ``value`` modulo 64 set."""
    bit_index = as_column(value).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def round_to_integer(value: Column | str) -> Column:
    """Round to the nearest integer, half away from zero. Return null beyond 18 digits.

    ``trunc(2x) - trunc(x)`` is exact for doubles and, unlike ``round``, allocates nothing.
    """
    value = as_column(value)
    return F.when(F.abs(value) < 1e18, (value * 2).cast("long") - value.cast("long"))


def parse_number(text: Column | str, dtype: NumericType) -> Column:
    """Parse text as ``dtype``, returning null if it is invalid or out of range for the type.

    Surrounding spaces are ignored. Decimals are rounded to their scale, half away from zero.
    Integer types accept ``3.0`` and ``1e2`` but not ``3.5``.
    """
    text = as_column(text)
    trimmed = F.trim(text.cast("string"))
    numeric_text = F.when(trimmed.rlike(NUMBER_PATTERN), trimmed)
    if isinstance(dtype, IntegralType):
        rounded = numeric_text.try_cast("decimal(38,0)")
        is_integer = _significant_digits(numeric_text) == _significant_digits(
            rounded.cast("string")
        )
        return F.coalesce(
            text.try_cast(dtype), F.when(is_integer, rounded.try_cast(dtype))
        )
    number = numeric_text.try_cast(dtype)
    if isinstance(dtype, DecimalType):
        return number
    return F.when(F.abs(number) <= sys.float_info.max, number)


def _significant_digits(numeric_text: Column) -> Column:
    return F.btrim(F.regexp_replace(numeric_text, r"[eE].*|\D", ""), F.lit("0"))
