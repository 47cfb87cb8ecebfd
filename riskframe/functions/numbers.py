"""Strict parsers for numeric strings. Unparseable values become null.

Spark's casts accept input that source systems do not intend as numbers ('NaN', '1d', hexadecimal floats,
control characters), so each cast is guarded by a regex. Leading and trailing ASCII whitespace is ignored.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, replace, when

INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
_ZERO_PATTERN = r"^\s*[+-]?(?:0+(?:\.0*)?|\.0+)(?:[eE][+-]?[0-9]+)?\s*\z"

# Currency symbol and thousands separator, stripped before parsing.
CURRENCY_FORMAT_CHARS = "$,"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer as a bigint, returning null if it does not fit ``data_type``."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type)).cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent as a double."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_whole_number(text: Column) -> Column:
    """Parse an integer-valued decimal, such as '24.0' or '2.4e1', as a bigint with full 64-bit precision."""
    in_range = text.rlike(DECIMAL_PATTERN) & F.abs(text.try_cast("double")).between(
        1, 2.0**63
    )
    decimal_value = text.try_cast("decimal(38,19)")
    return (
        when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
        .when(text.rlike(_ZERO_PATTERN), 0)
        .when(in_range & (decimal_value % 1 == 0), decimal_value.try_cast("bigint"))
    )


def without_currency_marks(text: Column) -> Column:
    """Remove all ``CURRENCY_FORMAT_CHARS`` from an amount string."""
    for char in CURRENCY_FORMAT_CHARS:
        text = replace(text, lit(char))
    return text


def parse_currency(text: Column) -> Column:
    """Parse an amount such as '$-1,250.50' as a double."""
    return parse_decimal(without_currency_marks(text))


def nan_to_null(number: Column) -> Column:
    """Cast to double and replace NaN with null."""
    return nanvl(number.cast("double"), lit(None))
