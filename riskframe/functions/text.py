"""Helpers for parsing and building the string fields of a loan application."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, regexp_extract, when

from riskframe.functions.numbers import parse_integer

# Placeholder for a missing value in a category label.
MISSING_LABEL = "nan"


def duration_months(text: Column) -> Column:
    """Parse a duration such as '8 months' or '3 years' into months, returning null for invalid input.

    Only the first word is parsed as the number, and 'month' takes precedence over 'year', so '1 year 6 months' is 1.
    """
    months_per_unit = when(text.contains("month"), 1).when(text.contains("year"), 12)
    return parse_integer(regexp_extract(text, r"^\s*(\S*)", 1)) * months_per_unit


def as_label(value: Column) -> Column:
    """Convert a value to a category label, replacing null with ``MISSING_LABEL``."""
    return coalesce(value.cast("string"), lit(MISSING_LABEL))


def cross_categories(first: Column, second: Column) -> Column:
    """Build the feature cross of two categorical columns."""
    return concat_ws("_", as_label(first), as_label(second))


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")
