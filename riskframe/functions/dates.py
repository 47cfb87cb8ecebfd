"""Timezone-naive date and timestamp helpers. Results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    floor,
    get,
    lit,
    regexp_replace,
    trunc,
    when,
)

SECONDS_PER_DAY = 86_400
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Matches the years 1677 to 2262. Values outside this range, such as 01/01/0001, are placeholders, not real dates.
_YEAR_PATTERN = r"(167[7-9]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[0-2])"
# The bureau uses three formats: d/M/yyyy, d/M/yyyy H:m:s and yyyyMMdd.
_DAY_FIRST_DATE_PATTERN = rf"^(\d\d?)/(\d\d?)/{_YEAR_PATTERN}\z"
_DAY_FIRST_TIMESTAMP_PATTERN = (
    rf"^(\d\d?)/(\d\d?)/{_YEAR_PATTERN} (\d\d?:\d\d?:\d\d?)\z"
)
_COMPACT_DATE_PATTERN = rf"^{_YEAR_PATTERN}(\d\d)(\d\d)\z"


def _parse_datetime(
    text: Column, pattern: str, iso_replacement: str, data_type: str
) -> Column:
    return when(
        text.rlike(pattern),
        regexp_replace(text, pattern, iso_replacement).try_cast(data_type),
    )


def parse_date(text: Column) -> Column:
    """Strictly parse 'd/M/yyyy' as a date, returning null for invalid input."""
    return _parse_datetime(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1", "date")


def parse_date_time(text: Column) -> Column:
    """Strictly parse 'd/M/yyyy H:m:s' as a ``timestamp_ntz``, returning null for invalid input."""
    return _parse_datetime(
        text, _DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1 $4", "timestamp_ntz"
    )


def parse_compact_date(text: Column) -> Column:
    """Strictly parse 'yyyyMMdd' as a date, returning null for invalid input."""
    return _parse_datetime(text, _COMPACT_DATE_PATTERN, "$1-$2-$3", "date")


def wall_clock(moment: datetime | Column) -> Column:
    """Convert a Python datetime or a column to ``timestamp_ntz``."""
    value = lit(moment.isoformat()) if isinstance(moment, datetime) else moment
    return value.cast("timestamp_ntz")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded toward negative infinity."""
    seconds = (wall_clock(end) - wall_clock(start)).cast("decimal(20,6)").cast("double")
    return floor(floor(seconds) / SECONDS_PER_DAY)


def weekday_number(moment: Column) -> Column:
    """Return the weekday from 0 (Monday) to 6 (Sunday), a cheaper grouping key than the name."""
    return F.weekday(moment.cast("date"))


def weekday_name(weekday: Column) -> Column:
    """Return the full English name for a ``weekday_number`` value."""
    return get(lit(list(WEEKDAY_NAMES)), weekday)


def week_start(moment: Column) -> Column:
    """Return the Monday on or before ``moment``."""
    return trunc(moment.cast("date"), "week")


def month_start(moment: Column) -> Column:
    """Return the first day of the month, a cheaper grouping key than the label."""
    return trunc(moment.cast("date"), "month")


def month_label(moment: Column) -> Column:
    """Format a date or timestamp as year and month, such as '2023-07'."""
    return date_format(month_start(moment), "yyyy-MM")
