"""DuckDB expression builders shared by the other ``*_sql`` modules."""

from collections.abc import Iterable

SPACE = r"[ \t\n\v\f\r]"


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(queries)


def integer(text: str, sql_type: str = "INTEGER") -> str:
    """Parse an optionally signed integer as a BIGINT; null if it is malformed or overflows ``sql_type``."""
    return f"TRY_CAST(regexp_extract({text}, '^{SPACE}*([+-]?[0-9]+){SPACE}*$', 1) AS {sql_type})::BIGINT"


def decimal(text: str) -> str:
    """Parse a decimal number as a DOUBLE; null if it is malformed or not finite."""
    pattern = f"^{SPACE}*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?){SPACE}*$"
    parsed = f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END"


def currency(text: str) -> str:
    """Parse a currency amount, ignoring dollar signs and commas."""
    return decimal(f"replace(replace({text}, '$', ''), ',', '')")


def _parse_timestamp(text: str, pattern: str, timestamp_format: str) -> str:
    parsed = f"try_strptime({text}, '{timestamp_format}')"
    return f"if(regexp_full_match({text}, '{pattern}') AND year({parsed}) BETWEEN 1677 AND 2262, {parsed}, NULL)"


def date(text: str) -> str:
    """Parse a ``d/M/yyyy`` string as a timestamp at midnight."""
    return _parse_timestamp(text, r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")


def date_time(text: str) -> str:
    """Parse a ``d/M/yyyy H:m:s`` string as a timestamp."""
    return _parse_timestamp(
        text, r"\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?", "%d/%m/%Y %H:%M:%S"
    )


def compact_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` string as a timestamp at midnight."""
    return _parse_timestamp(text, r"\d{8}", "%Y%m%d")


def days_between(start: str, end: str) -> str:
    """Count the 24-hour periods from ``start`` to ``end``, rounded down."""
    return f"({end}::DATE - {start}::DATE - ({end}::TIME < {start}::TIME)::BIGINT)"


def is_missing(name: str) -> str:
    """Check whether a column of any type is null or NaN."""
    return f"({name} IS NULL OR (typeof({name}) = 'DOUBLE' AND isnan(TRY_CAST({name} AS DOUBLE))))"


def number(name: str) -> str:
    """Cast a numeric column to DOUBLE, replacing NaN with null."""
    return f"if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)"
