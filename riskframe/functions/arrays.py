"""Per-row aggregations over array columns. They need no shuffle and ignore null elements unless noted."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    exists,
    lit,
    size,
    struct,
    try_divide,
    zip_with,
)


def count_all(values: Column) -> Column:
    """Count all elements, including nulls."""
    return size(values).cast("bigint")


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``."""
    return count_all(F.filter(values, predicate))


def count_distinct(values: Column) -> Column:
    """Count the distinct non-null elements."""
    return count_all(array_compact(array_distinct(values)))


def any_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return whether any element satisfies ``predicate``. The result is never null."""
    return coalesce(exists(values, predicate), lit(False))


def total(values: Column) -> Column:
    """Return the sum as a double, or 0 if there are no non-null elements."""
    return aggregate(array_compact(values), lit(0.0), lambda acc, value: acc + value)


def mean(values: Column) -> Column:
    """Return the mean, or null if there are no non-null elements. ``values`` is evaluated once."""
    return aggregate(
        array_compact(values),
        struct(lit(0.0).alias("total"), lit(0).alias("n")),
        lambda acc, value: struct(
            (acc["total"] + value).alias("total"), (acc["n"] + 1).alias("n")
        ),
        lambda acc: try_divide(acc["total"], acc["n"]),
    )


def consecutive_differences(
    values: Column, diff_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``diff_fn(current, next)`` in array order, yielding null for the last element and for pairs with a null."""
    return zip_with(values, F.slice(values, 2, size(values)), diff_fn)
