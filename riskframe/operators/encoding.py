"""Integer codes for categories, learned once so that a row is encoded the same in any batch.

The learned levels are a table, which can be stored. A column with few levels is encoded inside the
projection; one with more is joined to its levels, so their number has no upper limit.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    nullifzero,
    sequence,
    sort_array,
    when,
)

from riskframe.functions.columns import quoted_column, typed_literal
from riskframe.operators.joins import find_hot_keys, lookup
from riskframe.operators.ordering import add_running_totals
from riskframe.operators.profiling import unpivot_columns

INLINE_LEVEL_LIMIT = 1_000

# Each column's number of levels and, if it has few, the levels themselves.
LevelSummary = Mapping[str, tuple[int, list]]


def count_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, level, code, count)`` for the distinct values of columns of one type, in order, null last."""
    counts = (
        unpivot_columns(rows, {name: quoted_column(name) for name in columns})
        .groupBy("column_name", "value")
        .count()
    )
    is_level = col("value").isNotNull()
    placed = add_running_totals(
        counts.withColumn("levels", is_level.cast("int")),
        "column_name",
        "value",
        ["levels"],
    )
    code = when(is_level, col("levels_before")).otherwise(col("levels_total"))
    return placed.select(
        "column_name",
        col("value").alias("level"),
        code.cast("int").alias("code"),
        "count",
    )


def fit_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, level, code)`` for the distinct non-null values of columns of one type, in order."""
    return count_levels(rows, columns).dropna().drop("count")


def iter_level_batches(levels: DataFrame, size: int) -> Iterator[list]:
    """The stored levels of one column in order, ``size`` at a time. No levels make one empty group."""
    for first in range(0, max(levels.count(), 1), size):
        group = levels.filter(col("code").between(first, first + size - 1)).select(
            "code", "level"
        )
        yield [level for _, level in sorted(group.collect())]


def collect_levels_if_small(
    rows: DataFrame, name: str, limit: int = INLINE_LEVEL_LIMIT
) -> list[str] | None:
    """The levels of one column as a sorted list, or None if there are more than ``limit``."""
    levels = (
        rows.select(quoted_column(name))
        .dropna()
        .distinct()
        .orderBy(quoted_column(name))
        .take(limit + 1)
    )
    return [level for (level,) in levels] if len(levels) <= limit else None


def cross_join_levels(
    rows: DataFrame, name: str, levels: Sequence[str] | None
) -> DataFrame:
    """Repeat every row with each ``level`` of its column ``name``. ``levels`` is from ``few_levels``."""
    if levels is not None:
        return rows.withColumn(
            "level", explode(typed_literal(list(levels), "array<string>"))
        )
    table = fit_levels(rows, [name]).drop("column_name")
    repeated = rows.withColumn(
        "code", explode(sequence(lit(0), lit(table.count() - 1)))
    )
    return repeated.join(table, "code").drop("code")


def _summarize_levels(
    levels: DataFrame, columns: Sequence[str], limit: int
) -> LevelSummary:
    first_levels = sort_array(collect_list(when(col("code") < limit, col("level"))))
    found = levels.groupBy("column_name").agg(F.count("*"), first_levels).collect()
    known = {name: (count, values) for name, count, values in found}
    return {name: known.get(name, (0, [])) for name in columns}


def _select_column_levels(levels: DataFrame, name: str, *others: Column) -> DataFrame:
    return levels.filter(col("column_name") == name).select(
        col("level").alias(name), *others
    )


def _find_hot_values(rows: DataFrame, name: str) -> DataFrame:
    return find_hot_keys(rows.groupBy(name).count(), name)


def encode_categories(
    rows: DataFrame,
    levels: DataFrame | None,
    columns: Sequence[str],
    inline_limit: int = INLINE_LEVEL_LIMIT,
    summary: LevelSummary | None = None,
) -> DataFrame:
    """Add ``<column>_code``. An unseen value gets the number of levels, and null stays null.

    With a ``summary`` at hand no job is started, and ``levels`` is needed only for the columns that have many.
    """
    summary = (
        _summarize_levels(levels, columns, inline_limit) if summary is None else summary
    )
    joined, codes = rows, {}
    for name in columns:
        count, values = summary[name]
        if count <= inline_limit:
            code = (
                nullifzero(
                    array_position(
                        typed_literal(values, "array<string>"), quoted_column(name)
                    )
                )
                - 1
            )
        else:
            table = _select_column_levels(
                levels, name, col("code").alias(f"{name}_code")
            )
            joined = lookup(joined, table, name, hot=_find_hot_values(rows, name))
            code = quoted_column(f"{name}_code")
        codes[f"{name}_code"] = when(
            quoted_column(name).isNotNull(), coalesce(code, lit(count))
        ).cast("int")
    return joined.withColumns(codes)


def _count_levels_at_or_below(
    rows: DataFrame, levels: DataFrame, name: str
) -> DataFrame:
    """Each distinct value of a column with the number of levels at or below it."""
    values = (
        rows.select(name, lit(0).alias("is_level"))
        .dropna()
        .union(_select_column_levels(levels, name, lit(1)))
    )
    merged = values.groupBy(name).agg(F.max("is_level").alias("is_level"))
    placed = add_running_totals(
        merged.withColumn("column_name", lit(name)), "column_name", name, ["is_level"]
    )
    return placed.select(name, col("is_level_before") + col("is_level"))


def encode_ranks(
    rows: DataFrame,
    levels: DataFrame | None,
    ranks: Mapping[str, str],
    inline_limit: int = INLINE_LEVEL_LIMIT,
    summary: LevelSummary | None = None,
) -> DataFrame:
    """Add each value's position among the levels. ``ranks`` maps numeric columns to the names to add.

    An unseen value takes the rank of the nearest lower level, or 0, and null ranks after all levels.
    """
    summary = (
        _summarize_levels(levels, list(ranks), inline_limit)
        if summary is None
        else summary
    )
    ranked = rows
    for name, rank in ranks.items():
        count, values = summary[name]
        # The new column first counts the levels at or below the value.
        if count == 0:
            ranked = ranked.withColumn(rank, lit(0))
        elif count <= inline_limit:
            ranked = Bucketizer(
                splits=[-math.inf, *values, math.inf], inputCol=name, outputCol=rank
            ).transform(ranked)
        else:
            table = _count_levels_at_or_below(rows, levels, name).toDF(name, rank)
            ranked = lookup(ranked, table, name, hot=_find_hot_values(rows, name))
        position = when(quoted_column(name).isNull(), count).otherwise(
            greatest(quoted_column(rank) - 1, lit(0))
        )
        ranked = ranked.withColumn(rank, position.cast("int"))
    return ranked
