"""Per-column statistics of a flat table. Every scan covers all the columns at once.

Exact medians and modes are computed from value counts. Spark's ``median`` and ``mode``
would instead hold every distinct value of a column in the memory of one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType

from riskframe.functions.columns import quoted_column, create_literal_df
from riskframe.functions.numbers import nan_to_null
from riskframe.operators.labels import class_counts
from riskframe.operators.ordering import add_running_totals
from riskframe.operators.quantiles import SKETCH_ACCURACY, coarsen_values
from riskframe.schemas import LABEL

# Statistics are computed over all rows and per label class.
POPULATIONS = ("global", "class_0", "class_1")

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
SKETCH_LOG2_REGISTERS = 15


def get_numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so that missing values are always null."""
    float_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return rows.withColumns(
        {name: nan_to_null(quoted_column(name)) for name in float_cols}
    )


def unpivot_columns(
    rows: DataFrame, value_exprs: Mapping[str, Column], *id_cols: Column | str
) -> DataFrame:
    """Unpivot to one ``(column_name, value)`` row per input row and ``value_exprs`` entry, keeping ``id_cols``."""
    stack_args = [
        arg for name, value in value_exprs.items() for arg in (lit(name), value)
    ]
    return rows.select(
        *id_cols,
        stack(lit(len(value_exprs)), *stack_args).alias("column_name", "value"),
    )


def reindex_by_column_name(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reindex ``stats`` to ``columns``, adding a row of nulls for each missing column name."""
    column_names = create_literal_df(
        stats.sparkSession, zip(columns), "column_name string"
    )
    return column_names.join(stats, "column_name", "left")


def profile_nulls(
    rows: DataFrame, columns: Sequence[str], *group_cols: Column | str
) -> DataFrame:
    """Compute the count and fraction of null or NaN values per column, optionally per group. Supports streaming."""
    non_null_counts = (
        struct(
            lit(name).alias("column_name"), count(quoted_column(name)).alias("present")
        )
        for name in columns
    )
    counts = (
        replace_nan_with_null(rows)
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"), array(*non_null_counts).alias("columns"))
    )
    missing_count = col("row_count") - col("present")
    return counts.select("*", inline("columns")).select(
        *counts.columns[: len(group_cols)],
        "column_name",
        "row_count",
        missing_count.alias("missing_count"),
        try_divide(missing_count, "row_count").alias("missing_share"),
    )


def unpivot_numeric_columns(
    rows: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot numeric and boolean columns, casting to double and replacing NaN with null."""
    unpivoted = unpivot_columns(
        rows, {name: quoted_column(name).cast("double") for name in columns}, *id_cols
    )
    return unpivoted.withColumn("value", nan_to_null(col("value")))


def value_counts(unpivoted: DataFrame, label: str = LABEL) -> DataFrame:
    """Count each non-null value of each unpivoted column in each of ``POPULATIONS``."""
    non_null = unpivoted.filter(col("value").isNotNull())
    return non_null.groupBy("column_name", "value").agg(
        count("*").alias("global"), *class_counts(label)
    )


def medians(rows: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """Compute the exact median of each column, overall and per class; null if there are no values."""
    unpivoted = unpivot_numeric_columns(rows, columns, label)
    coarsened_value = coarsen_values(
        unpivoted, rows.count(), [0.5], subsets=[col(label) == 0, col(label) == 1]
    )
    counts = value_counts(unpivoted.withColumn("value", coarsened_value), label)

    def median(population: str) -> Column:
        count_before = col(f"{population}_before")
        total = col(f"{population}_total")
        in_population = col(population) > 0
        lower = F.min(
            when(
                in_population & (2 * (count_before + col(population)) >= total),
                col("value"),
            )
        )
        upper = F.max(when(in_population & (2 * count_before <= total), col("value")))
        return (
            when(lower == upper, lower)
            .otherwise(lower / 2 + upper / 2)
            .alias(f"{population}_median")
        )

    cumulative_counts = add_running_totals(counts, "column_name", "value", POPULATIONS)
    return reindex_by_column_name(
        cumulative_counts.groupBy("column_name").agg(*map(median, POPULATIONS)), columns
    )


def modes(rows: DataFrame, columns: Sequence[str], label: str = LABEL) -> DataFrame:
    """Compute the mode of each column as a string, overall and per class.

    Ties are broken by the smallest value, and a class without values falls back to the global mode.
    """
    counts = value_counts(
        unpivot_columns(
            rows, {name: quoted_column(name).cast("string") for name in columns}, label
        ),
        label,
    )

    def mode(population: str) -> Column:
        negated_count = -col(population)
        return F.min(
            when(negated_count < 0, struct(negated_count.alias("rarity"), "value"))
        )["value"]

    mode_exprs = (
        coalesce(mode(name), mode("global")).alias(f"{name}_mode")
        for name in POPULATIONS
    )
    return reindex_by_column_name(
        counts.groupBy("column_name").agg(*mode_exprs), columns
    )


def approx_medians(
    rows: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Estimate the median of each column, overall and per class, using fixed-size sketches."""
    population_filters = {
        "all": lit(True),
        "class_0": col(label) == 0,
        "class_1": col(label) == 1,
    }
    agg_exprs = []
    for name, condition in population_filters.items():
        value = when(condition, col("value"))
        median = percentile_approx(value, 0.5, SKETCH_ACCURACY)
        agg_exprs.append(
            struct(
                count(value).alias("value_count"), median.alias("approx_median")
            ).alias(name)
        )
    column_stats = (
        unpivot_numeric_columns(rows, columns, label)
        .groupBy("column_name")
        .agg(*agg_exprs)
    )
    stats = reindex_by_column_name(column_stats, columns).unpivot(
        "column_name", list(population_filters), "population", "figures"
    )
    return stats.select("column_name", "population", "figures.*").fillna(
        0, "value_count"
    )


def approx_level_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of each column."""
    # Hashing gives all columns the same type and keeps the sketch from skipping empty strings.
    hashes = {
        name: when(quoted_column(name).isNotNull(), xxhash64(quoted_column(name)))
        for name in columns
    }
    estimates = (
        unpivot_columns(replace_nan_with_null(rows), hashes)
        .groupBy("column_name")
        .agg(
            count("value").alias("value_count"),
            hll_sketch_estimate(hll_sketch_agg("value", SKETCH_LOG2_REGISTERS)).alias(
                "approx_levels"
            ),
        )
    )
    return reindex_by_column_name(estimates, columns).fillna(0)
