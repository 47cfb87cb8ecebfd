"""Find training columns whose missingness is associated with the label, then flag and impute their missing values."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    when,
)

from riskframe.functions.columns import quoted_column, create_literal_df
from riskframe.functions.numbers import nan_to_null
from riskframe.functions.statistics import chi2_tail, yates_chi2
from riskframe.operators.profiling import (
    POPULATIONS,
    medians,
    modes,
    profile_nulls,
    get_numeric_columns,
    replace_nan_with_null,
)
from riskframe.schemas import LABEL

MUST_IMPUTE = "must-impute"
NOT_NECESSARY = "not-necessary"
FLAG_SUFFIX = "_missing"
FILL_MODES = ("global", "grouped")

# Missingness is informative if its association with the label has a p-value below this threshold.
SIGNIFICANCE_LEVEL = 0.05
# When the test cannot be run, missingness is informative if the missing rate exceeds this threshold.
FALLBACK_MISSING_RATE_THRESHOLD = 0.05

# Cells of the 2x2 contingency table, keyed by (is_missing, label).
_CONTINGENCY_CELLS = {
    (True, 0): "missing_0",
    (True, 1): "missing_1",
    (False, 0): "present_0",
    (False, 1): "present_1",
}


@dataclass(frozen=True)
class FillValues:
    """Overall and per-class imputation values for one column."""

    column_name: str
    overall: float | str | None
    class_0: float | str | None
    class_1: float | str | None


def _count_missing_by_class(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Count missing and non-missing rows per class for each column that has missing values."""
    if label not in df.columns:
        raise ValueError(f"The label column '{label}' is absent.")
    class_label = when(col(label).isin(0, 1), col(label)).alias("class_no")
    counts = {
        True: col("missing_count"),
        False: col("row_count") - col("missing_count"),
    }
    cells = (
        F.sum(when(col("class_no") == value, counts[is_missing]).otherwise(0)).alias(
            name
        )
        for (is_missing, value), name in _CONTINGENCY_CELLS.items()
    )
    return (
        profile_nulls(df, columns, class_label)
        .groupBy("column_name")
        .agg(
            (F.sum("missing_count") / F.sum("row_count")).alias("missing_share"), *cells
        )
        .filter(col("missing_share") > 0)
    )


def build_missingness_crosstab(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Count labelled rows by ``is_missing`` and label, returning four rows per column with missing values."""
    cells = (
        struct(
            lit(is_missing).alias("is_missing"),
            lit(value).alias(label),
            col(name).alias("row_count"),
        )
        for (is_missing, value), name in _CONTINGENCY_CELLS.items()
    )
    return _count_missing_by_class(df, columns, label).select(
        "column_name", inline(array(*cells))
    )


def run_missingness_test(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Run a chi-squared test of missingness against the label and return a verdict per column with missing values.

    If the contingency table has an empty cell, the test is skipped and the verdict depends only on the missing rate.
    """
    cells = [col(name) for name in _CONTINGENCY_CELLS.values()]
    is_testable = least(*cells) > 0
    chi2 = when(is_testable, yates_chi2(*cells))
    fallback_p_value = when(
        col("missing_share") > FALLBACK_MISSING_RATE_THRESHOLD, 0.0
    ).otherwise(1.0)
    verdict = when(col("p_value") < SIGNIFICANCE_LEVEL, MUST_IMPUTE).otherwise(
        NOT_NECESSARY
    )
    return (
        _count_missing_by_class(df, columns, label)
        .select(
            "column_name",
            "missing_share",
            is_testable.alias("tested"),
            chi2.alias("chi2"),
        )
        .withColumn("p_value", coalesce(chi2_tail(col("chi2")), fallback_p_value))
        .withColumn("verdict", verdict)
    )


def _collect_verdicts(
    df: DataFrame, columns: Sequence[str], label: str
) -> dict[str, str]:
    """Collect the verdict per column with missing values, skipping all-null text columns, which have no fill value."""
    is_imputable = col("column_name").isin(get_numeric_columns(df)) | (
        col("missing_share") < 1
    )
    verdicts_df = (
        run_missingness_test(df, columns, label)
        .filter(is_imputable)
        .select("column_name", "verdict")
    )
    return dict(sorted(verdicts_df.collect()))


def find_columns_to_impute(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> list[str]:
    """Return the ``columns`` that require imputation, sorted by name."""
    return [
        name
        for name, verdict in _collect_verdicts(df, columns, label).items()
        if verdict == MUST_IMPUTE
    ]


def build_imputation_strategy(
    df: DataFrame,
    columns: Sequence[str],
    label: str = LABEL,
    flag_only: Sequence[str] = (),
) -> DataFrame:
    """Return one row per column with missing values: its verdict and, if it must be imputed, its flag and fill values.

    Numeric columns use the median and all others use the mode. No fill values are fitted for ``flag_only`` columns.
    """
    verdicts = _collect_verdicts(df, columns, label)
    impute_columns = [
        name
        for name, verdict in verdicts.items()
        if verdict == MUST_IMPUTE and name not in flag_only
    ]
    numeric_columns = get_numeric_columns(df)

    def collect_statistic(
        statistic_fn: Callable[..., DataFrame], names: list[str]
    ) -> dict[str, list]:
        return (
            {name: values for name, *values in statistic_fn(df, names, label).collect()}
            if names
            else {}
        )

    numeric_fills = collect_statistic(
        medians, [name for name in impute_columns if name in numeric_columns]
    )
    text_fills = collect_statistic(
        modes, [name for name in impute_columns if name not in numeric_columns]
    )
    null_fills = [None] * len(POPULATIONS)
    strategy_rows = []
    for name, verdict in verdicts.items():
        flag_name = name + FLAG_SUFFIX if verdict == MUST_IMPUTE else None
        strategy_rows.append(
            (
                name,
                verdict,
                flag_name,
                *numeric_fills.get(name, null_fills),
                *text_fills.get(name, null_fills),
            )
        )
    fill_schema = ", ".join(
        f"{group}_{kind}"
        for kind in ("number double", "text string")
        for group in POPULATIONS
    )
    return create_literal_df(
        df.sparkSession,
        strategy_rows,
        f"column_name string, verdict string, flag_name string, {fill_schema}",
    )


def collect_fill_values(strategy_df: DataFrame) -> list[FillValues]:
    """Collect fill values from a new or persisted ``build_imputation_strategy`` result (at most one row per column)."""
    fills = []
    for row in sorted(strategy_df.filter(col("verdict") == MUST_IMPUTE).collect()):
        kind = "number" if row["global_text"] is None else "text"
        fills.append(
            FillValues(
                row["column_name"],
                *(row[f"{population}_{kind}"] for population in POPULATIONS),
            )
        )
    return fills


def fit_fill_values(
    df: DataFrame,
    columns: Sequence[str],
    label: str = LABEL,
    flag_only: Sequence[str] = (),
) -> list[FillValues]:
    """Fit fill values for the columns with informative missingness."""
    return collect_fill_values(build_imputation_strategy(df, columns, label, flag_only))


def cast_numeric_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the numeric ``columns`` to double so that they can hold a median, replacing NaN with null."""
    return df.withColumns(
        {
            name: nan_to_null(quoted_column(name))
            for name in get_numeric_columns(df)
            if name in columns
        }
    )


def add_missing_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 0/1 ``<column>_missing`` flag for each of ``columns`` found in ``df``. Call this before imputing."""
    flags = {
        name + FLAG_SUFFIX: quoted_column(name).isNull().cast("int")
        for name in columns
        if name in df.columns
    }
    return replace_nan_with_null(df).withColumns(flags)


def fill_missing(
    df: DataFrame, fills: Sequence[FillValues], mode: str = "global", label: str = LABEL
) -> DataFrame:
    """Impute missing values with the overall fill value, or the per-class value if ``mode='grouped'``.

    Grouped imputation leaks the label into the features. Use it for analysis only, never for model training.
    """
    if mode not in FILL_MODES:
        raise ValueError(f"Unknown fill mode '{mode}'; use one of {FILL_MODES}.")
    if mode == "grouped" and label not in df.columns:
        raise ValueError(f"Grouped filling needs the label column '{label}'.")
    fills = [fill for fill in fills if fill.column_name in df.columns]
    df = cast_numeric_to_double(df, [fill.column_name for fill in fills])

    def impute_column(fill: FillValues) -> Column:
        if mode == "global":
            value = lit(fill.overall)
        else:
            value = when(col(label) == 0, fill.class_0).when(
                col(label) == 1, fill.class_1
            )
        return coalesce(
            quoted_column(fill.column_name),
            value.cast(df.schema[fill.column_name].dataType),
        )

    return df.withColumns({fill.column_name: impute_column(fill) for fill in fills})


def add_telephone_flag(df: DataFrame) -> DataFrame:
    """Replace the ``telephone`` column, if present, with a 0/1 ``has_telephone`` flag."""
    if "telephone" not in df.columns:
        return df
    return df.withColumn(
        "has_telephone", col("telephone").isNotNull().cast("int")
    ).drop("telephone")


def _flag_entries(columns: Sequence[str]) -> Column:
    flag_names = sorted(name + FLAG_SUFFIX for name in columns)
    entries = array(
        *(
            struct(lit(name).alias("flag_name"), quoted_column(name).alias("flag"))
            for name in flag_names
        )
    )
    return entries.cast("array<struct<flag_name: string, flag: int>>")


def unpivot_flags(flagged_df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Unpivot the missing flags to ``(key, flag_name, flag)`` rows, so the schema does not depend on ``columns``."""
    return flagged_df.select(key, inline(_flag_entries(columns)))


def concat_flags(flagged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the flags of ``columns`` with ``missing_flags``, the comma-separated names of the flags that are set."""
    active_flags = F.filter(_flag_entries(columns), lambda entry: entry["flag"] == 1)[
        "flag_name"
    ]
    concatenated_df = flagged_df.withColumn(
        "missing_flags", array_join(active_flags, ",")
    )
    return concatenated_df.drop(*(name + FLAG_SUFFIX for name in columns))
