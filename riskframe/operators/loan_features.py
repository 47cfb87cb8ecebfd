"""Row-level features derived from loan application fields.

Transformations are skipped when their input columns are missing, except that regrouping requires the plan column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    try_divide,
    try_element_at,
    when,
)

from riskframe.functions.columns import (
    quoted_column,
    typed_literal,
    deduplicate_column_names,
)
from riskframe.functions.numbers import nan_to_null
from riskframe.functions.text import as_label, cross_categories, duration_months

# Free-text duration columns, keyed by the prefix of their derived columns.
DURATION_FIELDS = {"employment": "employment_length", "residence": "residence_history"}

# Bank and store plans have similar default rates, so they share one category.
INSTALLMENT_PLAN_GROUPS = {
    "bank": "Bank/Stores Plan",
    "stores": "Bank/Stores Plan",
    "none": "None",
}

# Pairs of categorical columns used for feature crosses.
CROSSED_FEATURES = (
    ("job", "housing"),
    ("personal_status", "housing"),
    ("credit_history", "purpose"),
)

# Replaces a zero loan term and is added to balances, so that a zero balance gives a very large ratio.
EPSILON = 1e-6
BALANCE_RATIOS = {
    "loan_to_checking_ratio": ("checking_balance",),
    "loan_to_savings_ratio": ("savings_balance",),
    "loan_to_total_ratio": ("checking_balance", "savings_balance"),
}
RATIO_FEATURES = ("loan_per_month", *BALANCE_RATIOS)


def _has_columns(rows: DataFrame, *names: str) -> bool:
    return set(names) <= set(rows.columns)


def _duration_fields(rows: DataFrame) -> dict[str, str]:
    return {
        prefix: name
        for prefix, name in DURATION_FIELDS.items()
        if _has_columns(rows, name)
    }


def add_duration_months(rows: DataFrame) -> DataFrame:
    """Add ``employment_months`` and ``residence_months``."""
    fields = _duration_fields(rows)
    return rows.withColumns(
        {
            f"{prefix}_months": duration_months(col(name))
            for prefix, name in fields.items()
        }
    )


def add_duration_ordinals(rows: DataFrame) -> DataFrame:
    """Replace each free-text duration with its length in months, as both a numeric and a categorical column."""
    labels = {
        f"{prefix}_ordinal": as_label(col(f"{prefix}_months"))
        for prefix in _duration_fields(rows)
    }
    return add_duration_months(rows).withColumns(labels).drop(*DURATION_FIELDS.values())


def regroup_installment_plan(
    rows: DataFrame, name: str = "installment_plan"
) -> DataFrame:
    """Add ``<name>_grouped``, which is null for plans not in ``INSTALLMENT_PLAN_GROUPS``."""
    if not _has_columns(rows, name):
        raise ValueError(f"The plan column '{name}' is absent.")
    plan_groups = typed_literal(INSTALLMENT_PLAN_GROUPS, "map<string, string>")
    return rows.withColumn(
        f"{name}_grouped", try_element_at(plan_groups, quoted_column(name))
    )


def add_loan_ratios(rows: DataFrame) -> DataFrame:
    """Add the ratios of the loan amount to the term in months and to the checking, savings and total balances."""
    if not _has_columns(rows, "amount"):
        return rows
    divisors = {}
    if _has_columns(rows, "months_loan_duration"):
        term = nan_to_null(col("months_loan_duration"))
        divisors["loan_per_month"] = when(term == 0, EPSILON).otherwise(term)
    for name, balance_columns in BALANCE_RATIOS.items():
        if _has_columns(rows, *balance_columns):
            divisors[name] = (
                sum(
                    coalesce(nan_to_null(col(column)), lit(0.0))
                    for column in balance_columns
                )
                + EPSILON
            )
    amount = nan_to_null(col("amount"))
    return rows.withColumns(
        {name: try_divide(amount, divisor) for name, divisor in divisors.items()}
    )


def cross_column_name(first: str, second: str) -> str:
    """Return the column name for the feature cross of two categorical columns."""
    return f"{first}_{second}_interaction"


def add_categorical_crosses(rows: DataFrame) -> DataFrame:
    """Add a feature cross for each pair in ``CROSSED_FEATURES``."""
    return rows.withColumns(
        {
            cross_column_name(*pair): cross_categories(*map(col, pair))
            for pair in CROSSED_FEATURES
            if _has_columns(rows, *pair)
        }
    )


def _is_foreign_worker() -> Column:
    return col("foreign_worker").eqNullSafe("yes").cast("int")


def _has_job(level: Column | str) -> Column:
    return col("job").eqNullSafe(level).cast("int")


def job_column_names(
    levels: Sequence[str], suffix: str = "_AND_foreign"
) -> dict[str, str]:
    """Map each job level to the column name ``job_<level><suffix>``, made unique by ``deduplicate_column_names``."""
    return dict(
        zip(
            levels,
            deduplicate_column_names(f"job_{level}{suffix}" for level in levels),
            strict=True,
        )
    )


def _add_new_columns(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    existing_names = {name.lower() for name in rows.columns}
    return rows.select(
        "*",
        *(
            column.alias(name)
            for name, column in columns.items()
            if name.lower() not in existing_names
        ),
    )


def add_job_indicators(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """One-hot encode ``job`` with a 0/1 column per level. Null or unseen jobs are 0 in every column."""
    return _add_new_columns(
        rows,
        {name: _has_job(level) for level, name in job_column_names(levels, "").items()},
    )


def add_job_interactions(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add ``is_foreign_worker`` and its interaction with each job indicator, preserving existing interaction columns."""
    if not _has_columns(rows, "job", "foreign_worker"):
        return rows
    interactions = {
        name: _has_job(level) * col("is_foreign_worker")
        for level, name in job_column_names(levels).items()
    }
    return _add_new_columns(
        rows.withColumn("is_foreign_worker", _is_foreign_worker()), interactions
    )


def build_job_interaction_rows(cross_joined_df: DataFrame, key: str) -> DataFrame:
    """Return job indicators and interactions in long format, which supports any number of levels.

    The input must already be cross joined with each job ``level``.
    """
    level = col("level")
    return cross_joined_df.select(
        key,
        concat(lit("job_"), level, lit("_AND_foreign")).alias("feature_name"),
        _is_foreign_worker().alias("is_foreign_worker"),
        _has_job(level).alias("job_flag"),
        (_has_job(level) * _is_foreign_worker()).alias("interaction"),
    )
