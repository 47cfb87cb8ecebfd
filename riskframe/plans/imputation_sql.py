"""DuckDB SQL equivalents of the queries in ``plans.imputation``."""

from riskframe.plans.common_sql import is_missing, number, union_all
from riskframe.schemas import LABEL, LOAN_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

NULL_PROFILE_SQL = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) FILTER ({is_missing(name)}) AS missing_count,
               missing_count / nullif(row_count, 0) AS missing_share
        FROM loan_history"""
    for name in (*LOAN_FEATURES, LABEL)
)

_MISSINGNESS_STATS = union_all(
    f"""SELECT '{name}' AS column_name, {name in NUMERIC_FEATURES} AS is_number, avg(gap::INTEGER) AS missing_share,
               count(*) FILTER (gap AND defaulted = 0) AS a, count(*) FILTER (gap AND defaulted = 1) AS b,
               count(*) FILTER (NOT gap AND defaulted = 0) AS c, count(*) FILTER (NOT gap AND defaulted = 1) AS d
        FROM (SELECT {is_missing(name)} AS gap, defaulted FROM loan_history) HAVING bool_or(gap)"""
    for name in LOAN_FEATURES
)

MISSINGNESS_CROSSTAB_SQL = f"""
SELECT column_name, unnest([true, true, false, false]) AS is_missing, unnest([0, 1, 0, 1]) AS defaulted,
       unnest([a, b, c, d]) AS row_count
FROM ({_MISSINGNESS_STATS})
"""

GLOBAL_AND_CLASS_MEDIANS_SQL = union_all(
    f"""SELECT '{name}' AS column_name, median(x) AS global_median,
               median(x) FILTER (defaulted = 0) AS class_0_median, median(x) FILTER (defaulted = 1) AS class_1_median
        FROM (SELECT {number(name)} AS x, defaulted FROM loan_history)"""
    for name in NUMERIC_FEATURES
)


def _mode(name: str, predicate: str = "true") -> str:
    return f"""(SELECT {name} FROM loan_history WHERE {name} IS NOT NULL AND {predicate}
                GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)"""


GLOBAL_AND_CLASS_MODES_SQL = union_all(
    f"""SELECT '{name}' AS column_name, {_mode(name)} AS global_mode,
               coalesce({_mode(name, "defaulted = 0")}, {_mode(name)}) AS class_0_mode,
               coalesce({_mode(name, "defaulted = 1")}, {_mode(name)}) AS class_1_mode"""
    for name in TEXT_FEATURES
)

IMPUTATION_STRATEGY_SQL = f"""
SELECT gaps.column_name, if(informative, 'must-impute', 'not-necessary') AS verdict,
       if(informative, gaps.column_name || '_missing', NULL) AS flag_name,
       global_median AS global_number, class_0_median AS class_0_number, class_1_median AS class_1_number,
       global_mode AS global_text, class_0_mode AS class_0_text, class_1_mode AS class_1_text
FROM (
    SELECT column_name, (a + b + c + d)::DOUBLE AS n,
           if(least(a, b, c, d) = 0, missing_share > 0.05,
              n * greatest(abs(a * d - b * c) - n / 2, 0) ** 2 / (a + b) / (c + d) / (a + c) / (b + d)
                  > 3.841458820694124) AS informative
    FROM ({_MISSINGNESS_STATS}) WHERE is_number OR missing_share < 1
) AS gaps
LEFT JOIN ({GLOBAL_AND_CLASS_MEDIANS_SQL}) AS medians ON medians.column_name = if(informative, gaps.column_name, NULL)
LEFT JOIN ({GLOBAL_AND_CLASS_MODES_SQL}) AS modes ON modes.column_name = if(informative, gaps.column_name, NULL)
"""

_WITH_STRATEGY = f"WITH strategy AS MATERIALIZED ({IMPUTATION_STRATEGY_SQL})"


def _lookup_fill_value(name: str, scope: str) -> str:
    value_type = "number" if name in NUMERIC_FEATURES else "text"
    return f"(SELECT {scope}_{value_type} FROM strategy WHERE column_name = '{name}')"


def _impute_column(name: str, fill_value: str) -> str:
    return f"coalesce({number(name) if name in NUMERIC_FEATURES else name}, {fill_value}) AS {name}"


def _class_fill_value(name: str) -> str:
    return f"CASE defaulted WHEN 0 THEN {_lookup_fill_value(name, 'class_0')} WHEN 1 THEN {_lookup_fill_value(name, 'class_1')} END"


IMPUTE_GLOBAL_SQL = f"""{_WITH_STRATEGY}
SELECT application_id, {", ".join(_impute_column(name, _lookup_fill_value(name, "global")) for name in LOAN_FEATURES)}, defaulted
FROM loan_history
"""

IMPUTE_GROUPED_SQL = f"""{_WITH_STRATEGY}
SELECT application_id, {", ".join(_impute_column(name, _class_fill_value(name)) for name in LOAN_FEATURES)}, defaulted
FROM loan_history
"""


def build_imputed_applications_sql(fill: bool) -> str:
    """Return SQL that adds missing indicators to the applications and imputes values if ``fill`` is true."""
    feature_cols = (name for name in LOAN_FEATURES if name != "telephone")
    feature_exprs = ", ".join(
        _impute_column(name, _lookup_fill_value(name, "global") if fill else "NULL")
        for name in feature_cols
    )
    flag_exprs = ", ".join(
        f"if({is_missing('raw.' + name)}, '{name}_missing', NULL)"
        for name in LOAN_FEATURES
    )
    return f"""{_WITH_STRATEGY}
    SELECT application_id, {feature_exprs}, (telephone IS NOT NULL)::INTEGER AS has_telephone,
           (SELECT coalesce(string_agg(flag_name, ',' ORDER BY flag_name), '') FROM strategy
            WHERE list_contains(gaps, flag_name)) AS missing_flags
    FROM (SELECT *, [{flag_exprs}] AS gaps FROM loan_applications AS raw)
    """


SMART_IMPUTER_SQL = build_imputed_applications_sql(fill=True)

STREAM_NULL_MONITOR_SQL = union_all(
    f"""SELECT date_trunc('week', submitted_at)::DATE AS week_start, '{name}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({is_missing(name)}) AS missing_count, missing_count / row_count AS missing_share,
               (SELECT avg({is_missing(name)}::INTEGER) FROM loan_history) AS history_share
        FROM loan_applications GROUP BY week_start"""
    for name in LOAN_FEATURES
)
