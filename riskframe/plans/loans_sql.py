"""DuckDB SQL equivalents of the queries in ``plans.loans``."""

from riskframe.plans.common_sql import SPACE, days_between, integer, number, union_all
from riskframe.plans.imputation_sql import build_imputed_applications_sql
from riskframe.schemas import CATEGORICAL_FEATURES, LOAN_FEATURES, NUMERIC_FEATURES

_LABELS = """(
    SELECT * FROM loan_outcomes WHERE defaulted IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY reported_at DESC, defaulted DESC) = 1
)"""

_WITHOUT_NAN = ", ".join(
    f"{number(name)} AS {name}"
    for name in ("checking_balance", "amount", "savings_balance")
)
ATTACH_LABELS_SQL = f"""
SELECT * EXCLUDE (submitted_at, reported_at) REPLACE ({_WITHOUT_NAN})
FROM loan_applications LEFT JOIN {_LABELS} USING (application_id)
"""

STREAM_ATTACH_LABELS_SQL = f"""
SELECT DISTINCT application_id, submitted_at, defaulted, reported_at,
       {days_between("submitted_at", "reported_at")} AS days_to_label
FROM loan_applications JOIN {_LABELS} USING (application_id)
"""


def _code(name: str) -> str:
    levels = f"(SELECT coalesce(list(DISTINCT {name} ORDER BY {name}), []) FROM loan_history WHERE {name} IS NOT NULL)"
    code = f"coalesce(list_position({levels}, {name}) - 1, len({levels}))"
    return f"if({name} IS NULL, NULL, {code})::INTEGER AS {name}_code"


CATEGORICAL_ENCODING_SQL = f"""
SELECT application_id, {", ".join(map(_code, CATEGORICAL_FEATURES))} FROM loan_applications
"""


def _months(text: str) -> str:
    first_token = (
        f"regexp_split_to_array(regexp_replace({text}, '^{SPACE}+', ''), '{SPACE}')[1]"
    )
    return f"{integer(first_token)} * CASE WHEN {text} LIKE '%month%' THEN 1 WHEN {text} LIKE '%year%' THEN 12 END"


def _ordinal(text: str) -> str:
    return f"coalesce(({_months(text)})::VARCHAR, 'nan')"


def _rank(text: str) -> str:
    months = _months("applications." + text)
    return f"""(
        SELECT if({months} IS NULL, count(level), greatest(count(*) FILTER (level <= {months}) - 1, 0))::INTEGER
        FROM (SELECT DISTINCT {_months(text)} AS level FROM loan_history)
    )"""


DURATION_TO_MONTHS_SQL = f"""
SELECT application_id, {_months("employment_length")} AS employment_months,
       {_months("residence_history")} AS residence_months
FROM loan_history
"""

ORDINAL_ENCODING_SQL = f"""
SELECT application_id,
       {_ordinal("employment_length")} AS employment_ordinal, {_rank("employment_length")} AS employment_rank,
       {_ordinal("residence_history")} AS residence_ordinal, {_rank("residence_history")} AS residence_rank
FROM loan_applications AS applications
"""

_PLAN_GROUP = """
    CASE WHEN installment_plan IN ('bank', 'stores') THEN 'Bank/Stores Plan' WHEN installment_plan = 'none' THEN 'None'
    END AS installment_plan_grouped
"""
REGROUP_INSTALLMENT_PLAN_SQL = (
    f"SELECT application_id, installment_plan, {_PLAN_GROUP} FROM loan_history"
)

_AMOUNT = number("amount")
_CHECKING = f"coalesce({number('checking_balance')}, 0)"
_SAVINGS = f"coalesce({number('savings_balance')}, 0)"
_RATIOS = {
    "loan_per_month": f"{_AMOUNT} / if(months_loan_duration = 0, 1e-6, months_loan_duration)",
    "loan_to_checking_ratio": f"{_AMOUNT} / nullif({_CHECKING} + 1e-6, 0)",
    "loan_to_savings_ratio": f"{_AMOUNT} / nullif({_SAVINGS} + 1e-6, 0)",
    "loan_to_total_ratio": f"{_AMOUNT} / nullif({_CHECKING} + {_SAVINGS} + 1e-6, 0)",
}
_RATIO_COLUMNS = ", ".join(f"{ratio} AS {name}" for name, ratio in _RATIOS.items())
LOAN_RATIOS_SQL = f"SELECT application_id, {_RATIO_COLUMNS} FROM loan_history"

JOB_FOREIGN_INTERACTIONS_SQL = """
SELECT application_id, 'job_' || level || '_AND_foreign' AS feature_name,
       (foreign_worker IS NOT DISTINCT FROM 'yes')::INTEGER AS is_foreign_worker,
       (job IS NOT DISTINCT FROM level)::INTEGER AS job_flag, job_flag * is_foreign_worker AS interaction
FROM (SELECT *, unnest((SELECT list(DISTINCT job) FROM loan_history WHERE job IS NOT NULL)) AS level FROM loan_history)
"""

CATEGORICAL_CROSSES_SQL = """
SELECT application_id,
       coalesce(job, 'nan') || '_' || coalesce(housing, 'nan') AS job_housing_interaction,
       coalesce(personal_status, 'nan') || '_' || coalesce(housing, 'nan') AS personal_status_housing_interaction,
       coalesce(credit_history, 'nan') || '_' || coalesce(purpose, 'nan') AS credit_history_purpose_interaction
FROM loan_history
"""


def _build_featurize_sql(fill: bool) -> str:
    return f"""
    SELECT * EXCLUDE (employment_length, residence_history),
           {_ordinal("employment_length")} AS employment_ordinal, {_ordinal("residence_history")} AS residence_ordinal,
           {_PLAN_GROUP}, {_RATIO_COLUMNS}
    FROM ({build_imputed_applications_sql(fill)})
    """


FEATURIZE_APPLICATIONS_SQL = _build_featurize_sql(fill=True)
FEATURIZE_WITHOUT_FILLS_SQL = _build_featurize_sql(fill=False)

DEFAULT_RATE_BY_LEVEL_SQL = union_all(
    f"""SELECT '{name}' AS column_name, {name} AS level_value, count(*) AS row_count,
               sum(defaulted)::BIGINT AS default_count, avg(defaulted) AS default_rate
        FROM loan_history WHERE defaulted IN (0, 1) GROUP BY {name}"""
    for name in CATEGORICAL_FEATURES
)

# Compute AUC from the rank sum of defaulted loans (Mann-Whitney U), assigning ties their average rank.
LOAN_FEATURE_AUC_SQL = union_all(
    f"""SELECT '{name}' AS feature_name, count(*) FILTER (defaulted = 1) AS default_count,
               count(*) FILTER (defaulted = 0) AS repaid_count,
               (sum(mean_rank * defaulted) - default_count * (default_count + 1) / 2)
                   / nullif(default_count * repaid_count, 0) AS auc,
               max(abs(defaults_so_far - repaid_so_far)) AS ks
        FROM (
            SELECT defaulted, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
                   sum(defaulted) OVER rising / nullif(sum(defaulted) OVER (), 0) AS defaults_so_far,
                   sum(1 - defaulted) OVER rising / nullif(sum(1 - defaulted) OVER (), 0) AS repaid_so_far
            FROM (SELECT {number(f"({value_expr})")} AS x, defaulted FROM loan_history)
            WHERE x IS NOT NULL AND defaulted IN (0, 1)
            WINDOW rising AS (ORDER BY x)
        )"""
    for name, value_expr in (
        {name: name for name in NUMERIC_FEATURES} | _RATIOS
    ).items()
)


def _build_drift_sql(name: str) -> str:
    value_expr = number(name) if name in NUMERIC_FEATURES else name
    cut_points = """
        SELECT DISTINCT min(x) AS cut
        FROM (
            SELECT *, unnest(range(1, 10)) AS k
            FROM (SELECT x, count(*) OVER (ORDER BY x) AS reached, count(*) OVER () AS n FROM past WHERE x IS NOT NULL)
        )
        WHERE 10 * reached >= k * n GROUP BY k
    """
    numeric_bin = f"if(x IS NULL, NULL, (SELECT count(*) FROM ({cut_points}) WHERE cut < sides.x))"
    return f"""(
        WITH past AS (SELECT {value_expr} AS x FROM loan_history),
        sides AS (
            SELECT x, 1 AS was, 0 AS now FROM past
            UNION ALL SELECT {value_expr}, 0, 1 FROM (SELECT DISTINCT * FROM loan_applications)
        ),
        bins AS (
            SELECT sum(was) AS before, sum(now) AS after,
                   greatest(before / sum(before) OVER (), 0.0001) AS h,
                   greatest(after / sum(after) OVER (), 0.0001) AS a
            FROM (SELECT *, {numeric_bin if name in NUMERIC_FEATURES else "x"} AS bin FROM sides) GROUP BY bin
        )
        SELECT '{name}' AS column_name, count(*) AS bin_count,
               if(sum(before) > 0 AND sum(after) > 0, sum((a - h) * ln(a / h)), NULL) AS psi,
               coalesce(sum(after) FILTER (before = 0), 0)::BIGINT AS unseen_count
        FROM bins
    )"""


FEATURE_DRIFT_SQL = union_all(
    _build_drift_sql(name) for name in LOAN_FEATURES if name != "telephone"
)


def _build_woe_bins_sql(name: str) -> str:
    training = "loan_history WHERE defaulted IN (0, 1)"
    if name not in (*NUMERIC_FEATURES, "employment_length", "residence_history"):
        bin_label = (
            "if(telephone IS NULL, NULL, 'present')" if name == "telephone" else name
        )
        return f"SELECT '{name}', {bin_label}, NULL::DOUBLE, defaulted FROM {training}"
    value_expr = number(name) if name in NUMERIC_FEATURES else _months(name)
    return f"""(
        WITH cells AS (SELECT ({value_expr})::DOUBLE AS value, defaulted FROM {training}),
        ranked AS (
            SELECT value, count(*) OVER (ORDER BY value) AS reached, count(*) OVER () AS total
            FROM cells WHERE value IS NOT NULL
        ), cuts AS (
            SELECT DISTINCT min(value) AS cut FROM ranked, range(1, 10) AS steps(k)
            WHERE 10 * reached >= k * total GROUP BY k
        )
        SELECT '{name}', if(value IS NULL, NULL, (SELECT count(*) FROM cuts WHERE cut < value))::VARCHAR, *
        FROM cells
    )"""


INFORMATION_VALUE_SQL = f"""
WITH bins AS (
    SELECT column_name, bin_label, min(value) AS min_value, max(value) AS max_value,
           count(*) FILTER (defaulted = 1) AS default_count, count(*) FILTER (defaulted = 0) AS repaid_count
    FROM ({union_all(map(_build_woe_bins_sql, LOAN_FEATURES))}) AS cells(column_name, bin_label, value, defaulted)
    GROUP BY ALL
), shares AS (
    SELECT *, (default_count + 0.5::DOUBLE) / sum(default_count + 0.5::DOUBLE) OVER feature AS d,
           (repaid_count + 0.5::DOUBLE) / sum(repaid_count + 0.5::DOUBLE) OVER feature AS r,
           if(sum(default_count) OVER feature > 0 AND sum(repaid_count) OVER feature > 0, ln(r / d), NULL) AS woe
    FROM bins WINDOW feature AS (PARTITION BY column_name)
)
SELECT * EXCLUDE (d, r), sum((r - d) * woe) OVER (PARTITION BY column_name) AS information_value FROM shares
"""

DEFAULT_VINTAGES_SQL = f"""
WITH applications AS (
    SELECT DISTINCT application_id, date_trunc('month', submitted_at) AS first_day FROM loan_applications
), defaults AS (
    SELECT first_day, greatest(date_diff('month', first_day, min(notices.reported_at)), 0) AS months_since
    FROM applications JOIN {_LABELS} AS labels USING (application_id) JOIN loan_outcomes notices USING (application_id)
    WHERE labels.defaulted = 1 AND notices.defaulted = 1
    GROUP BY application_id, first_day
), observed AS (
    SELECT max(greatest(first_day, reported_at)) AS last_day
    FROM applications LEFT JOIN loan_outcomes USING (application_id)
), grid AS (
    SELECT first_day, application_count, unnest(range(date_diff('month', first_day, last_day) + 1)) AS months_since
    FROM (SELECT first_day, count(*) AS application_count FROM applications GROUP BY first_day), observed
)
SELECT strftime(grid.first_day, '%Y-%m') AS vintage, grid.months_since::INTEGER AS months_since, application_count,
       count(*) FILTER (defaults.months_since = grid.months_since) AS new_defaults,
       count(*) FILTER (defaults.months_since <= grid.months_since) AS cumulative_defaults,
       cumulative_defaults / application_count AS cumulative_default_rate
FROM grid LEFT JOIN defaults USING (first_day)
GROUP BY grid.first_day, grid.months_since, application_count
"""
