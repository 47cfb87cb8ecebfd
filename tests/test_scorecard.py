"""Compare the scorecard with a NumPy reference model fitted on bins computed by DuckDB."""

import math

import numpy as np
import pytest

from riskframe.ml.scorecard import apply_scorecard, build_scorecard
from riskframe.operators.loan_features import DURATION_FIELDS, add_duration_months
from riskframe.plans import models
from riskframe.plans.loans_sql import INFORMATION_VALUE_SQL
from riskframe.schemas import LOAN_HISTORY, NUMERIC_FEATURES
from riskframe.sources.tables import read_table
from tests.support import assert_rows_equal, create_df, records, run_sql

NUMERIC_COLUMNS = {name: name for name in NUMERIC_FEATURES} | {
    name: f"{key}_months" for key, name in DURATION_FIELDS.items()
}


def is_missing(value):
    return value is None or value != value


def test_scores_match_ridge_logistic_regression_on_woe(spark, data_dir):
    history, applications = (
        records(add_duration_months(read_table(spark, data_dir, name).distinct()))
        for name in ("loan_history", "loan_applications")
    )
    training_rows = [row for row in history if row["defaulted"] in (0, 1)]
    woe_query = f"SELECT column_name, bin_label, woe FROM ({INFORMATION_VALUE_SQL}) WHERE information_value >= 0.02"
    woe = {
        (name, bin_label): value
        for name, bin_label, value in run_sql(data_dir, woe_query).fetchall()
    }

    def encode_woe(rows, name):
        values = [row[NUMERIC_COLUMNS.get(name, name)] for row in rows]
        if name in NUMERIC_COLUMNS:
            training_values = sorted(
                row[NUMERIC_COLUMNS[name]]
                for row in training_rows
                if not is_missing(row[NUMERIC_COLUMNS[name]])
            )
            cuts = {
                training_values[math.ceil(decile * len(training_values) / 10) - 1]
                for decile in range(1, 10)
            }
            values = [
                None if is_missing(value) else str(sum(cut < value for cut in cuts))
                for value in values
            ]
        elif name == "telephone":
            values = [None if value is None else "present" for value in values]
        return [woe.get((name, value), 0.0) for value in values]

    def build_design_matrix(rows):
        return np.array(
            [
                [1.0] * len(rows),
                *(encode_woe(rows, name) for name in sorted({name for name, _ in woe})),
            ]
        ).T

    design_matrix = build_design_matrix(training_rows)
    labels = np.array([row["defaulted"] for row in training_rows])
    weights = np.zeros(design_matrix.shape[1])
    ridge = np.diag(np.arange(design_matrix.shape[1]) > 0)
    hessian_upper_bound = design_matrix.T @ design_matrix / 4 + ridge
    for _ in range(100_000):
        gradient = (
            design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - labels)
            + ridge @ weights
        )
        weights -= np.linalg.solve(hessian_upper_bound, gradient)

    repayment_odds = np.exp(-build_design_matrix(applications) @ weights).tolist()
    scores = [
        (1 / (1 + odds), 600 + 20 * math.log2(odds / 50)) for odds in repayment_odds
    ]
    expected = [
        (row["application_id"], *score) for row, score in zip(applications, scores)
    ]
    assert_rows_equal(models.train_scorecard(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], (None, None)),
        ([1, 1, None], (None, None)),
        ([1] + [0] * 100, (1 / 101, 620.0)),
    ],
)
def test_scorecard_without_features_has_only_base_points(spark, labels, expected):
    loans = [
        {"application_id": key, "defaulted": label} for key, label in enumerate(labels)
    ]
    history = create_df(spark, loans, LOAN_HISTORY)
    application = create_df(
        spark, [{"application_id": 7, "job": "unseen"}], LOAN_HISTORY
    )
    assert_rows_equal(
        apply_scorecard(build_scorecard(history), application), [(7, *expected)]
    )
