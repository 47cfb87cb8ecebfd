"""Points-based scorecard: logistic regression on weight of evidence (WoE), stored as a human-readable table.

An application's score is the base points plus the points for its bin in each selected feature. The scorecard has
one row per bin, plus one row with a null ``column_name`` for the base points.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    exp,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from riskframe.functions.columns import typed_literal, create_literal_df
from riskframe.ml.model import PROBABILITY_COLUMN
from riskframe.operators import evidence
from riskframe.operators.joins import lookup
from riskframe.operators.labels import filter_labelled
from riskframe.schemas import LABEL
from riskframe.workspace import stage_as_parquet

MIN_INFORMATION_VALUE = 0.02
# Score scaling: the score at 50:1 good-to-bad odds, and the points to double the odds (PDO).
ANCHOR_SCORE = 600
ANCHOR_ODDS = 50
POINTS_TO_DOUBLE_ODDS = 20

_POINTS_PER_LOG_ODDS = POINTS_TO_DOUBLE_ODDS / math.log(2)
_EVEN_ODDS_SCORE = ANCHOR_SCORE - _POINTS_PER_LOG_ODDS * math.log(ANCHOR_ODDS)
_MAX_NEWTON_STEPS = 50
_KEY_COLUMN = "application_id"


def build_scorecard(history_df: DataFrame) -> DataFrame:
    """Build a ``(column_name, bin_label, up_to, woe, points)`` scorecard from labelled loans with unique IDs.

    ``up_to`` is the upper bound of a numeric bin. The base points are null unless both classes are present.
    """
    train_df = filter_labelled(history_df)
    cut_points = evidence.compute_decile_cuts(train_df)
    bins_df = stage_as_parquet(
        evidence.compute_weights_of_evidence(train_df, cut_points), "evidence"
    )
    information_values = dict(
        bins_df.groupBy("column_name").agg(F.max("information_value")).collect()
    )
    features = sorted(
        name
        for name, iv in information_values.items()
        if iv is not None and iv >= MIN_INFORMATION_VALUE
    )
    bins_df = bins_df.filter(col("column_name").isin(features))

    base_points, weights = None, []
    if any(iv is not None for iv in information_values.values()):
        examples_df = _lookup_bin_values(
            train_df, bins_df, "woe", features, cut_points, LABEL
        ).select(LABEL, "values")
        intercept, *weights = _fit_ridge_logistic_regression(
            stage_as_parquet(examples_df, "evidence-rows"), len(features)
        )
        base_points = _EVEN_ODDS_SCORE - _POINTS_PER_LOG_ODDS * intercept

    name = col("column_name")
    upper_bound = get(
        typed_literal(cut_points, "map<string, array<double>>")[name],
        col("bin_label").try_cast("int"),
    )
    weight = typed_literal(
        dict(zip(features, weights, strict=True)), "map<string, double>"
    )[name]
    points = -_POINTS_PER_LOG_ODDS * weight * col("woe")
    scorecard_df = bins_df.select(
        name, "bin_label", upper_bound.alias("up_to"), "woe", points.alias("points")
    )
    base_points_df = create_literal_df(
        history_df.sparkSession, [(base_points,)], "points double"
    )
    return scorecard_df.unionByName(base_points_df, allowMissingColumns=True)


def apply_scorecard(scorecard_df: DataFrame, applications_df: DataFrame) -> DataFrame:
    """Return each application's probability of default and ``score``. IDs must be unique; unseen bins score 0 points."""
    feature_rows = (
        scorecard_df.groupBy("column_name")
        .agg(sort_array(collect_list("up_to")), F.max("points"))
        .collect()
    )
    cut_points = {
        name: upper_bounds for name, upper_bounds, _ in feature_rows if name is not None
    }
    (base_points,) = (points for name, _, points in feature_rows if name is None)
    points_df = _lookup_bin_values(
        applications_df, scorecard_df, "points", sorted(cut_points), cut_points
    )
    score = aggregate("values", lit(base_points).cast("double"), lambda acc, x: acc + x)
    probability = 1 / (
        1 + exp((col("score") - _EVEN_ODDS_SCORE) / _POINTS_PER_LOG_ODDS)
    )
    return points_df.withColumn("score", score).select(
        _KEY_COLUMN, probability.alias(PROBABILITY_COLUMN), "score"
    )


def _lookup_bin_values(
    df: DataFrame,
    bins_df: DataFrame,
    value_col: str,
    columns: Sequence[str],
    cut_points: evidence.CutPoints,
    *keep: str
) -> DataFrame:
    """Build a ``values`` array with each row's bin ``value_col`` per column. String columns may have any number of bins."""
    if not columns:
        return df.select(
            _KEY_COLUMN, *keep, typed_literal([], "array<double>").alias("values")
        )
    bin_key = struct("column_name", "bin_label").alias("bin")
    binned_df = evidence.bin_features(
        df, cut_points, _KEY_COLUMN, *keep, columns=columns
    ).select(_KEY_COLUMN, *keep, bin_key)
    bin_values = (
        F.max(when(col("bin.column_name") == name, col(value_col))) for name in columns
    )
    joined_df = lookup(binned_df, bins_df.select(bin_key, value_col), "bin")
    return joined_df.groupBy(_KEY_COLUMN, *keep).agg(
        array(*(coalesce(value, lit(0.0)) for value in bin_values)).alias("values")
    )


def _fit_ridge_logistic_regression(
    examples_df: DataFrame, n_features: int
) -> list[float]:
    """Return the intercept and weights that minimise total log loss plus half the squared L2 norm of the weights.

    Uses Newton's method, with one pass per iteration in which each task sums its gradient and Hessian. This converges
    to full precision in a few passes, whereas MLlib's quasi-Newton solver stops short of it after dozens.
    """
    n_params = n_features + 1
    penalty = np.diag([0.0] + [1.0] * n_features)
    coefficients = np.zeros(n_params)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_params + 1, n_params))
        for batch in batches:
            design_matrix = np.ones((len(batch), n_params))
            design_matrix[:, 1:] = (
                batch["values"].flatten().to_numpy().reshape(len(batch), n_features)
            )
            probabilities = 0.5 + 0.5 * np.tanh(design_matrix @ coefficients / 2)
            sums[0] += (probabilities - batch[LABEL].to_numpy()) @ design_matrix
            sums[1:] += (
                design_matrix.T * probabilities * (1 - probabilities)
            ) @ design_matrix
        yield pa.record_batch({"place": np.arange(sums.size), "amount": sums.ravel()})

    for _ in range(_MAX_NEWTON_STEPS):
        totals_df = (
            examples_df.mapInArrow(compute_partial_sums, "place bigint, amount double")
            .groupBy("place")
            .sum("amount")
        )
        sums = np.array([total for _, total in sorted(totals_df.collect())]).reshape(
            n_params + 1, n_params
        )
        step = np.linalg.solve(sums[1:] + penalty, sums[0] + penalty @ coefficients)
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-7:
            return coefficients.tolist()
    raise ArithmeticError("The scorecard's weights did not converge.")
