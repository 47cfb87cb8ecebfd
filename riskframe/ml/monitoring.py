"""Production model monitoring: score drift and champion/challenger swap set analysis."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    sequence,
    when,
)

from riskframe.functions.dates import month_label, month_start
from riskframe.ml.model import PREDICTION_COLUMN, PROBABILITY_COLUMN
from riskframe.operators.labels import filter_labelled
from riskframe.operators.ordering import add_row_numbers
from riskframe.operators.screening import DRIFT_BINS, MIN_BIN_SHARE
from riskframe.schemas import LABEL

APPROVAL_STEPS = 10

_KEY_COLUMN = "application_id"


def compute_score_stability(train_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Compute monthly score drift for the scored applications in ``recent_df``, with ``train_df`` as the baseline.

    ``psi`` is the population stability index over bins whose upper bounds are the exact training score deciles. Lenders
    commonly investigate above 0.1 and retrain above 0.25. It is null if ``train_df`` is empty. Applications
    with a null timestamp form a separate group.
    """
    probability = col(PROBABILITY_COLUMN)
    ranked_df = add_row_numbers(
        train_df.select(probability), [PROBABILITY_COLUMN], "position"
    )
    row_count = ranked_df.count()
    decile_ranks = [
        math.ceil(decile * row_count / DRIFT_BINS) for decile in range(1, DRIFT_BINS)
    ]
    cut_points = {
        row[PROBABILITY_COLUMN]
        for row in ranked_df.filter(col("position").isin(decile_ranks)).collect()
    }
    score_bin = sum(
        ((probability > cut_point).cast("int") for cut_point in cut_points), lit(0)
    )

    def compute_bin_share(bin_index: int) -> Column:
        return greatest(avg((score_bin == bin_index).cast("int")), lit(MIN_BIN_SHARE))

    bin_shares = [
        compute_bin_share(bin_index) for bin_index in range(len(cut_points) + 1)
    ]
    train_shares = ranked_df.agg(*bin_shares).first()
    psi = sum(
        (actual - expected) * log(actual / expected)
        for actual, expected in zip(bin_shares, train_shares, strict=True)
    )
    monthly_df = recent_df.groupBy(
        month_start(col("submitted_at")).alias("year_month")
    ).agg(
        count("*").alias("application_count"),
        avg(probability).alias("mean_probability"),
        avg(PREDICTION_COLUMN).alias("flagged_rate"),
        when(lit(row_count > 0), psi).alias("psi"),
    )
    return monthly_df.withColumn("year_month", month_label(col("year_month")))


def compute_swap_sets(champion_df: DataFrame, challenger_df: DataFrame) -> DataFrame:
    """Compare two models' decisions and default rates when each approves its lowest-risk 10%, 20% ... 90%.

    Both inputs must have one row per application, and ``champion_df`` must include the label. Only labelled
    applications scored by both models are counted. The result has one row per approval rate and observed decision pair.
    The swap-in and swap-out sets are the same size, so the model whose exclusive approvals default less is better at
    that rate. Ties are broken by lowest ID, and the number of approvals is rounded down.
    """
    scores_df = filter_labelled(champion_df).select(
        _KEY_COLUMN, LABEL, col(PROBABILITY_COLUMN).alias("champion")
    )
    scores_df = scores_df.join(
        challenger_df.select(_KEY_COLUMN, col(PROBABILITY_COLUMN).alias("challenger")),
        _KEY_COLUMN,
    )
    model_names = ("champion", "challenger")
    for name in model_names:
        scores_df = add_row_numbers(scores_df, [name, _KEY_COLUMN], f"{name}_rank")
    row_count = max(scores_df.count(), 1)
    deciles = (
        expr(f"({APPROVAL_STEPS} * {name}_rank - 1) div {row_count} + 1").alias(name)
        for name in model_names
    )
    counts_df = scores_df.groupBy(*deciles).agg(
        count("*").alias("applications"), F.sum(LABEL).alias("defaults")
    )

    step = col("step")
    decisions = ((col(name) <= step).alias(f"{name}_approves") for name in model_names)
    return (
        counts_df.withColumn("step", explode(sequence(lit(1), lit(APPROVAL_STEPS - 1))))
        .groupBy((step * (100 // APPROVAL_STEPS)).alias("approval_percent"), *decisions)
        .agg(
            F.sum("applications").alias("application_count"),
            F.sum("defaults").alias("default_count"),
        )
        .withColumn("default_rate", col("default_count") / col("application_count"))
    )
