"""Tests for score stability (PSI) and swap sets, using worked examples and a pure Python reference."""

import math
import random
from collections import defaultdict
from datetime import datetime

from riskframe.ml.monitoring import compute_score_stability, compute_swap_sets
from tests.support import assert_rows_equal, create_df

SCORED_SCHEMA = "submitted_at timestamp_ntz, Probability_Default double, Prediction int"
LABELLED_SCHEMA = "application_id bigint, defaulted int, Probability_Default double"


def create_scored_df(spark, probabilities_by_month):
    rows = [
        (month and datetime(2023, month, 1), probability, int(probability > 0.5))
        for month, probabilities in probabilities_by_month.items()
        for probability in probabilities
    ]
    return create_df(spark, rows, SCORED_SCHEMA)


def test_psi_uses_distinct_decile_boundaries_for_tied_scores(spark):
    training_df = create_scored_df(spark, {1: [0.2] * 5 + [0.6] * 5})
    recent_df = create_scored_df(
        spark, {2: [0.2, 0.6], 3: [0.1, 0.3, 0.6, 0.6], None: [0.9]}
    )
    out_of_range_psi = 2 * (0.0001 - 0.5) * math.log(0.0001 / 0.5) + (
        1 - 0.0001
    ) * math.log(1 / 0.0001)
    expected = [
        ("2023-02", 2, 0.4, 0.5, 0.0),
        ("2023-03", 4, 0.4, 0.5, 0.25 * math.log(3)),
        (None, 1, 0.9, 1.0, out_of_range_psi),
    ]
    assert_rows_equal(compute_score_stability(training_df, recent_df), expected)


def test_psi_is_null_without_training_rows(spark):
    assert_rows_equal(
        compute_score_stability(
            create_scored_df(spark, {}), create_scored_df(spark, {2: [0.2]})
        ),
        [("2023-02", 1, 0.2, 0.0, None)],
    )


def test_swap_sets_match_python_reference(spark):
    rng = random.Random(0)
    labels = {key: rng.choice([0, 0, 1, None]) for key in range(60)}
    champion, challenger = (
        {key: rng.randrange(8) / 8 for key in range(first_id, 60)}
        for first_id in (0, 3)
    )
    labelled_ids = [key for key in challenger if labels[key] is not None]
    labels_by_cell = defaultdict(list)
    for percent in range(10, 100, 10):
        approved_ids = [
            sorted(labelled_ids, key=scores.get)[: len(labelled_ids) * percent // 100]
            for scores in (champion, challenger)
        ]
        for key in labelled_ids:
            labels_by_cell[
                percent, key in approved_ids[0], key in approved_ids[1]
            ].append(labels[key])
    rows_per_model = (
        [(key, labels[key], probability) for key, probability in scores.items()]
        for scores in (champion, challenger)
    )
    expected = [
        (*cell, len(outcomes), sum(outcomes), sum(outcomes) / len(outcomes))
        for cell, outcomes in labels_by_cell.items()
    ]
    assert_rows_equal(
        compute_swap_sets(
            *(create_df(spark, rows, LABELLED_SCHEMA) for rows in rows_per_model)
        ),
        expected,
    )


def test_swap_sets_are_empty_for_empty_input(spark):
    assert_rows_equal(
        compute_swap_sets(
            create_df(spark, [], LABELLED_SCHEMA), create_df(spark, [], LABELLED_SCHEMA)
        ),
        [],
    )
