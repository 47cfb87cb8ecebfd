"""Test batch scoring with leaf lookup tables against MLlib's native tree traversal."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from riskframe.ml.encoder import TreeEncoder
from riskframe.ml.model import (
    PROBABILITY_COLUMN,
    Boosting,
    fit_trees,
    score,
    build_weighted_examples,
)
from tests.support import create_df, physical_plan, collect_tuples

SCHEMA = "amount double, age int, job string, defaulted int"


@pytest.mark.parametrize(
    ("labels", "fewest_leaves"),
    [((0, 1), 65), ((1,), 1)],
    ids=["large trees", "no splits"],
)
def test_batch_scores_match_mllib_predictions(spark, labels, fewest_leaves):
    choice = random.Random(7).choice

    def create_loans_df(amounts, jobs):
        rows = [
            (
                choice([None, *amounts]),
                choice(range(20)),
                choice([None, *jobs]),
                choice(labels),
            )
            for _ in range(1500)
        ]
        return create_df(spark, rows, SCHEMA).coalesce(1)

    train_df = create_loans_df(range(20), "abcdefg")
    encoder = TreeEncoder().fit(train_df)
    gbt_model = fit_trees(
        build_weighted_examples(encoder.transform(train_df)),
        Boosting(trees=3, min_leaf_share=0),
    )
    assert max(tree.numNodes + 1 for tree in gbt_model.trees) // 2 >= fewest_leaves

    # Cover amounts on the split thresholds and outside the training range, plus one unseen job category.
    model = PipelineModel([encoder, gbt_model])
    scored_df = score(
        model, create_loans_df([n / 2 for n in range(-4, 44)], "abcdefgh")
    )
    mllib_probability = vector_to_array(gbt_model.getProbabilityCol())[1]
    actual, expected = zip(
        *collect_tuples(
            model.transform(scored_df).select(PROBABILITY_COLUMN, mllib_probability)
        )
    )
    assert actual == pytest.approx(expected, rel=0, abs=1e-14)
    assert "ArrowEvalPython" in physical_plan(scored_df)
