"""Test that models and feature tables retain every categorical level and column in the training data."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col
from riskframe.jobs.features import write_job_columns
from riskframe.ml.encoder import FEATURE_VECTOR_COLUMN, TreeEncoder
from riskframe.ml.model import (
    Boosting,
    load_model,
    get_category_codes,
    save_model,
    score,
    train_model,
)
from riskframe.ml.stages import Interactions
from riskframe.schemas import LOAN_HISTORY
from tests.support import assert_rows_equal, create_df, records

SINGLE_STUMP = Boosting(trees=1, max_depth=1, min_leaf_share=0)


@pytest.mark.parametrize("n_levels", [130, 1001])
def test_saved_model_distinguishes_single_row_categories(spark, tmp_path, n_levels):
    rows = [
        {
            "purpose": f"{key:04d}",
            "employment_length": f"{key} months",
            "defaulted": key % 2,
        }
        for key in range(n_levels)
    ]
    history_df = create_df(spark, rows, LOAN_HISTORY)
    save_model(train_model(history_df, boosting=SINGLE_STUMP), str(tmp_path))
    loaded_model = load_model(str(tmp_path))
    save_model(loaded_model, str(tmp_path))

    assert all(
        row["Prediction"] == row["defaulted"]
        for row in records(score(loaded_model, history_df))
    )
    codes_df = get_category_codes(loaded_model, history_df).filter(
        col("column_name").isin("purpose", "employment_ordinal")
    )
    expected = [("purpose", f"{key:04d}", key, 1) for key in range(n_levels)]
    assert_rows_equal(
        codes_df,
        expected
        + [("employment_ordinal", str(key), key, 1) for key in range(n_levels)],
    )


@pytest.mark.parametrize("inline_limit", [1, 1000])
def test_unseen_categories_are_encoded_as_most_frequent_value(spark, inline_limit):
    schema = "job string, housing string"
    train_df = create_df(
        spark, [("a", "x"), ("b", None), ("b", "y"), ("B", "y")], schema
    )
    test_df = create_df(
        spark, [("B", "x"), ("a", None), ("new", "new"), (None, "x")], schema
    )
    encoded_df = TreeEncoder(inlineLimit=inline_limit).fit(train_df).transform(test_df)
    assert_rows_equal(
        encoded_df.select("job", vector_to_array(FEATURE_VECTOR_COLUMN)),
        [("B", [0.0, 0.0]), ("a", [1.0, 2.0]), ("new", [2.0, 1.0]), (None, [2.0, 0.0])],
    )


def test_high_cardinality_categories_stay_distinct_without_categorical_split_search(
    spark, tmp_path
):
    labeled_rows = (
        [(f"{key:04d}", key % 2) for key in range(3000)]
        + [("usual", 1)] * 900
        + [(None, 0)] * 600
    )
    schema = "purpose string, installment_plan string, defaulted int"
    history_df = create_df(
        spark, [(purpose, "none", label) for purpose, label in labeled_rows], schema
    )
    save_model(
        train_model(history_df, boosting=Boosting(trees=1, max_depth=2), fill=False),
        str(tmp_path),
    )
    loaded_model = load_model(str(tmp_path))
    assert loaded_model.stages[-1].getMaxBins() == 32

    test_df = history_df.distinct().union(
        create_df(spark, [("unseen", "none", 1)], schema)
    )
    purpose_feature = vector_to_array(FEATURE_VECTOR_COLUMN)[
        loaded_model.stages[-2].feature_names().index("purpose")
    ]
    sorted_purposes = [
        purpose
        for purpose, _ in sorted(
            set(labeled_rows), key=lambda row: (row[1], row[0] or "")
        )
    ]
    expected = [
        (purpose, float(index)) for index, purpose in enumerate(sorted_purposes)
    ] + [("unseen", 3001.0)]
    assert_rows_equal(
        loaded_model.transform(test_df).select("purpose", purpose_feature), expected
    )
    assert (
        score(loaded_model, history_df).filter("Prediction != defaulted").count()
        <= len(labeled_rows) / 32
    )


@pytest.mark.parametrize(("chosen", "expected"), [(None, "8000"), ("20000", "20000")])
def test_encoder_sets_codegen_method_limit_unless_user_configured(
    spark, setting, chosen, expected
):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(config_key)
    if chosen:
        setting(config_key, chosen)
    df = spark.range(2)
    assert_rows_equal(
        TreeEncoder()
        .fit(df)
        .transform(df)
        .select(vector_to_array(FEATURE_VECTOR_COLUMN)),
        [([0.0],), ([1.0],)],
    )
    assert spark.conf.get(config_key) == expected


def jobs(spark, count):
    rows = [(key, f"{key:04d}", "yes" if key else "no") for key in range(count)]
    return create_df(spark, rows, "id bigint, job string, foreign_worker string")


def test_adds_interaction_column_for_every_job_category_seen_in_training(spark):
    columns = Interactions().fit(jobs(spark, 130)).transform(jobs(spark, 1)).columns
    assert columns[-130:] == [f"job_{key:04d}_AND_foreign" for key in range(130)]


def test_writes_wide_table_for_any_number_of_job_categories(spark, tmp_path):
    nonzero_cells = set()
    for df in write_job_columns(jobs(spark, 1001).coalesce(1), str(tmp_path)):
        for row in records(df):
            nonzero_cells |= {
                (row["id"], name)
                for name, value in row.items()
                if name.startswith("job_") and value
            }
    interaction_cells = {(n, f"job_{n:04d}_AND_foreign") for n in range(1, 1001)}
    assert (
        nonzero_cells == {(n, f"job_{n:04d}") for n in range(1001)} | interaction_cells
    )
