"""Tests for training, saving, scoring and evaluating the loan default model."""

import json
import math
import subprocess
import sys
from collections import Counter
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit
from riskframe.ml import evaluation, inputs
from riskframe.ml.model import (
    PROBABILITY_COLUMN,
    Boosting,
    save_model,
    score,
    train_model,
)
from riskframe.plans import loans_sql, models
from riskframe.plans.bureau import AS_OF
from riskframe.schemas import (
    CATEGORICAL_FEATURES,
    LOAN_APPLICATIONS,
    LOAN_FEATURES,
    LOAN_HISTORY,
)
from riskframe.sources.tables import read_table
from riskframe.streaming import loans as streams
from tests.interruptions import run_with_restarts
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    records,
    run_sql,
    read_table_rows,
    collect_tuples,
)

# For tests that train their own model. The shared ``model`` fixture uses the production hyperparameters.
FEW_TREES = Boosting(trees=8, max_depth=4)


def pairwise_auc(scored: list[tuple[int, float]]) -> float:
    positives, negatives = (
        [p for label, p in scored if label == target] for target in (1, 0)
    )
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def months_with_nan_last(level: str) -> float:
    return math.inf if level == "nan" else int(level)


def mean_log_loss(scored: list[tuple[int, float]]) -> float:
    return fmean(-math.log(p if label else 1 - p) for label, p in scored)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_model(read_table(spark, sample_dir, "loan_history"))


@pytest.fixture(scope="module")
def model_path(model, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model") / "saved")
    save_model(model, path)
    return path


@pytest.fixture(scope="module")
def outcomes(sample_dir) -> dict[int, int]:
    outcome_rows = [
        row
        for row in read_table_rows(sample_dir, "loan_outcomes")
        if row["defaulted"] in (0, 1)
    ]
    outcome_rows.sort(key=lambda row: (row["reported_at"], row["defaulted"]))
    return {row["application_id"]: row["defaulted"] for row in outcome_rows}


@pytest.fixture(scope="module")
def probabilities(spark, sample_dir, model) -> dict[int, float]:
    scored_df = score(model, read_table(spark, sample_dir, "loan_applications"))
    return dict(collect_tuples(scored_df.select("application_id", PROBABILITY_COLUMN)))


@pytest.fixture(scope="module")
def holdout(probabilities, outcomes) -> list[tuple[int, float]]:
    """Return (label, probability) for each labelled application, sorted by descending probability."""
    labelled_ids = sorted(
        probabilities.keys() & outcomes.keys(),
        key=lambda key: (-probabilities[key], key),
    )
    return [(outcomes[key], probabilities[key]) for key in labelled_ids]


@pytest.fixture
def already_trained(model, monkeypatch):
    """Patch ``train_model`` so that queries reuse the shared model instead of retraining it."""
    monkeypatch.setattr(models, "train_model", lambda history: model)


@pytest.fixture
def folders(tmp_path, monkeypatch) -> Path:
    """Redirect query side outputs to subdirectories of ``tmp_path``, named by purpose."""
    monkeypatch.setattr(
        models, "new_folder", lambda spark, purpose: str(tmp_path / purpose)
    )
    return tmp_path


def holdout_auc(scored_df, outcomes) -> float:
    scores = collect_tuples(scored_df.select("application_id", PROBABILITY_COLUMN))
    assert all(0 <= p <= 1 for _, p in scores)
    return pairwise_auc([(outcomes[key], p) for key, p in scores if key in outcomes])


def test_production_model_hyperparameters_features_and_holdout_auc(model, holdout):
    *_, encoder, gbt = model.stages
    assert (gbt.getNumTrees, gbt.getMaxDepth(), gbt.getStepSize()) == (
        100,
        9,
        0.16455239155781587,
    )
    assert not {"application_id", "defaulted", "telephone"} & set(
        encoder.feature_names()
    )
    assert 0.75 < pairwise_auc(holdout) < 0.93


def test_scoring_preserves_input_rows_without_shuffle(spark, awkward_dir, model):
    applications_df = read_table(spark, awkward_dir, "loan_applications")
    scored_df = score(model, applications_df)
    assert "Exchange" not in physical_plan(scored_df)
    assert_rows_equal(
        scored_df.drop("Prediction", PROBABILITY_COLUMN),
        collect_tuples(applications_df),
    )
    rows = records(scored_df)
    assert all(
        0 <= row[PROBABILITY_COLUMN] <= 1
        and row["Prediction"] == (row[PROBABILITY_COLUMN] > 0.5)
        for row in rows
    )
    assert (
        score(model, create_df(spark, rows[:1], LOAN_APPLICATIONS)).first()[
            PROBABILITY_COLUMN
        ]
        == rows[0][PROBABILITY_COLUMN]
    )


def test_loaded_model_scores_match_fitted_model(
    spark, sample_dir, already_trained, probabilities
):
    result = collect_tuples(models.model_save_load(spark, sample_dir))
    assert sorted(result) == sorted((key, p, p) for key, p in probabilities.items())


def test_cli_scores_with_saved_model_in_new_process(
    spark, sample_dir, model_path, probabilities, tmp_path
):
    application = next(
        row
        for row in read_table_rows(sample_dir, "loan_applications")
        if None not in row.values()
    )
    fields = {
        name: json.dumps(application[name], ensure_ascii=False)
        for name in LOAN_FEATURES
    }
    (tmp_path / "one.csv").write_text(
        ",".join(fields) + "\n" + ",".join(fields.values()), encoding="utf-8"
    )
    path_args = [
        "--model-path",
        model_path,
        "--input-path",
        tmp_path / "one.csv",
        "--output-path",
        tmp_path / "scores",
    ]
    command = [
        sys.executable,
        "-m",
        "riskframe",
        "score",
        "--no-require-id",
        *path_args,
    ]
    subprocess.run(
        command,
        check=True,
        capture_output=True,
        timeout=300,
        cwd=Path(__file__).parents[1],
    )
    (output_row,) = records(spark.read.csv(str(tmp_path / "scores"), header=True))
    assert (
        float(output_row[PROBABILITY_COLUMN])
        == probabilities[application["application_id"]]
    )


def test_streaming_scores_match_batch_scores(
    spark, sample_dir, already_trained, probabilities
):
    result_df = models.stream_score_applications(spark, sample_dir)
    assert_rows_equal(
        result_df.select("application_id", PROBABILITY_COLUMN), probabilities.items()
    )


def test_scoring_stream_resumes(spark, awkward_dir, model, model_path, tmp_path):
    def start_stream(feed):
        return streams.score_applications(
            spark, model_path, feed, str(tmp_path / "table")
        )

    result_df = run_with_restarts(
        start_stream, awkward_dir, tmp_path, "loan_applications"
    )
    batch_df = score(model, read_table(spark, awkward_dir, "loan_applications")).select(
        result_df.columns
    )
    assert_rows_equal(result_df, set(collect_tuples(batch_df)))


def test_holdout_metrics(spark, sample_dir, already_trained, holdout):
    (base_rate,) = run_sql(
        sample_dir, "SELECT avg(defaulted) FROM loan_history"
    ).fetchall()[0]
    predicted_positives = Counter(label for label, p in holdout if p > 0.5)
    counts = (len(holdout), sum(label for label, _ in holdout))
    losses = (
        mean_log_loss([(label, base_rate) for label, _ in holdout]),
        mean_log_loss(holdout),
    )
    expected = (
        *counts,
        *losses,
        pairwise_auc(holdout),
        predicted_positives[1],
        predicted_positives[0],
    )
    assert_rows_equal(models.model_logloss(spark, sample_dir), [expected])
    assert losses[1] < losses[0]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, 0, None, None, 0, 0)),
        ([(1, 0.0), (None, 0.9)], (1, 1, -math.log(1e-15), None, 0, 0)),
        ([(1, 0.5), (0, 0.5)], (2, 1, math.log(2), 0.5, 0, 0)),
    ],
)
def test_metrics_handle_degenerate_scores(spark, rows, expected):
    assert_rows_equal(
        evaluation.compute_metrics(
            create_df(spark, rows, f"defaulted int, {PROBABILITY_COLUMN} double")
        ),
        [expected],
    )


def test_score_stability_counts_each_application_once(
    spark, sample_dir, already_trained, probabilities
):
    applications = read_table_rows(sample_dir, "loan_applications")
    month_by_id = {
        row["application_id"]: f"{row['submitted_at']:%Y-%m}" for row in applications
    }
    result = records(models.score_stability(spark, sample_dir))
    assert {row["year_month"]: row["application_count"] for row in result} == Counter(
        month_by_id.values()
    )
    for row in result:
        month_scores = [
            probabilities[key]
            for key, month in month_by_id.items()
            if month == row["year_month"]
        ]
        assert (
            row["mean_probability"] == pytest.approx(fmean(month_scores))
            and row["psi"] > 0
        )


def test_swap_set_champion_approves_lowest_risk_applications(
    spark, sample_dir, already_trained, holdout
):
    rows = collect_tuples(
        models.swap_set_analysis(spark, sample_dir).filter("approval_percent = 50")
    )
    cells = {
        (champion, challenger): (size, defaults)
        for _, champion, challenger, size, defaults, _ in rows
    }
    low_risk_labels = [label for label, _ in holdout[-(len(holdout) // 2) :]]
    assert list(map(sum, zip(cells[True, True], cells[True, False]))) == [
        len(low_risk_labels),
        sum(low_risk_labels),
    ]
    assert cells[True, False][0] == cells[False, True][0] < cells[True, True][0]


def test_loss_curve_ends_at_full_model_loss(
    spark, sample_dir, already_trained, holdout
):
    curve = records(models.boosting_loss_curve(spark, sample_dir).orderBy("tree_count"))
    assert [row["tree_count"] for row in curve] == list(range(1, 101))
    assert curve[-1]["holdout_logloss"] == pytest.approx(
        mean_log_loss(holdout), rel=1e-9
    )
    assert (
        curve[99]["training_logloss"]
        < curve[9]["training_logloss"]
        < curve[0]["training_logloss"]
    )
    assert [row for row in curve if row["is_best"]] == [
        min(curve, key=lambda row: row["holdout_logloss"])
    ]


def test_risk_bands(spark, sample_dir, already_trained, holdout):
    expected, capture_rate = [], 0
    for decile in range(10):
        labels, scores = zip(
            *(
                pair
                for rank, pair in enumerate(holdout)
                if 10 * rank // len(holdout) == decile
            )
        )
        capture_rate += sum(labels) / sum(label for label, _ in holdout)
        score_stats = (min(scores), fmean(scores), max(scores))
        expected.append(
            (
                decile + 1,
                len(labels),
                *score_stats,
                sum(labels),
                fmean(labels),
                capture_rate,
            )
        )
    assert_rows_equal(models.score_deciles(spark, sample_dir), expected)


def test_decision_cutoffs_match_saved_scores(
    spark, sample_dir, already_trained, holdout, folders
):
    result_df = models.decision_cutoffs(spark, sample_dir)
    saved_scores = collect_tuples(
        spark.read.parquet(str(folders / "holdout-scores")).select(
            "defaulted", PROBABILITY_COLUMN
        )
    )
    assert sorted(saved_scores) == sorted(holdout)
    approved_labels = [
        [label for label, p in saved_scores if p <= percent / 100]
        for percent in range(101)
    ]
    expected = [
        (percent, len(labels), sum(labels))
        for percent, labels in enumerate(approved_labels)
    ]
    assert_rows_equal(
        result_df.select("cutoff_percent", "approved_count", "approved_defaults"),
        expected,
    )
    assert fmean(approved_labels[50]) < 0.85 * fmean(approved_labels[100])


def test_loaded_model_encodes_each_training_level_uniquely(
    spark, sample_dir, already_trained, model
):
    training_df = read_table(spark, sample_dir, "loan_history").filter(
        "defaulted IN (0, 1)"
    )
    preprocessed_rows = records(PipelineModel(model.stages[:-2]).transform(training_df))
    expected = []
    for name in (
        *CATEGORICAL_FEATURES,
        "installment_plan_grouped",
        "employment_ordinal",
        "residence_ordinal",
    ):
        counts = Counter(
            row[name] for row in preprocessed_rows if row[name] is not None
        )
        levels = sorted(
            counts, key=months_with_nan_last if name.endswith("_ordinal") else None
        )
        expected += [
            (name, level, code, counts[level]) for code, level in enumerate(levels)
        ]
    assert_rows_equal(models.saved_model_levels(spark, sample_dir), expected)


def test_reason_effects_equal_score_deltas_from_baseline(
    spark, sample_dir, already_trained, model
):
    reasons = records(
        models.explain_scores(spark, sample_dir).orderBy(
            "application_id", "reason_rank"
        )
    )
    applications_df = read_table(spark, sample_dir, "loan_applications").distinct()
    assert [row["reason_rank"] for row in reasons] == list(
        range(1, 22)
    ) * applications_df.count()
    assert reasons == sorted(
        reasons,
        key=lambda row: (row["application_id"], -row["effect"], row["column_name"]),
    )
    assert all(
        row["effect"] == row[PROBABILITY_COLUMN] - row["typical_probability"]
        for row in reasons
    )

    sql = "SELECT median(amount) FILTER (NOT isnan(amount)), mode(credit_history) FROM loan_history"
    for name, baseline in zip(
        ("amount", "credit_history"), run_sql(sample_dir, sql).fetchall()[0]
    ):
        scores_df = (
            score(model, applications_df)
            .withColumnRenamed(PROBABILITY_COLUMN, "actual")
            .drop("Prediction")
        )
        scores_df = score(model, scores_df.withColumn(name, lit(baseline))).select(
            "application_id", "actual", PROBABILITY_COLUMN
        )
        feature_reasons = (row for row in reasons if row["column_name"] == name)
        assert_rows_equal(
            scores_df,
            [
                (
                    row["application_id"],
                    row[PROBABILITY_COLUMN],
                    row["typical_probability"],
                )
                for row in feature_reasons
            ],
        )


def test_values_equal_to_baseline_are_not_rescored(spark, model, monkeypatch):
    score_inputs = []
    monkeypatch.setattr(
        evaluation,
        "score",
        lambda model, df: score_inputs.append(df) or score(model, df),
    )
    baseline = dict.fromkeys(LOAN_FEATURES) | {"age": 30.0, "credit_history": "repaid"}
    rows = [
        {"application_id": 1, "age": 30, "credit_history": "repaid"},
        {"application_id": 2, "age": 70},
    ]
    reasons = records(
        evaluation.reasons(model, create_df(spark, rows, LOAN_APPLICATIONS), baseline)
    )
    assert Counter(row["column_name"] for row in reasons) == dict.fromkeys(
        LOAN_FEATURES, 2
    )
    assert {row["effect"] for row in reasons if row["application_id"] == 1} == {0}
    assert score_inputs[0].count() == 1 + 3


def test_fairness_report(spark, sample_dir, already_trained, probabilities):
    sql = f"""
        SELECT DISTINCT ON (application_id) application_id, defaulted, gender, foreign_worker,
               data.consumerfullcredit.personaldetailssummary.nationality
        FROM ({loans_sql.ATTACH_LABELS_SQL}) LEFT JOIN bureau_reports USING (application_id)
        WHERE defaulted IS NOT NULL ORDER BY pulled_at DESC, report_id DESC
    """
    predictions_by_group = {}
    for key, label, *values in run_sql(sample_dir, sql).fetchall():
        for group in zip(("gender", "foreign_worker", "nationality"), values):
            predictions_by_group.setdefault(group, ([], []))[label].append(
                int(probabilities[key] > 0.5)
            )
    expected = [
        (
            *group,
            len(negatives + positives),
            len(positives),
            sum(positives),
            sum(negatives),
            *rates,
        )
        for group, (negatives, positives) in predictions_by_group.items()
        for rates in [
            [
                fmean(flags) if flags else None
                for flags in (negatives + positives, positives, negatives)
            ]
        ]
    ]
    assert_rows_equal(models.fairness_report(spark, sample_dir), expected)


def test_feature_importance_ranks_predictive_features_highest(
    spark, sample_dir, already_trained, holdout
):
    ranking = records(
        models.feature_importance(spark, sample_dir).orderBy("importance_rank")
    )
    importance = {row["column_name"]: row["importance"] for row in ranking}
    assert sorted(importance) == sorted(LOAN_FEATURES)
    assert list(importance.values()) == sorted(importance.values(), reverse=True)
    assert [row["base_auc"] for row in ranking] == pytest.approx(
        [pairwise_auc(holdout)] * len(ranking)
    )
    assert {"credit_history", "checking_balance"} <= set(list(importance)[:4])
    assert abs(importance["gender"]) < 0.01


@pytest.mark.parametrize("size", [0, 1, 200])
def test_permutation_uses_each_row_exactly_once(spark, size):
    pairs = collect_tuples(
        evaluation.with_permuted_values(spark.range(size), ["id"], "id", seed=1).select(
            "id", "donor"
        )
    )
    assert (
        sorted(key for key, _ in pairs)
        == sorted(donor["id"] for _, donor in pairs)
        == list(range(size))
    )
    assert size == 1 or all(key != donor["id"] for key, donor in pairs)


@pytest.mark.parametrize(
    ("query", "extra_features", "applications"),
    [
        (models.train_with_interactions, "_interaction", "loan_applications"),
        (
            models.train_bureau_model,
            "bureau_",
            "loan_applications JOIN bureau_reports USING (application_id)",
        ),
    ],
    ids=["interactions", "bureau"],
)
def test_model_variants_use_extra_features(
    spark, sample_dir, outcomes, monkeypatch, query, extra_features, applications
):
    trained_models = []

    def train_small_model(*args, **kwargs):
        trained_models.append(train_model(*args, **kwargs, boosting=FEW_TREES))
        return trained_models[-1]

    monkeypatch.setattr(models, "train_model", train_small_model)
    result_df = query(spark, sample_dir)
    assert holdout_auc(result_df, outcomes) > 0.68
    *_, encoder, gbt = trained_models[0].stages
    importances = zip(encoder.feature_names(), gbt.featureImportances.toArray())
    assert (
        sum(importance for name, importance in importances if extra_features in name)
        > 0.02
    )

    keys = [name for name in result_df.columns if name.endswith("_id")]
    latest_first = "ORDER BY pulled_at DESC, report_id DESC" * ("report_id" in keys)
    sql = f"SELECT DISTINCT ON (application_id) {', '.join(keys)} FROM {applications} {latest_first}"
    assert_rows_equal(result_df.select(keys), run_sql(sample_dir, sql).fetchall())


def test_bureau_features_exclude_ids_and_protected_attributes(spark, awkward_dir):
    feature_names = inputs.get_loan_and_bureau_feature_names(
        inputs.build_bureau_inputs(
            read_table(spark, awkward_dir, "bureau_reports"), AS_OF
        )
    )
    assert len(feature_names) == len(LOAN_FEATURES) + 45
    assert not [
        name
        for name in feature_names
        if name.endswith(("_id", "_Gender", "_Nationality", "pulled_at"))
    ]


def test_labelled_application_overrides_history_with_same_id(spark):
    def create_loans_df(*pairs):
        return create_df(
            spark,
            [{"application_id": key, "defaulted": label} for key, label in pairs],
            LOAN_HISTORY,
        )

    merged_df = inputs.merge_history_with_outcomes(
        create_loans_df((1, 0), (2, 0), (3, None)),
        create_loans_df((1, 1), (2, None), (4, 1)),
    )
    assert_rows_equal(
        merged_df.select("application_id", "defaulted"), [(1, 1), (2, 0), (4, 1)]
    )


def test_training_is_independent_of_row_order(spark, awkward_dir):
    history_df = read_table(spark, awkward_dir, "loan_history")
    first_model, second_model = (
        train_model(df, boosting=FEW_TREES)
        for df in (history_df, history_df.orderBy("age").repartition(7))
    )
    assert_rows_equal(
        score(first_model, history_df), collect_tuples(score(second_model, history_df))
    )


def test_training_requires_at_least_one_labelled_record(spark):
    with pytest.raises(ValueError, match="no labelled record"):
        train_model(
            create_df(spark, [{"defaulted": None}], LOAN_HISTORY), boosting=FEW_TREES
        )
    duplicates_df = create_df(
        spark, [{"job": "clerk", "defaulted": 1}] * 20, LOAN_HISTORY
    )
    assert (
        score(train_model(duplicates_df, boosting=FEW_TREES), duplicates_df).first()[
            "Prediction"
        ]
        == 1
    )


def test_cross_validation_scores_every_labelled_loan_out_of_fold(
    spark, sample_dir, folders
):
    result_df = models.cross_validate_model(spark, sample_dir)
    labelled_loans = run_sql(
        sample_dir,
        "SELECT application_id, defaulted FROM loan_history WHERE defaulted IN (0, 1)",
    )
    assert_rows_equal(
        result_df.select("application_id", "defaulted"), labelled_loans.fetchall()
    )
    fold_sizes = Counter(fold for (fold,) in collect_tuples(result_df.select("fold")))
    assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
    assert all(0.15 < size / fold_sizes.total() < 0.25 for size in fold_sizes.values())
    assert (
        0.75
        < pairwise_auc(
            collect_tuples(result_df.select("defaulted", PROBABILITY_COLUMN))
        )
        < 0.93
    )
    fold_scores = [
        collect_tuples(
            result_df.filter(col("fold") == fold).select(
                "defaulted", PROBABILITY_COLUMN
            )
        )
        for fold in range(5)
    ]
    metrics_df = spark.read.parquet(str(folders / "cross-validation" / "folds")).select(
        "fold", "logloss", "auc"
    )
    assert_rows_equal(
        metrics_df,
        [
            (fold, mean_log_loss(scores), pairwise_auc(scores))
            for fold, scores in enumerate(fold_scores)
        ],
    )
