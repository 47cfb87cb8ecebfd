"""Queries that train, apply and evaluate the loan default model. Each query trains its own model."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import report_field
from riskframe.jobs import loans as loan_jobs
from riskframe.jobs import models as model_jobs
from riskframe.ml import evaluation, inputs, monitoring, search
from riskframe.ml.model import (
    PREDICTION_COLUMN,
    PROBABILITY_COLUMN,
    load_model,
    get_category_codes,
    save_model,
    score,
    train_model,
)
from riskframe.operators.bureau_records import get_latest_reports
from riskframe.operators.labels import (
    filter_labelled,
    deduplicate_and_label,
    deduplicate_applications,
)
from riskframe.plans.bureau import AS_OF
from riskframe.schemas import LABEL
from riskframe.sources.tables import read_table, table_path, write_table
from riskframe.streaming import loans as loan_streams
from riskframe.streaming.feeds import create_replay_feed
from riskframe.workspace import new_folder, stage_as_parquet


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_history")


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_applications(read_table(spark, data_dir, "loan_applications"))


def _read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    applications, outcomes = (
        read_table(spark, data_dir, name)
        for name in ("loan_applications", "loan_outcomes")
    )
    return deduplicate_and_label(applications, outcomes)


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(
        train_model(_read_history(spark, data_dir)), _read_holdout(spark, data_dir)
    )


def _train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    path = new_folder(spark, "model")
    save_model(train_model(_read_history(spark, data_dir)), path)
    return path


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the loan default model on the training CSV files, save it and return the training scores."""
    return loan_jobs.train_default_model(
        spark, table_path(data_dir, "training_files"), new_folder(spark, "model")
    )


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model, then score the application CSV files and write the scores as CSV."""
    model_path = new_folder(spark, "model")
    loan_jobs.train_default_model(
        spark, table_path(data_dir, "training_files"), model_path
    )
    input_path = table_path(data_dir, "scoring_files")
    return loan_jobs.score_applications(
        spark, model_path, input_path, new_folder(spark, "scores")
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new application's default probability before and after a model save/load round trip."""
    fitted_model = train_model(_read_history(spark, data_dir))
    path = new_folder(spark, "model")
    save_model(fitted_model, path)
    df = _read_applications(spark, data_dir)
    for column_name, model in (
        ("fitted_probability", fitted_model),
        ("loaded_probability", load_model(path)),
    ):
        df = (
            score(model, df)
            .withColumnRenamed(PROBABILITY_COLUMN, column_name)
            .drop(PREDICTION_COLUMN)
        )
    return df.select("application_id", "fitted_probability", "loaded_probability")


def saved_model_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every category level seen in training, with the code the reloaded model assigns to it."""
    return get_category_codes(
        load_model(_train_and_save_model(spark, data_dir)),
        filter_labelled(_read_history(spark, data_dir)),
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked feature contributions to each application's default probability."""
    table_paths = (
        table_path(data_dir, name) for name in ("loan_history", "loan_applications")
    )
    return model_jobs.explain_scores(
        spark,
        _train_and_save_model(spark, data_dir),
        *table_paths,
        new_folder(spark, "reasons"),
    )


def train_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a points scorecard, an interpretable baseline for the tree model, and score new applications."""
    scorecard_path = new_folder(spark, "scorecard")
    applications_path = table_path(data_dir, "loan_applications")
    model_jobs.train_scorecard(
        spark, table_path(data_dir, "loan_history"), scorecard_path
    )
    return model_jobs.apply_scorecard(
        spark, scorecard_path, applications_path, new_folder(spark, "points")
    )


def train_with_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new applications with a model that includes categorical interaction features."""
    model = train_model(_read_history(spark, data_dir), interactions=True)
    return score(model, _read_applications(spark, data_dir)).select(
        "application_id", PREDICTION_COLUMN, PROBABILITY_COLUMN
    )


def train_bureau_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on loan and bureau features, then score the applications that have a report."""
    bureau_features = stage_as_parquet(
        inputs.build_bureau_inputs(
            read_table(spark, data_dir, "bureau_reports"), AS_OF
        ),
        "bureau-inputs",
    )
    model = train_model(
        _read_history(spark, data_dir).join(bureau_features, "application_id"),
        inputs.get_loan_and_bureau_feature_names(bureau_features),
    )
    save_model(model, new_folder(spark, "model"))
    scored = score(
        model,
        _read_applications(spark, data_dir).join(bureau_features, "application_id"),
    )
    return scored.select(
        "application_id", "report_id", PREDICTION_COLUMN, PROBABILITY_COLUMN
    )


def retrain_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model with newly reported outcomes, save it and score every application."""
    table_paths = (
        table_path(data_dir, name)
        for name in ("loan_history", "loan_applications", "loan_outcomes")
    )
    return model_jobs.retrain_model(spark, *table_paths, new_folder(spark, "model"))


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the loan default model, then stream the applications and score each one once."""
    model_path = _train_and_save_model(spark, data_dir)
    feed = create_replay_feed(spark, table_path(data_dir, "loan_applications"))
    return loan_streams.score_applications(
        spark, model_path, feed, new_folder(spark, "decisions")
    ).result()


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold default probability for every historical loan and write per-fold metrics."""
    output_dir = new_folder(spark, "cross-validation")
    scores = write_table(
        search.out_of_fold_scores(_read_history(spark, data_dir)),
        f"{output_dir}/scores",
    )
    write_table(evaluation.compute_metrics(scores, by="fold"), f"{output_dir}/folds")
    return scores


def tune_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation log loss per hyperparameter set. The best model is refitted on all rows and saved."""
    return model_jobs.tune_model(
        spark, table_path(data_dir, "loan_history"), new_folder(spark, "model")
    )


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backward elimination step, flagging the smallest feature set with comparable validation results."""
    return write_table(
        search.eliminate_features(_read_history(spark, data_dir)),
        new_folder(spark, "feature-selection"),
    )


def model_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, ranking metrics and flagged counts on the holdout (later applications with known outcomes)."""
    scored = _score_holdout(spark, data_dir).select(
        "application_id", LABEL, PREDICTION_COLUMN, PROBABILITY_COLUMN
    )
    stored_scores = write_table(scored, new_folder(spark, "holdout-scores"))
    return evaluation.compute_metrics(
        stored_scores, base_rate=evaluation.default_rate(_read_history(spark, data_dir))
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout log loss per boosting iteration to show where overfitting starts."""
    history = _read_history(spark, data_dir)
    return evaluation.compute_loss_curve(
        train_model(history), history, _read_holdout(spark, data_dir)
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by risk decile to check calibration and choose a cutoff."""
    return evaluation.compute_risk_bands(_score_holdout(spark, data_dir))


def decision_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate, default rate of approved loans and amount at risk for each probability cutoff."""
    scored = _score_holdout(spark, data_dir).select(
        "application_id", "amount", LABEL, PROBABILITY_COLUMN
    )
    return evaluation.evaluate_cutoffs(
        write_table(scored, new_folder(spark, "holdout-scores"))
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly score drift against the training set, as an early warning before outcomes are available."""
    history = _read_history(spark, data_dir)
    model = train_model(history)
    training_scores = stage_as_parquet(
        score(model, filter_labelled(history)).select(PROBABILITY_COLUMN),
        "training-scores",
    )
    return monitoring.compute_score_stability(
        training_scores, score(model, _read_applications(spark, data_dir))
    )


def swap_set_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute swap sets between the boosted model (champion) and scorecard (challenger) at equal approval rates."""
    return monitoring.compute_swap_sets(
        _score_holdout(spark, data_dir), train_scorecard(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the application features by permutation importance."""
    return evaluation.compute_permutation_importance(
        train_model(_read_history(spark, data_dir)), _read_holdout(spark, data_dir)
    )


def fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's decisions and errors by gender, foreign-worker status and nationality."""
    nationality = report_field("personaldetailssummary", "nationality").alias(
        "nationality"
    )
    nationalities = get_latest_reports(
        read_table(spark, data_dir, "bureau_reports"), nationality
    )
    scored = _score_holdout(spark, data_dir).join(
        nationalities, "application_id", "left"
    )
    return evaluation.compute_fairness_metrics(
        scored, (*evaluation.FAIRNESS_ATTRIBUTES, "nationality")
    )
