"""Queries for loan feature engineering, encoding and analysis."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.features import write_job_columns
from riskframe.ml.model import load_model, build_preprocessing_pipeline, save_model
from riskframe.operators import (
    encoding,
    evidence,
    labels,
    level_merging,
    loan_features,
    screening,
    vintages,
)
from riskframe.operators.imputation import concat_flags
from riskframe.operators.loan_features import (
    CROSSED_FEATURES,
    DURATION_FIELDS,
    RATIO_FEATURES,
    cross_column_name,
)
from riskframe.operators.profiling import replace_nan_with_null
from riskframe.schemas import (
    CATEGORICAL_FEATURES,
    FREE_TEXT_FEATURES,
    LOAN_FEATURES,
    NUMERIC_FEATURES,
)
from riskframe.sources.tables import read_table, table_path, write_table
from riskframe.streaming import loans as loan_streams
from riskframe.streaming.feeds import create_replay_feed
from riskframe.workspace import new_folder


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_history")


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications").select(
        "application_id", *LOAN_FEATURES
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each application with its latest reported outcome."""
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    return labels.attach_labels(
        replace_nan_with_null(_read_applications(spark, data_dir)), outcomes
    )


def stream_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of labelled applications from the application and outcome streams."""
    application_feed = create_replay_feed(
        spark, table_path(data_dir, "loan_applications")
    )
    outcome_feed = create_replay_feed(spark, table_path(data_dir, "loan_outcomes"))
    return loan_streams.attach_labels(
        spark, application_feed, outcome_feed, new_folder(spark, "labels")
    ).result()


def categorical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical features of new applications as integers, using levels fitted on the loan history."""
    levels = encoding.fit_levels(_read_history(spark, data_dir), CATEGORICAL_FEATURES)
    saved_levels = write_table(levels, new_folder(spark, "levels"))
    encoded = encoding.encode_categories(
        _read_applications(spark, data_dir), saved_levels, CATEGORICAL_FEATURES
    )
    return encoded.select(
        "application_id", *(f"{name}_code" for name in CATEGORICAL_FEATURES)
    )


def duration_to_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert free-text employment and residence durations to months."""
    with_months = loan_features.add_duration_months(_read_history(spark, data_dir))
    return with_months.select(
        "application_id", *(f"{prefix}_months" for prefix in DURATION_FIELDS)
    )


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode new applications' employment and residence durations, using levels fitted on the loan history."""
    rank_col_map = {f"{prefix}_months": f"{prefix}_rank" for prefix in DURATION_FIELDS}
    levels = encoding.fit_levels(
        loan_features.add_duration_months(_read_history(spark, data_dir)),
        list(rank_col_map),
    )
    saved_levels = write_table(levels, new_folder(spark, "levels"))
    encoded = encoding.encode_ranks(
        loan_features.add_duration_ordinals(_read_applications(spark, data_dir)),
        saved_levels,
        rank_col_map,
    )
    output_cols = (
        f"{prefix}_{suffix}"
        for prefix in DURATION_FIELDS
        for suffix in ("ordinal", "rank")
    )
    return encoded.select("application_id", *output_cols)


def regroup_installment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's installment plan, with bank and store plans merged into one category."""
    plans = _read_history(spark, data_dir).select("application_id", "installment_plan")
    return loan_features.regroup_installment_plan(plans)


def loan_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratios of each loan's amount to its term and to the applicant's balances."""
    return loan_features.add_loan_ratios(_read_history(spark, data_dir)).select(
        "application_id", *RATIO_FEATURES
    )


def job_foreign_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the foreign-worker flag by each job indicator, returning one row per loan and job.

    The indicators and interaction terms are also written in wide format, with one column per job.
    """
    jobs = _read_history(spark, data_dir).select(
        "application_id", "job", "foreign_worker"
    )
    write_job_columns(jobs, new_folder(spark, "job-interactions"))
    loan_job_pairs = encoding.cross_join_levels(
        jobs, "job", encoding.collect_levels_if_small(jobs, "job")
    )
    return loan_features.build_job_interaction_rows(loan_job_pairs, "application_id")


def categorical_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature crosses of job and personal status with housing, and of credit history with purpose."""
    crossed = loan_features.add_categorical_crosses(_read_history(spark, data_dir))
    return crossed.select(
        "application_id", *(cross_column_name(*pair) for pair in CROSSED_FEATURES)
    )


def _featurize(spark: SparkSession, data_dir: str, fill: bool) -> DataFrame:
    model_path = new_folder(spark, "preparation")
    save_model(
        build_preprocessing_pipeline(fill=fill).fit(_read_history(spark, data_dir)),
        model_path,
    )
    model = load_model(model_path)
    features = concat_flags(
        model.transform(_read_applications(spark, data_dir)),
        model.stages[0].flagged_columns(),
    )
    return features.select(
        "application_id",
        *(name for name in LOAN_FEATURES if name not in FREE_TEXT_FEATURES),
        "has_telephone",
        "missing_flags",
        *(f"{prefix}_ordinal" for prefix in DURATION_FIELDS),
        "installment_plan_grouped",
        *RATIO_FEATURES,
    )


def featurize_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessing pipeline on the loan history, save and reload it, then transform new applications."""
    return _featurize(spark, data_dir, fill=True)


def featurize_without_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize applications with missing values flagged but not imputed, for models that handle them natively."""
    return _featurize(spark, data_dir, fill=False)


def default_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each level of every categorical feature."""
    return screening.compute_default_rate_by_level(
        _read_history(spark, data_dir), CATEGORICAL_FEATURES
    )


def merge_similar_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the levels of each categorical feature into groups with clearly different default rates."""
    return level_merging.merge_similar_levels(default_rate_by_level(spark, data_dir))


def loan_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate AUC and KS against the default label for each numeric feature and loan ratio."""
    history = loan_features.add_loan_ratios(_read_history(spark, data_dir))
    return screening.compute_ranking_metrics(history, NUMERIC_FEATURES + RATIO_FEATURES)


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence per bin and information value per feature for scorecard feature selection."""
    training = labels.filter_labelled(_read_history(spark, data_dir))
    return evidence.compute_weights_of_evidence(
        training, evidence.compute_decile_cuts(training)
    )


def default_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative default rate by submission month and months since submission."""
    applications, outcomes = (
        read_table(spark, data_dir, name)
        for name in ("loan_applications", "loan_outcomes")
    )
    return vintages.compute_default_vintages(applications, outcomes)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the training data and new applications."""
    feature_cols = [name for name in LOAN_FEATURES if name != "telephone"]
    return screening.compute_psi(
        _read_history(spark, data_dir),
        labels.deduplicate_applications(_read_applications(spark, data_dir)),
        feature_cols,
    )
