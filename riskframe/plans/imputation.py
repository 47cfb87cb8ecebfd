"""Queries that profile and impute missing values in ``loan_history`` and ``loan_applications``."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.ml.stages import SmartImputer
from riskframe.operators import imputation, profiling
from riskframe.schemas import LABEL, LOAN_FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from riskframe.sources.tables import read_table, table_path, write_table
from riskframe.streaming.feeds import create_replay_feed
from riskframe.streaming.loans import monitor_nulls
from riskframe.workspace import new_folder


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_history")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and fraction of missing values for each column of the training data."""
    return profiling.profile_nulls(
        _read_history(spark, data_dir), (*LOAN_FEATURES, LABEL)
    )


def missingness_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows by missingness and label for each feature with missing values."""
    return imputation.build_missingness_crosstab(
        _read_history(spark, data_dir), LOAN_FEATURES
    )


def missingness_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test of missingness against the label for each feature with missing values."""
    return imputation.run_missingness_test(
        _read_history(spark, data_dir), LOAN_FEATURES
    )


def global_and_class_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median of each numeric feature, overall and per class."""
    return profiling.medians(_read_history(spark, data_dir), NUMERIC_FEATURES)


def global_and_class_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each text feature, overall and per class."""
    return profiling.modes(_read_history(spark, data_dir), TEXT_FEATURES)


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians for imputation, overall and per class, in one scan without shuffling values."""
    return profiling.approx_medians(_read_history(spark, data_dir), NUMERIC_FEATURES)


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality to identify candidate categorical features."""
    return profiling.approx_level_counts(_read_history(spark, data_dir), LOAN_FEATURES)


def imputation_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the imputation strategy: the features to impute, their indicator names and fill values."""
    strategy = imputation.build_imputation_strategy(
        _read_history(spark, data_dir), LOAN_FEATURES
    )
    return write_table(strategy, new_folder(spark, "imputation-strategy"))


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a missing indicator for each training row and each feature with informative missingness."""
    history = _read_history(spark, data_dir)
    impute_cols = imputation.find_columns_to_impute(history, LOAN_FEATURES)
    return imputation.unpivot_flags(
        imputation.add_missing_flags(history, impute_cols),
        impute_cols,
        "application_id",
    )


def _impute_history(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    history = imputation.cast_numeric_to_double(
        _read_history(spark, data_dir), NUMERIC_FEATURES
    )
    return imputation.fill_missing(
        history, imputation.fit_fill_values(history, LOAN_FEATURES), mode
    )


def impute_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute training features with informative missingness using the global median or mode."""
    return _impute_history(spark, data_dir, "global")


def impute_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute training features with informative missingness using the median or mode of each row's class."""
    return _impute_history(spark, data_dir, "grouped")


def smart_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputer on the loan history, then flag and impute missing values in new applications."""
    imputer = SmartImputer().fit(_read_history(spark, data_dir))
    applications = read_table(spark, data_dir, "loan_applications").select(
        "application_id", *LOAN_FEATURES
    )
    return imputation.concat_flags(
        imputer.transform(applications), imputer.flagged_columns()
    )


def stream_null_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the applications and compare weekly missing-value rates with the loan history baseline."""
    feed = create_replay_feed(spark, table_path(data_dir, "loan_applications"))
    return monitor_nulls(
        spark,
        table_path(data_dir, "loan_history"),
        feed,
        new_folder(spark, "null-monitor"),
    ).result()
