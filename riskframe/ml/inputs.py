"""Training and scoring tables that combine loans with their outcomes or bureau reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from riskframe.operators.bureau_features import get_latest_features
from riskframe.operators.labels import filter_labelled
from riskframe.schemas import LABEL, LOAN_FEATURES

# Reported for fairness checks but excluded from the model.
PROTECTED_BUREAU_FEATURES = ("Gender", "Nationality")


def build_bureau_inputs(reports_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return ``application_id``, the latest ``report_id`` and that report's features, prefixed with 'bureau_'."""
    features_df = get_latest_features(reports_df, as_of).drop(
        "pulled_at", *PROTECTED_BUREAU_FEATURES
    )
    features_df = features_df.withColumn(
        "periodnum", unix_date(col("periodnum").cast("date"))
    )
    key_columns = ("application_id", "report_id")
    return features_df.toDF(
        *(
            name if name in key_columns else f"bureau_{name}"
            for name in features_df.columns
        )
    )


def get_loan_and_bureau_feature_names(inputs_df: DataFrame) -> list[str]:
    """Return the names of the loan features and of the bureau features from ``build_bureau_inputs``."""
    return [
        *LOAN_FEATURES,
        *(name for name in inputs_df.columns if name.startswith("bureau_")),
    ]


def merge_history_with_outcomes(
    history_df: DataFrame, applications_df: DataFrame
) -> DataFrame:
    """Union closed loans with newly labelled applications. If an id appears in both, keep only the application."""
    columns = ("application_id", *LOAN_FEATURES, LABEL)
    recent_df = filter_labelled(applications_df).select(*columns)
    history_only_df = filter_labelled(history_df).join(
        recent_df.select("application_id"), "application_id", "left_anti"
    )
    return recent_df.union(history_only_df.select(*columns))
