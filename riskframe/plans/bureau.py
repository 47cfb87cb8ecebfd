"""Queries on the nested reports in ``bureau_reports``."""

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.jobs import bureau as jobs
from riskframe.operators import bureau_features as features
from riskframe.operators import bureau_records as records
from riskframe.operators import lenders, links, masking
from riskframe.operators.correlation import compute_pairwise_correlations
from riskframe.operators.screening import compute_label_correlations
from riskframe.schemas import LABEL
from riskframe.sources.tables import repartition_if_small, read_table, table_path
from riskframe.workspace import new_folder

# The as-of timestamp for these queries. The jobs and operators take it as an argument.
AS_OF = datetime(2024, 2, 1, 12)


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bureau_reports")


def _build_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.get_latest_features(
        repartition_if_small(_read_reports(spark, data_dir), "report_id"), AS_OF
    )


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the reports to one column per field, named by its path; histories remain arrays."""
    return records.flatten_reports(_read_reports(spark, data_dir))


def history_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the four histories to one row per record, with its report and array position."""
    return records.unnest_histories(_read_reports(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date string in the reports with its parsed timestamp."""
    return records.parse_report_dates(_read_reports(spark, data_dir))


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit agreement's balance string with its parsed amount."""
    return records.parse_report_balances(_read_reports(spark, data_dir))


def validate_bureau_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable numbers and dates per field, and quarantine the unparseable values."""
    return jobs.validate_reports(
        spark, table_path(data_dir, "bureau_reports"), new_folder(spark, "quarantine")
    )


def credit_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's good and bad account counts, good-account ratio and guarantor count."""
    return features.select_features(
        _read_reports(spark, data_dir), features.credit_health_features()
    )


def phone_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since each applicant's home and mobile numbers were last updated."""
    return features.select_features(
        _read_reports(spark, data_dir), features.phone_recency_features(AS_OF)
    )


def phone_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each report has a home, a mobile and a work number."""
    return features.select_features(
        _read_reports(spark, data_dir), features.phone_presence_features()
    )


def phone_update_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean days between consecutive home and mobile number updates in each report."""
    return features.select_features(
        _read_reports(spark, data_dir), features.phone_update_frequency_features()
    )


def employment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's latest job, occupation and employer counts, and public-servant flag."""
    return features.select_features(
        _read_reports(spark, data_dir), features.employment(AS_OF)
    )


def enquiry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume, recency, reasons, lenders and frequency of each report's credit enquiries."""
    return features.select_features(
        _read_reports(spark, data_dir), features.enquiries(AS_OF)
    )


def delinquency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's arrears, delinquency period, time since that period and recency flag."""
    return features.select_features(
        _read_reports(spark, data_dir), features.delinquency(AS_OF)
    )


def credit_agreement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's account counts by status, mean balance, total loan duration and lender count."""
    return features.select_features(
        _read_reports(spark, data_dir), features.credit_agreements()
    )


def personal_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age, dependants, address and contact flags and descriptive fields of each report's applicant."""
    return features.select_features(
        _read_reports(spark, data_dir), features.personal_detail_features(AS_OF)
    )


def account_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of open, closed and performing accounts in each report."""
    return features.select_features(
        _read_reports(spark, data_dir), features.account_ratio_features()
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 47 features for every report and write them to a table."""
    return jobs.build_feature_table(
        spark,
        table_path(data_dir, "bureau_reports"),
        new_folder(spark, "features"),
        AS_OF,
    )


def bureau_features_at_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-dependent features as of each report's pull time, for point-in-time training data."""
    point_in_time_features = features.time_dependent_features(col("pulled_at"))
    return features.select_features(
        _read_reports(spark, data_dir),
        point_in_time_features,
        (*features.REPORT_KEYS, "pulled_at"),
    )


def bureau_feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert report features in batches into a table with one current row per application."""
    reports_path = table_path(data_dir, "bureau_reports")
    return jobs.upsert_features(
        spark, reports_path, new_folder(spark, "feature-store"), AS_OF, batches=3
    )


def mask_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports with their phone numbers masked, and return the masked values.

    If no masking secret is configured, a random one is generated and tokens match only within this result.
    """
    secret = (
        None
        if spark.conf.get(jobs.MASKING_SECRET_SETTING, None)
        else secrets.token_bytes(32)
    )
    masked = jobs.mask_reports(
        spark,
        table_path(data_dir, "bureau_reports"),
        new_folder(spark, "masked"),
        secret,
    )
    return masking.extract_masked_numbers(masked)


def lender_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applicants' accounts, balances and non-performing ratio by lender."""
    return lenders.compute_lender_exposure(_read_reports(spark, data_dir))


def lender_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical loan default rate by the lender that reported the applicant as delinquent."""
    return lenders.compute_lender_default_rates(
        read_table(spark, data_dir, "loan_history"), _read_reports(spark, data_dir)
    )


def approx_lender_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct applications each lender enquired about, per year and overall."""
    return lenders.compute_lender_reach(_read_reports(spark, data_dir))


def frequent_bureau_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the employers, occupations and lenders that are frequent enough to get their own category."""
    return lenders.find_frequent_levels(_read_reports(spark, data_dir))


def linked_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of applications linked by shared phone numbers."""
    return links.link_applications(_read_reports(spark, data_dir))


def bureau_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau feature's mean per class and its correlation with the default label."""
    latest_features = _build_latest_features(spark, data_dir)
    labels = read_table(spark, data_dir, "loan_history").select("application_id", LABEL)
    return compute_label_correlations(
        latest_features.join(labels, "application_id"),
        features.get_quantitative_feature_names(latest_features),
    )


def bureau_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between bureau features to identify redundant ones."""
    latest_features = _build_latest_features(spark, data_dir)
    return compute_pairwise_correlations(
        latest_features, features.get_quantitative_feature_names(latest_features)
    )
