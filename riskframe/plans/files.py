"""Queries on the raw input files in ``bureau_files``, ``training_files`` and ``scoring_files``."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs import bureau, intake, loans
from riskframe.operators.bureau_records import build_report_overview
from riskframe.plans.bureau import AS_OF
from riskframe.sources.tables import table_path
from riskframe.streaming import bureau as bureau_streams
from riskframe.streaming.feeds import create_replay_feed
from riskframe.workspace import new_folder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the application CSV files into a typed DataFrame, quarantining unreadable input."""
    return loans.read_applications(
        spark, table_path(data_dir, "scoring_files"), new_folder(spark, "quarantine")
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled records from the training CSV files to a typed table."""
    return loans.prepare_training_table(
        spark, table_path(data_dir, "training_files"), new_folder(spark, "training")
    )


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bureau JSON files as nested reports and return each report's fields and history record counts."""
    reports = bureau.ingest_reports(
        spark, table_path(data_dir, "bureau_files"), new_folder(spark, "reports")
    )
    return build_report_overview(reports)


def bureau_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 48-column feature table from the bureau JSON files and write it as CSV."""
    return bureau.extract_features(
        spark,
        table_path(data_dir, "bureau_files"),
        new_folder(spark, "features"),
        AS_OF,
    )


def stream_bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bureau JSON files and append each report's features to a table."""
    feed = create_replay_feed(spark, table_path(data_dir, "bureau_files"))
    return bureau_streams.extract_features(
        spark, feed, new_folder(spark, "feature-log"), AS_OF
    ).result()


def file_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input file's status, number of records read and number of lines dropped."""
    paths = (
        table_path(data_dir, name)
        for name in ("bureau_files", "training_files", "scoring_files")
    )
    return intake.audit_files(spark, *paths, new_folder(spark, "quarantine"))
