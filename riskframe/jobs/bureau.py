"""Batch jobs for bureau files and stored bureau reports. Rerunning a job overwrites its outputs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.jobs.batches import split_into_ordered_batches
from riskframe.operators import bureau_records, masking
from riskframe.operators.bureau_features import (
    all_features,
    feature_table,
    select_features,
)
from riskframe.operators.joins import latest_per_key
from riskframe.schemas import BUREAU_REPORTS
from riskframe.sources.deliveries import SCAN_COLUMNS, accepted, rejected
from riskframe.sources.json_files import scan_reports
from riskframe.sources.stored import InsertOnlyTable, KeyedTable, create_empty_df
from riskframe.sources.tables import (
    repartition_if_small,
    default_quarantine_path,
    write_csv,
    write_table,
)
from riskframe.workspace import stage_as_parquet

# Spark redacts config values from its logs when the key contains "secret".
MASKING_SECRET_SETTING = "spark.riskframe.masking.secret"


def _repartition_reports(reports_df: DataFrame) -> DataFrame:
    return repartition_if_small(reports_df, "report_id")


def extract_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    as_of: datetime,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Build the 48-column feature table from bureau JSON files and write it as CSV."""
    scan_df = feature_table(
        scan_reports(spark, input_path), as_of, keep=(*SCAN_COLUMNS, "application_id")
    )
    features_df = stage_as_parquet(scan_df, "features")
    write_table(
        rejected(features_df), quarantine_path or default_quarantine_path(output_path)
    )
    return write_csv(accepted(features_df), output_path)


def ingest_reports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Ingest bureau JSON files into a nested Parquet table that records each report's source file."""
    scan_df = stage_as_parquet(scan_reports(spark, input_path), "reports")
    write_table(
        rejected(scan_df), quarantine_path or default_quarantine_path(output_path)
    )
    return write_table(accepted(scan_df, keep=("file_id", "record_no")), output_path)


def build_feature_table(
    spark: SparkSession, reports_path: str, output_path: str, as_of: datetime
) -> DataFrame:
    """Write the features of every stored report as a Parquet table."""
    return write_table(
        feature_table(_repartition_reports(spark.read.parquet(reports_path)), as_of),
        output_path,
    )


def validate_reports(
    spark: SparkSession, reports_path: str, quarantine_path: str
) -> DataFrame:
    """Quarantine unparseable numbers and dates in the stored reports and count them per field."""
    reports_df = spark.read.parquet(reports_path)
    invalid_df = write_table(
        bureau_records.find_invalid_values(reports_df), quarantine_path
    )
    return bureau_records.summarize_validation(reports_df, invalid_df)


def mask_reports(
    spark: SparkSession,
    reports_path: str,
    output_path: str,
    secret: bytes | None = None,
) -> DataFrame:
    """Write a copy of the stored reports with phone numbers replaced by keyed tokens.

    If ``secret`` is omitted, the key is read from the Spark config spark.riskframe.masking.secret, so it does not
    have to appear on the command line.
    """
    key = secret.hex() if secret else spark.conf.get(MASKING_SECRET_SETTING, None)
    if not key:
        raise ValueError(f"Set {MASKING_SECRET_SETTING} to mask phone numbers.")
    return write_table(
        masking.mask_reports(
            _repartition_reports(spark.read.parquet(reports_path)), key
        ),
        output_path,
    )


class FeatureStore:
    """Stores the features of each application's latest report and quarantines reports with no application id."""

    _KEYS = ("application_id", "report_id", "pulled_at")

    def __init__(self, spark: SparkSession, path: str, as_of: datetime) -> None:
        self._features = all_features(as_of)
        schema = select_features(
            create_empty_df(spark, BUREAU_REPORTS), self._features, self._KEYS
        ).schema
        deduplicate = partial(
            latest_per_key, key="application_id", order=bureau_records.REPORT_ORDER
        )
        self.current = KeyedTable(spark, f"{path}/current", schema, deduplicate)
        self.quarantine = InsertOnlyTable(
            spark, f"{path}/without_application_id", BUREAU_REPORTS, "report_id"
        )

    def upsert(self, reports_df: DataFrame) -> None:
        """Upsert a batch of reports. A report pulled earlier than the stored one does not overwrite it."""
        has_id = col("application_id").isNotNull()
        self.quarantine.insert(reports_df.filter(~has_id))
        self.current.upsert(
            select_features(reports_df.filter(has_id), self._features, self._KEYS)
        )


def upsert_features(
    spark: SparkSession,
    reports_path: str,
    table_path: str,
    as_of: datetime,
    batches: int = 1,
) -> DataFrame:
    """Upsert reports into the table of current features and return that table."""
    store = FeatureStore(spark, table_path, as_of)
    for batch_df in split_into_ordered_batches(
        spark.read.schema(BUREAU_REPORTS).parquet(reports_path), "report_id", batches
    ):
        store.upsert(_repartition_reports(batch_df))
    return store.current.read()
