"""Streaming feature extraction from incoming bureau files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.bureau_features import feature_table
from riskframe.schemas import DELIVERED_FILES
from riskframe.sources.deliveries import SCAN_COLUMNS, accepted, is_file_table, rejected
from riskframe.sources.json_files import scan_report_bodies, scan_reports
from riskframe.sources.paths import escape_glob
from riskframe.sources.stored import BatchLog, create_empty_df
from riskframe.streaming.feeds import Feed, RunningJob, start
from riskframe.workspace import cached

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _build_feature_rows(scan: DataFrame) -> DataFrame:
    return accepted(scan, keep=("file_id", "record_no")).withColumnRenamed(
        "record_no", "report_no"
    )


def _scan_listed_files(listing: DataFrame) -> DataFrame:
    """Scan the listed files with the batch reader. The feed limits the number of files per micro-batch."""
    # Deduplicate paths: if one name in a batch looks like a glob, Spark's file source lists the other files twice.
    paths = sorted({escape_glob(path) for (path,) in listing.collect()})
    spark = listing.sparkSession
    return (
        scan_reports(spark, paths)
        if paths
        else scan_report_bodies(create_empty_df(spark, DELIVERED_FILES))
    )


def extract_features(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    as_of: datetime,
    interval: str | None = None,
) -> RunningJob:
    """Append features from incoming JSON and JSON Lines files to a table and quarantine malformed input."""
    if is_file_table(feed.path):
        input_stream, scan_batch = feed.read(spark, DELIVERED_FILES), scan_report_bodies
    else:
        input_stream = (
            feed.reader(spark)
            .format("binaryFile")
            .schema(_FILE_LISTING_SCHEMA)
            .load(feed.path)
            .select("path")
        )
        scan_batch = _scan_listed_files

    def with_features(reports: DataFrame) -> DataFrame:
        return feature_table(reports, as_of, keep=(*SCAN_COLUMNS, "application_id"))

    empty_scan = with_features(
        scan_report_bodies(create_empty_df(spark, DELIVERED_FILES))
    )
    feature_sink = BatchLog(
        spark, f"{table_path}/features", _build_feature_rows(empty_scan).schema
    )
    quarantine_sink = BatchLog(
        spark, f"{table_path}/quarantine", rejected(empty_scan).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_features(scan_batch(batch_df))) as scanned:
            quarantine_sink.put(batch_id, rejected(scanned))
            feature_sink.put(batch_id, _build_feature_rows(scanned))

    return RunningJob(
        start(input_stream, write_batch, table_path, interval), feature_sink.read
    )
