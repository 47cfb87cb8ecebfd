"""Audit all files delivered by the bureau and the branches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.sources.csv_files import application_layout, scan_csv, training_layout
from riskframe.sources.deliveries import SCAN_COLUMNS, intake_audit, rejected
from riskframe.sources.json_files import scan_reports
from riskframe.sources.tables import write_table
from riskframe.workspace import stage_as_parquet


def audit_files(
    spark: SparkSession,
    bureau_path: str,
    training_path: str,
    scoring_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Report the status and record counts of each delivered file, and quarantine invalid files and lines."""
    scans = {
        "bureau_files": scan_reports(spark, bureau_path),
        "training_files": scan_csv(
            spark, training_path, training_layout(check_label=False)
        ),
        "scoring_files": scan_csv(spark, scoring_path, application_layout()),
    }
    status_dfs = (
        scan_df.select(lit(name).alias("source_table"), *SCAN_COLUMNS)
        for name, scan_df in scans.items()
    )
    # The records are tiny without their data fields, and staging them avoids parsing every file twice.
    staged_df = stage_as_parquet(reduce(DataFrame.union, status_dfs), "intake")
    write_table(rejected(staged_df, "source_table"), quarantine_path)
    return intake_audit(staged_df, "source_table")
