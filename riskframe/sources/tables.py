"""Read and write plain Parquet and CSV tables."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from riskframe.sources.paths import check_safe_to_overwrite

# RFC 4180 quoting that preserves text exactly. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def default_quarantine_path(output_path: str) -> str:
    """Return the default path for a job's rejected records."""
    return output_path.rstrip("/") + "_quarantine"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_small_scan(scan: DataFrame) -> bool:
    """Return whether a scan has at most one partition per core. Larger scans need no rebalancing."""
    return (
        scan.select().rdd.getNumPartitions()
        <= scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a small table with few files by a unique ``key`` before expensive per-row processing.

    Each Parquet row group is read by a single task, so such a table would otherwise leave most cores idle.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, key)
        if len(scan.inputFiles()) < parallelism and is_small_scan(scan)
        else scan
    )


def _get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    check_safe_to_overwrite(
        df.sparkSession, path, own_prefixes=("part-", "_SUCCESS", "_temporary")
    )
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    _get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV directory at ``path``, with a header in each file, and read it back."""
    _get_overwrite_writer(df, path).options(**_CSV_OPTIONS).csv(path)
    # The reader treats "" as null by default, so set nullValue to a sentinel that is never written.
    reader = df.sparkSession.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.schema(df.schema).csv(path)
