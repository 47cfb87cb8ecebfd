"""One-hot encoded feature tables, with a column for each category level."""

from pyspark.sql import DataFrame

from riskframe.operators import encoding, loan_features
from riskframe.sources.tables import write_table

# Each job category adds two columns, and Spark is slow to plan projections with thousands of columns.
JOBS_PER_TABLE = 250


def write_job_columns(
    df: DataFrame, output_path: str, jobs_per_table: int = JOBS_PER_TABLE
) -> list[DataFrame]:
    """Write ``df`` with an indicator and a foreign-worker interaction per job category, regardless of cardinality.

    The columns are split across the tables ``columns_0``, ``columns_1`` and so on, which are returned. The
    ``levels`` table maps each job to a code, and ``code // jobs_per_table`` is the index of that job's table.
    """
    levels_df = write_table(encoding.fit_levels(df, ["job"]), f"{output_path}/levels")
    tables = []
    for job_levels in encoding.iter_level_batches(levels_df, jobs_per_table):
        wide_df = loan_features.add_job_indicators(
            loan_features.add_job_interactions(df, job_levels), job_levels
        )
        tables.append(write_table(wide_df, f"{output_path}/columns_{len(tables)}"))
    return tables
