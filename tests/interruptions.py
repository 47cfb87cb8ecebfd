"""Fault injection helpers for testing job restarts."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from riskframe.sources.tables import table_path
from riskframe.streaming.feeds import Feed
from tests.awkward_tables import TABLE_SCHEMAS
from tests.support import append_parquet_file, read_table_rows


@contextmanager
def stopping_after_first_write():
    """Fail the job after its first Parquet write, before it can commit its progress."""
    original_write = DataFrameWriter.parquet

    def write_and_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        yield


def run_with_restarts(start_job, data_dir: str, landing_dir: Path, *table_names: str):
    """Run a streaming job over three input increments, injecting a failure and retrying on the second."""
    for part in range(3):
        for name in table_names:
            append_parquet_file(
                landing_dir / f"{name}.parquet",
                read_table_rows(data_dir, name)[part::3],
                TABLE_SCHEMAS[name],
            )
        feeds = [Feed(table_path(str(landing_dir), name)) for name in table_names]
        if part == 1:
            with stopping_after_first_write():
                start_job(*feeds).result()
        result = start_job(*feeds).result()
    return result
