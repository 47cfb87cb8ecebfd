"""Storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured by ``spark.checkpoint.dir``. The setting is
optional only in local mode, where all executors share a filesystem.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_shared_root(spark: SparkSession) -> str:
    """Return the shared root directory, setting the SparkContext checkpoint directory if it is unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_local_root(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_local_root(master: str) -> str:
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return tempfile.mkdtemp(prefix="riskframe-")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in the shared workspace."""
    return f"{ensure_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that subsequent reads and retries see the same data."""
    ensure_shared_root(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` as a Parquet table and read it back.

    Unlike a checkpoint, Parquet supports column pruning and gives the planner accurate size statistics.
    """
    path = new_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions in a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
