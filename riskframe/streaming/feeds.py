"""Streaming file sources backed by landing directories."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from riskframe.sources.stored import SnapshotTable
from riskframe.workspace import new_folder

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """A landing directory and the maximum number of files to read per micro-batch."""

    path: str
    files_per_batch: int = 10_000

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader configured with this feed's batch size."""
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the feed's Parquet files as a streaming DataFrame."""
        return self.reader(spark).schema(schema).parquet(self.path)


def create_replay_feed(
    spark: SparkSession, table_path: str, num_batches: int = REPLAY_BATCHES
) -> Feed:
    """Create a feed that replays a stored table in several micro-batches to backfill a streaming job.

    The table is read in place unless it has fewer than ``num_batches`` files, in which case it is first
    copied into smaller files.
    """
    df = spark.read.parquet(table_path)
    file_count = len(df.inputFiles())
    if file_count >= num_batches:
        return Feed(table_path, file_count // num_batches)
    landing_path = f"{new_folder(spark, 'replay')}/landing.parquet"
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        landing_path
    )
    return Feed(landing_path, 1)


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a callable that reads its output table."""

    query: StreamingQuery
    current: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.current()


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    table_path: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` for each micro-batch and checkpoints under ``table_path``.

    With an ``interval`` such as '1 minute', the query runs until stopped; otherwise it terminates after
    processing all available data. A restart replays the uncommitted batch, so ``on_batch`` must be idempotent.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table_path}/_progress"
    )
    return writer.foreachBatch(on_batch).trigger(**trigger).start()


def _clone_session(spark: SparkSession, shuffle_partitions: int) -> SparkSession:
    """Clone the session and override its shuffle partition count, which cannot be set per stream."""
    cloned_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": shuffle_partitions,
    }.items():
        if cloned_session.conf.get(key, None) != value:
            cloned_session.conf.set(key, value)
    return cloned_session


def start_snapshot_stream(
    spark: SparkSession,
    build_aggregate: Callable[[SparkSession], DataFrame],
    table_path: str,
    interval: str | None,
    state_partitions: int,
) -> RunningJob:
    """Write the complete result of a streaming aggregation as a new snapshot after each micro-batch.

    Each state partition writes one file per batch. Only partial aggregates reach the state store, so
    size ``state_partitions`` by the number of groups rather than the size of the cluster.
    """
    aggregate_df = build_aggregate(_clone_session(spark, state_partitions))
    table = SnapshotTable(spark, table_path, aggregate_df.schema)
    query = start(
        aggregate_df,
        lambda batch_df, _: table.replace(batch_df),
        table_path,
        interval,
        "complete",
    )
    return RunningJob(query, table.read)
