"""Crash-safe Parquet tables that are updated incrementally in batches.

Each table has a single writer. Batch writes are idempotent, so a job recovers by replaying its last
batch.

Each batch writes its rows to a new directory, called a *run*, then commits a versioned manifest of the active runs.
A run is invisible to readers until its manifest is committed. Size-tiered compaction merges runs of similar size,
keeping both write amplification and the number of runs logarithmic.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit
from pyspark.sql.types import StructType

from riskframe.operators.joins import BROADCAST_ROW_LIMIT
from riskframe.sources.paths import find_paths, is_file, read_text, write_text_atomic
from riskframe.workspace import cached

RUNS_PER_MERGE = 8
# Maximum number of ranges used to cover a batch's keys. Only stored keys within these ranges are read.
NUM_KEY_RANGES = 32


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _read_folders(
    spark: SparkSession, schema: StructType, folders: Collection[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_empty_df(spark, schema)
    )


@dataclass(frozen=True)
class BatchLog:
    """Streaming sink with one directory per micro-batch. A replayed batch overwrites its own directory."""

    spark: SparkSession
    path: str
    schema: StructType

    def put(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch with a ``_SUCCESS`` marker, even on clusters that disable success markers."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")

    def read(self) -> DataFrame:
        """Read all completed batches."""
        success_markers = find_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return _read_folders(
            self.spark,
            self.schema,
            [marker.removesuffix("/_SUCCESS") for marker in success_markers],
        )


@dataclass(frozen=True)
class _Manifest:
    number: int
    # (name, row count) for each run, oldest first.
    runs: Sequence[Sequence] = ()
    summary: Sequence[Sequence] = ()


@dataclass(frozen=True)
class _LogStructuredTable:
    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the committed rows. The result is empty before the first commit."""
        return self._rows_of(self._newest().runs)

    def superseded(self) -> list[str]:
        """List the run directories that new readers no longer need, for a retention job to delete."""
        manifest = self._newest()
        active_runs = {name for name, _ in (*manifest.runs, *manifest.summary)}
        folders = {
            folder.rpartition("/")[2]: folder
            for folder in find_paths(self.spark, f"{self.path}/runs/*")
        }
        return [
            folders[name]
            for name in folders
            if name not in active_runs and int(name.split("-")[0]) <= manifest.number
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _newest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous from 1, so exponential search avoids a file listing."""
        num_bits = next(
            exponent
            for exponent in count()
            if not is_file(self.spark, self._manifest_path(1 << exponent))
        )
        version = 0
        for bit in reversed(range(num_bits)):
            if is_file(self.spark, self._manifest_path(version | 1 << bit)):
                version |= 1 << bit
        return (
            _Manifest(**json.loads(read_text(self.spark, self._manifest_path(version))))
            if version
            else _Manifest(0)
        )

    def _commit(self, manifest: _Manifest) -> None:
        write_text_atomic(
            self.spark, self._manifest_path(manifest.number), json.dumps(vars(manifest))
        )

    def _rows_of(
        self, runs: Sequence[Sequence], schema: StructType | None = None
    ) -> DataFrame:
        return _read_folders(
            self.spark,
            schema or self.schema,
            [f"{self.path}/runs/{name}" for name, _ in runs],
        )

    def _write_run(
        self, df: DataFrame, version: int, counted: bool = True
    ) -> tuple[str, int | None]:
        """Write a run and return its name and, if ``counted``, its row count. Only compactable runs need a count."""
        name = f"{version:010d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/runs/{name}")
        return name, self._rows_of([(name, None)]).count() if counted else None

    def _merged(
        self, runs: list, version: int, combine: Callable[[DataFrame], DataFrame]
    ) -> list:
        """Compact the latest ``RUNS_PER_MERGE`` or more runs if the oldest has at most ``1 / RUNS_PER_MERGE`` of their rows."""
        for start in range(len(runs) - RUNS_PER_MERGE + 1):
            oldest_size, *newer_sizes = (size for _, size in runs[start:])
            if oldest_size <= sum(newer_sizes) / (RUNS_PER_MERGE - 1):
                return [
                    *runs[:start],
                    self._write_run(combine(self._rows_of(runs[start:])), version),
                ]
        return runs


@dataclass(frozen=True)
class SnapshotTable(_LogStructuredTable):
    """Summary table that is overwritten atomically. Readers see the old or the new snapshot, never a mix."""

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from ``read()``."""
        version = self._newest().number + 1
        self._commit(
            _Manifest(
                version,
                [
                    self._write_run(
                        df.select(*self.schema.names), version, counted=False
                    )
                ],
            )
        )


@dataclass(frozen=True)
class KeyedTable(_LogStructuredTable):
    """Merge-on-read table with one current row per key. Upserts do not look up existing rows.

    ``merge`` reduces rows to one per key. It must be commutative, associative and idempotent.
    """

    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        runs = self._newest().runs
        return (
            self._current(self._rows_of(runs)) if len(runs) > 1 else self._rows_of(runs)
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert a batch into the table."""
        manifest = self._newest()
        version = manifest.number + 1
        runs = [*manifest.runs, self._write_run(self._current(df), version)]
        self._commit(
            _Manifest(
                version,
                self._merged([run for run in runs if run[1]], version, self._current),
            )
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return self.merge(df).select(*self.schema.names)


@dataclass(frozen=True)
class IncrementalSummary:
    """Small summary of an ``InsertOnlyTable``. ``update`` receives the current summary and the newly inserted rows."""

    schema: StructType
    update: Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class InsertOnlyTable(_LogStructuredTable):
    """Table of immutable rows, deduplicated on a non-null integer ``key``.

    Batches are checked against the table itself, so duplicates are detected however late they arrive. Runs are
    sorted by key, so Parquet min/max statistics allow skipping data outside a batch's key ranges.
    """

    key: str
    summary: IncrementalSummary | None = None

    def read_summary(self) -> DataFrame:
        """Read the summary, which covers exactly the rows returned by ``read``."""
        return self._rows_of(self._newest().summary, self.summary.schema)

    def insert(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table."""
        manifest = self._newest()
        version = manifest.number + 1
        deduplicated = df.select(self.schema.names).dropDuplicates([self.key])
        existing_keys = self._known_keys(df.select(self.key), manifest.runs)
        with cached(
            deduplicated.join(existing_keys, self.key, "left_anti")
        ) as new_rows:
            run = self._write_run(self._sorted(new_rows), version)
        if not run[1]:
            return
        summary_runs = []
        if self.summary:
            updated_summary = self.summary.update(
                self._rows_of(manifest.summary, self.summary.schema),
                self._rows_of([run]),
            )
            summary_runs = [self._write_run(updated_summary, version, counted=False)]
        self._commit(
            _Manifest(
                version,
                self._merged([*manifest.runs, run], version, self._sorted),
                summary_runs,
            )
        )

    def _known_keys(self, batch_keys: DataFrame, runs: Sequence[Sequence]) -> DataFrame:
        """Return stored keys, including all that match ``batch_keys``. Small batches are broadcast to avoid a shuffle."""
        key = col(self.key)
        stored_keys = self._rows_of(runs).select(self.key)
        if not runs:
            return stored_keys
        min_key, max_key, key_count = batch_keys.agg(
            F.min(key), F.max(key), F.count(key)
        ).first()
        if not key_count:
            return stored_keys.limit(0)
        bucket = floor(
            (key.cast("double") - min_key)
            / ((max_key - min_key) / (NUM_KEY_RANGES - 1) + 1)
        )
        key_ranges = batch_keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        candidate_keys = stored_keys.filter(
            reduce(or_, (key.between(low, high) for _, low, high in key_ranges))
        )
        return (
            candidate_keys.join(broadcast(batch_keys), self.key, "left_semi")
            if key_count <= BROADCAST_ROW_LIMIT
            else candidate_keys
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).orderBy(self.key)
