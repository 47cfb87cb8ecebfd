"""Distributed row numbers and running totals for data too large to sort in one task.

A window without a high-cardinality partition key sends every row to one task. These operators
range-partition the rows instead. Each partition is numbered or summed independently, then offset by the
totals of the preceding partitions. The partitions are materialized first, since range boundaries are
sampled and differ from run to run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from riskframe.functions.columns import typed_literal
from riskframe.workspace import checkpoint_df, stage_as_parquet

PARTITION_ID_COLUMN = "_slice"


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add the 1-based row number by ``order`` as ``output_col`` and the partition ID as ``PARTITION_ID_COLUMN``.

    Tied rows get consecutive numbers, and even a heavily skewed sort key is spread over several partitions.
    """
    partitioned = _sort_and_number_partitions(rows, order, output_col)
    return partitioned.withColumn(
        output_col,
        col(output_col)
        + _partition_offset(
            partitioned.groupBy(PARTITION_ID_COLUMN).agg(F.min(output_col), count("*"))
        ),
    )


def add_row_numbers_with_runs(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, leading_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``add_row_numbers`` result and, from the same pass, the runs of equal ``leading_col`` values.

    ``leading_col`` must be the first column of ``order``. A run has one row per partition it spans, with
    its first row number (``output_col``) and row ``count`` in that partition.
    """
    partitioned = _sort_and_number_partitions(rows, order, output_col)
    runs = stage_as_parquet(
        partitioned.groupBy(leading_col, PARTITION_ID_COLUMN).agg(
            F.min(output_col).alias(output_col), count("*").alias("count")
        ),
        "runs",
    )
    row_number = col(output_col) + _partition_offset(
        runs.groupBy(PARTITION_ID_COLUMN).agg(F.min(output_col), F.sum("count"))
    )
    return partitioned.withColumn(output_col, row_number), runs.withColumn(
        output_col, row_number
    )


def _sort_and_number_partitions(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Range-partition, sort and stage the rows, with consecutive IDs per partition in ``output_col``."""
    # Set the count explicitly: AQE coalesces partitions by compressed size, which would regroup duplicate keys.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stage_as_parquet(
        rows.withColumn(PARTITION_ID_COLUMN, spark_partition_id())
        .repartitionByRange(num_partitions, *order, PARTITION_ID_COLUMN)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                PARTITION_ID_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        ),
        "numbered",
    )


def _partition_offset(partition_stats: DataFrame) -> Column:
    """Return the offset from per-partition ID to global row number, given each partition's first ID and size."""
    # Safe to collect: one row per shuffle partition, regardless of table size.
    stats_rows = partition_stats.collect()
    offsets = [0] * (
        max((row[PARTITION_ID_COLUMN] for row in stats_rows), default=0) + 1
    )
    next_row_number = 1
    for partition_id, first_id, size in sorted(stats_rows):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += size
    return get(typed_literal(offsets, "array<bigint>"), PARTITION_ID_COLUMN)


def add_running_totals(
    rows: DataFrame, group_col: str, order: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_total`` for each column in ``sum_cols``.

    These are the sums over the group's preceding rows, by ``order``, and over the whole group.
    ``group_col`` must have bounded cardinality, such as the column names of a table; groups can be any
    size. The broadcast offsets then hold at most one row per partition plus one per group.
    """
    partitioned = checkpoint_df(
        rows.repartitionByRange(group_col, order).withColumn(
            PARTITION_ID_COLUMN, spark_partition_id()
        )
    )

    group_window = Window.partitionBy(group_col)
    offset_window = group_window.orderBy(PARTITION_ID_COLUMN)
    offsets = (
        partitioned.groupBy(group_col, PARTITION_ID_COLUMN)
        .agg(*(F.sum(sum_col).alias(sum_col) for sum_col in sum_cols))
        .select(
            group_col,
            PARTITION_ID_COLUMN,
            *(
                (F.sum(name).over(offset_window) - col(name)).alias(f"{name}_before")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )

    running_window = (
        Window.partitionBy(group_col, PARTITION_ID_COLUMN)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sums = {
        f"{name}_before": col(f"{name}_before")
        + F.sum(name).over(running_window)
        - col(name)
        for name in sum_cols
    }
    return (
        partitioned.join(broadcast(offsets), [group_col, PARTITION_ID_COLUMN])
        .withColumns(preceding_sums)
        .drop(PARTITION_ID_COLUMN)
    )
