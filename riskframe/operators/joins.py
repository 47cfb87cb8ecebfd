"""Skew-resistant joins and per-key deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
    when,
)

BROADCAST_ROW_LIMIT = 1_000_000
ROWS_PER_SALT = 100_000
SALTED_KEY_LIMIT = 100_000


def broadcast_if_small(
    table: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Count ``table`` and add a broadcast hint if it has at most ``row_limit`` rows. Assumes fixed-width rows."""
    return broadcast(table) if table.count() <= row_limit else table


def find_hot_keys(
    counts_df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the keys whose ``count`` exceeds ``rows_per_salt``, with the number of salts each needs.

    Only the most frequent keys are returned, to keep the result small enough to broadcast. The rest join unsalted.
    """
    return (
        counts_df.filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), key)
        .limit(SALTED_KEY_LIMIT)
        .select(key, ceil(col("count") / rows_per_salt).cast("int").alias("_salts"))
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that is unique on ``key``, salting hot keys to reduce skew.

    The lookup row for a hot key is replicated once per salt. The salt is derived from the input partition ID,
    so it also spreads exact duplicates. Pass the result of ``find_hot_keys`` as ``hot`` if key counts are
    available. Always pass it when chaining lookups, or each one recomputes the earlier joins to count its keys.
    """
    hot = broadcast(
        find_hot_keys(rows.groupBy(key).count(), key) if hot is None else hot
    )
    num_salts = coalesce("_salts", lit(1))
    partition_id = spark_partition_id()
    # Null keys never match, so they can go to any partition.
    salt = when(col(key).isNull(), partition_id).otherwise(partition_id % num_salts)
    salted_rows = rows.join(hot, key, "left").withColumn("_salt", salt)
    salted_table = table.join(hot, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(salted_table.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` values per ``key``. Each task shuffles only one row per key."""
    value_columns = [name for name in rows.columns if name != key]
    latest_record = max_by(struct(*value_columns), struct(*order))
    return (
        rows.groupBy(key).agg(latest_record.alias("_winner")).select(key, "_winner.*")
    )
