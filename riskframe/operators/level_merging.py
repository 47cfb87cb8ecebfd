"""Merge categorical levels with similar default rates.

The greedy algorithm is sequential: repeatedly merge the two adjacent groups with the smallest rate gap.
However, a merge can only widen the neighbouring gaps, so any pair whose gap is a local minimum can be merged
immediately without changing the result. This lets Spark do most of the work in parallel: a ``groupBy`` combines
equal rates, each narrow rate band is merged independently, and a final pass merges the remaining groups.
"""

import math
import sys
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, row_number

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMILAR_RATE_GAP = Fraction(2, 100)
RATE_BANDS = 1_000

_GROUP_SCHEMA = "column_name string, row_count bigint, default_count bigint, lowest double, highest double"


class RateGroup(NamedTuple):
    """A group of one column's levels with default rates between ``lowest`` and ``highest``."""

    column_name: str
    row_count: int
    default_count: int
    lowest: float
    highest: float


def _rate_difference(lower: RateGroup, upper: RateGroup) -> Fraction:
    return Fraction(upper.default_count, upper.row_count) - Fraction(
        lower.default_count, lower.row_count
    )


def merge_adjacent_groups(
    groups: list[RateGroup], max_gap: Fraction, complete: bool
) -> list[RateGroup]:
    """Merge adjacent groups whose rate gap is a local minimum below ``max_gap``. Ties go to the lower-rate pair.

    If ``complete`` is false, a smaller gap may lie just outside ``groups``, so the boundary pairs are not merged.
    """
    boundary_gap = math.inf if complete else 0
    pending = sorted(groups, key=lambda group: -group.lowest)
    visited: list[RateGroup] = []
    while len(pending) > 1:
        lower, upper = pending.pop(), pending[-1]
        gap = _rate_difference(lower, upper)
        gap_below = _rate_difference(visited[-1], lower) if visited else boundary_gap
        gap_above = (
            _rate_difference(upper, pending[-2]) if len(pending) > 1 else boundary_gap
        )
        if gap < min(max_gap, gap_below) and gap <= gap_above:
            pending[-1] = upper._replace(
                row_count=lower.row_count + upper.row_count,
                default_count=lower.default_count + upper.default_count,
                lowest=lower.lowest,
            )
            # Backtrack, since either of the two previous gaps may now be a local minimum.
            pending.extend(visited.pop() for _ in range(min(2, len(visited))))
        else:
            visited.append(lower)
    return visited + pending


def _make_merge_fn(max_gap: Fraction, complete: bool) -> Callable[[pa.Table], pa.Table]:
    def merge(table: pa.Table) -> pa.Table:
        merged = merge_adjacent_groups(
            [RateGroup(**row) for row in table.to_pylist()], max_gap, complete
        )
        return pa.Table.from_pylist([group._asdict() for group in merged])

    return merge


def merge_similar_levels(
    level_rates_df: DataFrame, max_gap: Fraction = SIMILAR_RATE_GAP
) -> DataFrame:
    """Assign each non-null level from ``compute_default_rate_by_level`` to a group, numbered by ascending rate."""
    if max_gap <= 0:
        raise ValueError("max_gap must be positive.")
    levels_df = level_rates_df.filter(col("level_value").isNotNull())
    default_rate = col("default_rate")
    groups_df = (
        levels_df.groupBy(
            "column_name", default_rate.alias("lowest"), default_rate.alias("highest")
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("default_count").alias("default_count"),
        )
        .groupBy("column_name", floor(col("lowest") * RATE_BANDS))
        .applyInArrow(_make_merge_fn(max_gap, complete=False), _GROUP_SCHEMA)
        .groupBy("column_name")
        .applyInArrow(_make_merge_fn(max_gap, complete=True), _GROUP_SCHEMA)
        .select(
            "column_name",
            "lowest",
            "highest",
            (
                row_number().over(Window.partitionBy("column_name").orderBy("lowest"))
                - 1
            ).alias("group_no"),
            col("row_count").alias("group_rows"),
            (col("default_count") / col("row_count")).alias("group_default_rate"),
        )
    )
    # Safe to broadcast: final groups are at least max_gap apart, so each column has at most 1 / max_gap + 1.
    return (
        levels_df.join(broadcast(groups_df), "column_name")
        .filter(default_rate.between(col("lowest"), col("highest")))
        .select(
            "column_name", "level_value", "group_no", "group_rows", "group_default_rate"
        )
    )
