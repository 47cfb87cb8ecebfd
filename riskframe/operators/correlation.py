"""Pairwise Pearson correlation, using the rows where both columns are non-null.

MLlib's correlation matrix does not support pairwise null deletion, and one SQL aggregate per pair is too wide
to compile. Instead, each task computes per-pair moments with NumPy, and Spark merges them (Chan, Golub and
LeVeque, 1979). All sums of squares are mean-centred to avoid catastrophic cancellation.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, sqrt, try_divide, when

from riskframe.functions.columns import quoted_column, create_literal_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Moments = dict[str, np.ndarray]

# Statistics tracked for each pair (a, b). The sum_* entries are sums of products of deviations from the means.
_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
    "sum_aa",
    "sum_bb",
    "sum_ab",
)


def _compute_pair_moments(column: np.ndarray, other_columns: np.ndarray) -> Moments:
    """Compute the moments of ``column`` paired with each row of ``other_columns``, treating NaN as missing."""
    valid_mask = ~np.isnan(column) & ~np.isnan(other_columns)
    moments = {"n": valid_mask.sum(axis=1).astype(float)}
    centred = {}
    for side, values in (
        ("a", np.broadcast_to(column, other_columns.shape)),
        ("b", other_columns),
    ):
        mean = values.sum(axis=1, where=valid_mask) / np.maximum(moments["n"], 1)
        centred[side] = np.where(valid_mask, values - mean[:, None], 0.0)
        moments[f"mean_{side}"] = mean
        moments[f"min_{side}"] = values.min(axis=1, where=valid_mask, initial=np.inf)
        moments[f"max_{side}"] = values.max(axis=1, where=valid_mask, initial=-np.inf)
    for left, right in ("aa", "bb", "ab"):
        moments[f"sum_{left}{right}"] = np.einsum(
            "ij,ij->i", centred[left], centred[right]
        )
    return moments


def _compute_batch_moments(batch: pa.RecordBatch) -> Moments:
    values = np.stack([array.to_numpy(zero_copy_only=False) for array in batch.columns])
    parts = [
        _compute_pair_moments(values[index], values[index + 1 :])
        for index in range(len(values) - 1)
    ]
    return {name: np.concatenate([part[name] for part in parts]) for name in _MOMENTS}


def _merge_moments(acc: Moments, new: Moments) -> Moments:
    merged = {"n": acc["n"] + new["n"]}
    new_weight = new["n"] / np.maximum(merged["n"], 1)
    delta = {side: new[f"mean_{side}"] - acc[f"mean_{side}"] for side in "ab"}
    for side in "ab":
        merged[f"mean_{side}"] = acc[f"mean_{side}"] + delta[side] * new_weight
        merged[f"min_{side}"] = np.minimum(acc[f"min_{side}"], new[f"min_{side}"])
        merged[f"max_{side}"] = np.maximum(acc[f"max_{side}"], new[f"max_{side}"])
    for left, right in ("aa", "bb", "ab"):
        name = f"sum_{left}{right}"
        merged[name] = (
            acc[name] + new[name] + acc["n"] * new_weight * delta[left] * delta[right]
        )
    return merged


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    acc = None
    for moments in map(_compute_batch_moments, batches):
        acc = moments if acc is None else _merge_moments(acc, moments)
    if acc is not None:
        pair_ids = np.arange(len(acc["n"]), dtype=np.int32)
        yield pa.record_batch(
            {"pair": pair_ids, **{name: acc[name] for name in _MOMENTS}}
        )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature_a, feature_b, pair_count, correlation)`` for each pair of columns.

    Requires at least two columns. The correlation is null if either is constant over the rows where both are non-null.
    """
    names = sorted(columns)
    schema = "pair int, " + ", ".join(f"{name} double" for name in _MOMENTS)
    moments_df = df.select(
        [quoted_column(name).cast("double") for name in names]
    ).mapInArrow(_compute_partition_moments, schema)

    pair_window = Window.partitionBy("pair")
    n = col("n")

    def mean_delta(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def comoment(left: str, right: str) -> Column:
        return F.sum(
            col(f"sum_{left}{right}") + n * col(f"shift_{left}") * col(f"shift_{right}")
        )

    both_have_variance = (F.min("min_a") < F.max("max_a")) & (
        F.min("min_b") < F.max("max_b")
    )
    pearson = try_divide(
        comoment("a", "b"), sqrt(comoment("a", "a")) * sqrt(comoment("b", "b"))
    )
    pair_stats_df = (
        moments_df.withColumns({"shift_a": mean_delta("a"), "shift_b": mean_delta("b")})
        .groupBy("pair")
        .agg(
            F.sum(n).cast("bigint").alias("pair_count"),
            when(both_have_variance, pearson).alias("correlation"),
        )
    )

    pairs = ((pair_id, *pair) for pair_id, pair in enumerate(combinations(names, 2)))
    correlation = col("correlation")
    return (
        create_literal_df(
            df.sparkSession, pairs, "pair int, feature_a string, feature_b string"
        )
        .join(pair_stats_df, "pair", "left")
        .select(
            "feature_a",
            "feature_b",
            coalesce("pair_count", lit(0)).alias("pair_count"),
            when(F.abs(correlation) > 1, signum(correlation))
            .otherwise(correlation)
            .alias("correlation"),
        )
    )
