"""Length bucketing that builds training batches with a few fixed shapes and minimal padding.

Every sequence is padded to the upper bound of its length bucket. Dynamic programming over the length histogram
chooses the bounds that minimise padding, and each bucket is then split into batches that fit a token budget.
Only lengths are shuffled, never texts.
"""

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from riskframe.functions.columns import typed_literal
from riskframe.operators.ordering import add_row_numbers
from riskframe.workspace import stage_as_parquet

_BUCKET_TYPE = "struct<padded_length: int, batch_size: bigint, rows_before: bigint, batches_before: bigint>"


def pack_batches(
    documents_df: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to training batches using their ``doc_id`` and ``n_tokens`` columns.

    Returns one row per sequence with its token range (``doc_id``, ``piece``, ``token_start``, ``n_tokens``), shape
    (``bucket``, ``padded_length``) and position (``batch_id``, ``slot``). Batch ids are consecutive. The padded size
    of a batch is at most ``token_budget``, and only the last batch in a bucket may be partial.

    Documents longer than ``max_length`` are split rather than truncated. A null, zero or negative length produces
    one empty sequence. Every row is packed, including duplicates and rows with a null id. Within a bucket, sequences
    are ordered by a hash of ``seed``, id and piece, which also breaks ties between equal lengths. Other columns are
    ignored, and empty input gives no batches.
    """
    if not (1 <= max_length <= token_budget and n_buckets >= 1):
        raise ValueError(
            "There must be a bucket, and max_length must lie between 1 and token_budget."
        )
    sequences_df = stage_as_parquet(
        _split_into_sequences(documents_df, max_length), "sequences"
    )
    sequence_length = greatest("n_tokens", lit(1))
    # Safe to collect: at most max_length rows, regardless of corpus size.
    histogram = dict(sequences_df.groupBy(sequence_length).count().collect())
    bounds = compute_optimal_bounds(histogram, n_buckets)

    bucket = size(
        F.filter(
            typed_literal(bounds, "array<int>"), lambda bound: bound < sequence_length
        )
    )
    bucketed_df = sequences_df.withColumns(
        {"bucket": bucket, "draw": xxhash64(lit(seed), "doc_id", "piece")}
    )
    numbered_df = add_row_numbers(
        bucketed_df, ["bucket", "draw", "doc_id", "piece", "n_tokens"], "position"
    )
    shape = get(
        typed_literal(
            _compute_bucket_shapes(histogram, bounds, token_budget),
            f"array<{_BUCKET_TYPE}>",
        ),
        "bucket",
    )
    rank = col("position") - 1 - shape["rows_before"]
    return numbered_df.select(
        *sequences_df.columns,
        "bucket",
        shape["padded_length"].alias("padded_length"),
        (
            shape["batches_before"] + call_function("div", rank, shape["batch_size"])
        ).alias("batch_id"),
        (rank % shape["batch_size"]).cast("int").alias("slot"),
    )


def compute_optimal_bounds(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending upper bounds that minimise padding for the length ``histogram``."""
    lengths = sorted(histogram)
    candidate_bounds = np.array([0, *lengths], np.int64)
    cum_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths)], np.int64
    )
    # cost[j] is the minimum padded size of the j shortest lengths with the current number of buckets.
    cost = candidate_bounds * cum_counts
    splits = [np.zeros(len(candidate_bounds), np.int64)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        cost, split = _compute_next_dp_row(cost, candidate_bounds, cum_counts)
        splits.append(split)
    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = splits.pop()[end]
    return bounds[::-1]


def _compute_next_dp_row(
    cost: np.ndarray, candidate_bounds: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next row of the DP table and the start index of the last bucket for each entry.

    Uses divide-and-conquer optimisation: the optimal start is non-decreasing in the end index, so solving the
    midpoint narrows the search range for both halves.
    """
    next_cost = np.zeros_like(cost)
    split = np.zeros_like(cost)
    stack = [(1, len(cost) - 1, 0, len(cost) - 2)]
    while stack:
        min_end, max_end, min_start, max_start = stack.pop()
        if min_end <= max_end:
            end = (min_end + max_end) // 2
            starts = slice(min_start, min(max_start + 1, end))
            totals = cost[starts] + candidate_bounds[end] * (
                cum_counts[end] - cum_counts[starts]
            )
            next_cost[end], split[end] = totals.min(), min_start + totals.argmin()
            stack += [
                (min_end, end - 1, min_start, split[end]),
                (end + 1, max_end, split[end], max_start),
            ]
    return next_cost, split


def _split_into_sequences(documents_df: DataFrame, max_length: int) -> DataFrame:
    total_tokens = greatest(col("n_tokens").cast("bigint"), lit(0))
    starts = sequence(
        lit(0).cast("bigint"), greatest(total_tokens - 1, lit(0)), lit(max_length)
    )
    pieces_df = documents_df.select(
        "doc_id",
        total_tokens.alias("total"),
        posexplode(starts).alias("piece", "token_start"),
    )
    n_tokens = least(col("total") - col("token_start"), lit(max_length))
    return pieces_df.select(
        "doc_id", "piece", "token_start", n_tokens.alias("n_tokens")
    )


def _compute_bucket_shapes(
    histogram: Mapping[int, int], bounds: list[int], token_budget: int
) -> list[dict]:
    bucket_sizes = [0] * len(bounds)
    for length, count in histogram.items():
        bucket_sizes[bisect_left(bounds, length)] += count
    shapes, row_offset, batch_offset = [], 0, 0
    for bound, bucket_size in zip(bounds, bucket_sizes, strict=True):
        batch_size = token_budget // bound
        shapes.append(
            {
                "padded_length": bound,
                "batch_size": batch_size,
                "rows_before": row_offset,
                "batches_before": batch_offset,
            }
        )
        row_offset += bucket_size
        batch_offset += (bucket_size + batch_size - 1) // batch_size
    return shapes
