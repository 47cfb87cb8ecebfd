"""Test that length buckets minimise padding and that batches preserve all tokens within the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.length_buckets import compute_optimal_bounds, pack_batches
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal, create_df, records, collect_tuples

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"


def padded_size(histogram, bounds):
    return sum(
        count * min(bound for bound in bounds if bound >= length)
        for length, count in histogram.items()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_bounds_minimise_padding(histogram, n_buckets):
    candidates = combinations(
        sorted(histogram)[:-1], min(n_buckets, len(histogram)) - 1
    )
    bounds = compute_optimal_bounds(histogram, n_buckets)
    assert len(bounds) <= n_buckets
    assert padded_size(histogram, bounds) == min(
        padded_size(histogram, [*inner_bounds, max(histogram)])
        for inner_bounds in candidates
    )


def test_batches_contain_each_token_once_and_respect_budget(spark):
    rng = random.Random(0)
    edge_cases = [
        (None, 7),
        (1000, None),
        (1001, 0),
        (1002, -5),
        (1003, 100),
        (1004, 101),
        (1005, 2550),
        (1006, 9),
        (1006, 9),
    ]
    rows = [
        (doc_id, rng.choice([30, rng.randint(1, 120)])) for doc_id in range(600)
    ] + edge_cases
    lengths_df = add_conflicting_columns(
        create_df(spark, rows, LENGTHS_SCHEMA), "bucket", "piece", "total", "position"
    )
    packed_rows = records(
        pack_batches(
            lengths_df.repartition(5), max_length=100, n_buckets=4, token_budget=500
        )
    )

    sizes = [(doc_id, max(size or 0, 0)) for doc_id, size in rows]
    expected_pieces = [
        (doc_id, offset // 100, offset, min(size - offset, 100))
        for doc_id, size in sizes
        for offset in range(0, max(size, 1), 100)
    ]
    assert Counter(tuple(row.values())[:4] for row in packed_rows) == Counter(
        expected_pieces
    )

    bounds = compute_optimal_bounds(
        Counter(max(piece[-1], 1) for piece in expected_pieces), 4
    )
    batches = defaultdict(list)
    for row in packed_rows:
        assert (
            row["padded_length"]
            == bounds[row["bucket"]]
            == min(size for size in bounds if size >= row["n_tokens"])
        )
        batches[row["batch_id"], row["padded_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) == 500 // length or (
            len(slots) < 500 // length and (batch_id + 1, length) not in batches
        )

    single_partition_result = pack_batches(
        lengths_df.coalesce(1), max_length=100, n_buckets=4, token_budget=500
    )
    assert_rows_equal(
        single_partition_result, [tuple(row.values()) for row in packed_rows]
    )


def test_empty_input_returns_no_batches(spark):
    assert collect_tuples(pack_batches(create_df(spark, [], LENGTHS_SCHEMA))) == []


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError):
        pack_batches(
            create_df(spark, [], LENGTHS_SCHEMA), max_length=100, token_budget=99
        )
