"""Test the operator code paths for large or skewed inputs by lowering their size thresholds."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from riskframe.operators import encoding, loan_features, quantiles, trips
from riskframe.operators.components import connected_components
from riskframe.operators.correlation import compute_pairwise_correlations
from riskframe.operators.joins import find_hot_keys, lookup
from riskframe.operators.ordering import (
    PARTITION_ID_COLUMN,
    add_row_numbers,
    add_running_totals,
)
from riskframe.operators.profiling import medians
from riskframe.operators.screening import compute_psi
from riskframe.plans import imputation, imputation_sql, loans, loans_sql, trips_sql
from riskframe.schemas import CATEGORICAL_FEATURES
from riskframe.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    physical_plan,
    run_sql,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def nothing_is_small(setting, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCH_FROM_ROWS", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_row_numbers_are_consecutive_and_skewed_key_is_split_across_partitions(spark):
    df = spark.range(0, 4_000, numPartitions=16).select(
        when(col("id") % 4 > 0, 2_000).otherwise(col("id"))
    )
    result = sorted(
        collect_tuples(
            add_row_numbers(df.toDF("key"), ["key"], "position").select(
                "position", "key", PARTITION_ID_COLUMN
            )
        )
    )
    assert [position for position, _, _ in result] == list(range(1, 4_001))
    assert [key for _, key, _ in result] == sorted(key for _, key, _ in result)
    assert max(Counter(partition_id for _, _, partition_id in result).values()) < 1_000


def test_running_totals_accumulate_across_partitions(spark):
    rows = [
        (series, position, position % 7)
        for series, length in (("long", 500), ("short", 3))
        for position in range(length)
    ]
    result = add_running_totals(
        create_df(spark, rows, "series string, place int, n bigint"),
        "series",
        "place",
        ["n"],
    )

    def prefix_sum(series: str, end: int) -> int:
        return sum(
            n
            for row_series, position, n in rows
            if row_series == series and position < end
        )

    expected = [
        (series, position, n, prefix_sum(series, position), prefix_sum(series, 500))
        for series, position, n in rows
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_plain_join_and_salts_hot_key(spark, how):
    key = when(col("id") % 3 > 0, 1).when(col("id") % 2 > 0, col("id") % 50)
    skewed_df = spark.range(0, 3_000, numPartitions=24).select(key.alias("key"))
    lookup_df = spark.range(40).select(
        col("id").alias("key"), (col("id") * 10).alias("found")
    )
    joined_df = lookup(
        skewed_df,
        lookup_df,
        "key",
        how,
        find_hot_keys(skewed_df.groupBy("key").count(), "key", rows_per_salt=100),
    )
    assert_rows_equal(joined_df, collect_tuples(skewed_df.join(lookup_df, "key", how)))

    key_partitions = collect_tuples(joined_df.select("key", spark_partition_id()))
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == 1
            ).values()
        )
        < 1_000
    )


@pytest.mark.parametrize("single_task_limit", [0, 150, 10**6])
def test_connected_components_finds_long_chain_star_and_pair(spark, single_task_limit):
    vertices = random.Random(3).sample(range(-(10**15), 10**15), 503)
    chain, star, pair, (isolated_vertex,) = (
        vertices[:300],
        vertices[300:500],
        vertices[500:502],
        vertices[502:],
    )
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair[::-1],
        (isolated_vertex, isolated_vertex),
    ]
    labels = collect_tuples(
        connected_components(
            create_df(spark, edges, "a bigint, b bigint"), single_task_limit
        )
    )
    components = {
        component: sorted(v for v, c in labels if c == component)
        for _, component in labels
    }
    assert sorted(components.values()) == sorted(map(sorted, (chain, star, pair)))
    assert all(component in members for component, members in components.items())


@pytest.fixture(scope="module")
def many_numbers() -> pd.DataFrame:
    """Return columns far larger than a quantile sketch: distinct, sorted, tied, and with a gap at the median."""
    rng, size = np.random.default_rng(11), 120_000
    label = rng.integers(0, 2, size)
    columns = {
        "distinct": rng.lognormal(label, 2),
        "sorted": np.arange(size, dtype=float),
        "tied": np.where(rng.random(size) < 0.4, 0.0, rng.normal(size=size)),
        "gapped": np.repeat([-1e9, 1e9], size // 2) + rng.random(size),
    }
    return pd.DataFrame({**columns, "defaulted": label})


def test_medians_are_exact_with_approximate_sketch(spark, many_numbers):
    columns = list(many_numbers.columns[:-1])
    class_medians = many_numbers.groupby("defaulted").median()
    expected = [
        (name, float(many_numbers[name].median()), *map(float, class_medians[name]))
        for name in columns
    ]
    assert_rows_equal(
        medians(spark.createDataFrame(pa.table(many_numbers)), columns), expected
    )


def test_psi_bins_are_exact_with_approximate_sketch(spark, many_numbers):
    baseline = many_numbers[["distinct"]]
    current = many_numbers.query("defaulted == 1")[["distinct"]]
    cuts = np.sort(baseline["distinct"])[
        [len(baseline) * decile // 10 - 1 for decile in range(1, 10)]
    ]
    baseline_shares, current_shares = (
        np.bincount(np.searchsorted(cuts, sample["distinct"])) / len(sample)
        for sample in (baseline, current)
    )
    psi = float(
        (
            (current_shares - baseline_shares)
            * np.log(current_shares / baseline_shares)
        ).sum()
    )
    result = compute_psi(
        *(spark.createDataFrame(pa.table(sample)) for sample in (baseline, current)),
        ["distinct"],
    )
    assert_rows_equal(result, [("distinct", 10, psi, 0)])


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_quantile_sketch_bounds_handle_edge_cases(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        loans.feature_drift(spark, input_dir), input_dir, loans_sql.FEATURE_DRIFT_SQL
    )
    query = imputation_sql.GLOBAL_AND_CLASS_MEDIANS_SQL
    assert_matches_sql(
        imputation.global_and_class_medians(spark, input_dir), input_dir, query
    )


def test_coarsen_values_reduces_cardinality(spark):
    values_df = spark.range(200_000).select(
        lit("x").alias("column_name"), rand(1).alias("value")
    )
    assert (
        values_df.select(quantiles.coarsen_values(values_df, 200_000, [0.5]))
        .distinct()
        .count()
        < 1_000
    )


def test_rank_trips_without_broadcast(spark, awkward_dir):
    ranked_df = trips.rank_trips(
        trips.filter_valid_trips(read_table(spark, awkward_dir, "bike_trips")),
        broadcast_limit=0,
    )
    assert "Broadcast" not in physical_plan(ranked_df)
    assert_matches_sql(ranked_df, awkward_dir, trips_sql.RANKED_TRIPS_SQL)


def test_encode_categories_above_inline_limit(spark, awkward_dir):
    levels = encoding.fit_levels(
        read_table(spark, awkward_dir, "loan_history"), CATEGORICAL_FEATURES
    )
    applications = read_table(spark, awkward_dir, "loan_applications")
    encoded_df = encoding.encode_categories(
        applications, levels, CATEGORICAL_FEATURES, inline_limit=5
    )
    query = loans_sql.CATEGORICAL_ENCODING_SQL
    assert_matches_sql(
        encoded_df.select(run_sql(awkward_dir, query).columns), awkward_dir, query
    )


def test_encode_ranks_above_inline_limit(spark, awkward_dir):
    rank_columns = {
        "employment_months": "employment_rank",
        "residence_months": "residence_rank",
    }
    history, applications = (
        loan_features.add_duration_ordinals(read_table(spark, awkward_dir, name))
        for name in ("loan_history", "loan_applications")
    )
    encoded_df = encoding.encode_ranks(
        applications,
        encoding.fit_levels(history, list(rank_columns)),
        rank_columns,
        inline_limit=2,
    )
    query = loans_sql.ORDINAL_ENCODING_SQL
    assert_matches_sql(
        encoded_df.select(run_sql(awkward_dir, query).columns), awkward_dir, query
    )


def test_job_interactions_above_inline_limit(spark, awkward_dir):
    history = read_table(spark, awkward_dir, "loan_history")
    cross_joined_df = encoding.cross_join_levels(
        history, "job", encoding.collect_levels_if_small(history, "job", limit=3)
    )
    assert "Join" in physical_plan(cross_joined_df)
    interactions = loan_features.build_job_interaction_rows(
        cross_joined_df, "application_id"
    )
    assert_matches_sql(
        interactions, awkward_dir, loans_sql.JOB_FOREIGN_INTERACTIONS_SQL
    )


def test_correlations_merge_batches_and_partitions_without_precision_loss(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = np.random.default_rng(5)
    noise = rng.integers(0, 100, size=(400, 2)).astype(float)
    noise[:, 1] += noise[:, 0]
    # Column b is null in the first rows, so their large values of a must not affect corr(a, b).
    rows = [(1e18, None, 0.3, None)] * 60 + [(1e9 + a, b, 0.1, None) for a, b in noise]
    result = compute_pairwise_correlations(
        create_df(spark, rows, "a double, b double, c double, d double"),
        ["d", "c", "b", "a"],
    )
    actual = {
        first + second: (count, correlation)
        for first, second, count, correlation in collect_tuples(result)
    }
    assert actual == {
        "ab": (400, pytest.approx(np.corrcoef(noise.T)[0, 1], abs=1e-8)),
        "ac": (460, pytest.approx(1.0)),
        "bc": (400, None),
        "ad": (0, None),
        "bd": (0, None),
        "cd": (0, None),
    }
