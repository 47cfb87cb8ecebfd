"""Tests for physical plan properties that query results on small tables cannot reveal."""

import re
from types import SimpleNamespace

import pytest

from riskframe.operators.bureau_features import feature_table
from riskframe.plans import bureau, imputation, loans, trips
from riskframe.sources.tables import repartition_if_small, read_table
from riskframe.workspace import new_folder, ensure_shared_root
from tests.support import physical_plan


@pytest.fixture
def checkpointed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan before each checkpoint truncates the lineage."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_and_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_and_checkpoint)
    return plans


def test_feature_query_prunes_unused_nested_fields(spark, sample_dir):
    (read_schema,) = re.findall(
        r"ReadSchema: .*", physical_plan(bureau.phone_recency(spark, sample_dir))
    )
    assert re.findall(r"(\w+):string", read_schema) == [
        "homenoupdatedondate",
        "mobilenoupdatedondate",
    ]


def test_trip_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = physical_plan(trips.busiest_month(spark, sample_dir))
    assert re.search(r"PushedFilters: .*Not\(In\(end_station_name", plan)
    assert "bike_code" not in plan


@pytest.mark.parametrize(
    "query",
    [
        trips.ranked_trips,
        imputation.global_and_class_medians,
        loans.loan_feature_auc,
        loans.feature_drift,
    ],
    ids=lambda query: query.__name__,
)
def test_global_ordering_uses_partitioned_windows_and_no_cross_join(
    spark, sample_dir, query, checkpointed_plans
):
    plan = physical_plan(query(spark, sample_dir)) + "".join(checkpointed_plans)
    first_window_keys = re.findall(r"windowspecdefinition\(([^,]*),", plan)
    assert first_window_keys
    assert all(re.fullmatch(r"\w+#\w+", key) for key in first_window_keys)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_extreme_trips_avoids_windows_and_global_sort(spark, sample_dir):
    assert not re.search(
        "Window|rangepartitioning",
        physical_plan(trips.extreme_trips(spark, sample_dir)),
    )


def test_only_small_tables_are_repartitioned(spark, sample_dir, setting):
    assert "Exchange" in physical_plan(
        repartition_if_small(
            read_table(spark, sample_dir, "bureau_reports"), "report_id"
        )
    )
    setting("spark.sql.files.maxPartitionBytes", "1000")
    assert "Exchange" not in physical_plan(
        repartition_if_small(
            read_table(spark, sample_dir, "bureau_reports"), "report_id"
        )
    )


def test_intermediate_tables_use_configured_checkpoint_dir(spark):
    assert new_folder(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
