"""Tests that stored tables and streams produce the same results regardless of batching, replays or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskframe.jobs.batches import split_into_ordered_batches
from riskframe.jobs.bureau import FeatureStore
from riskframe.jobs.trips import TripLedger
from riskframe.plans import bureau_sql, imputation_sql, loans_sql, trips_sql
from riskframe.plans.bureau import AS_OF
from riskframe.sources import stored
from riskframe.sources.stored import (
    RUNS_PER_MERGE,
    InsertOnlyTable,
    KeyedTable,
    SnapshotTable,
)
from riskframe.sources.tables import read_table, table_path
from riskframe.streaming import bureau, loans, trips
from riskframe.streaming.feeds import Feed, create_replay_feed
from tests.awkward_tables import TABLE_SCHEMAS
from tests.interruptions import run_with_restarts, stopping_after_first_write
from tests.plain_readers import read_json
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    physical_plan,
    read_table_rows,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (trips.monthly_counts, trips_sql.STREAM_MONTHLY_TRIP_COUNTS_SQL),
        (trips.weekday_durations, trips_sql.STREAM_WEEKDAY_AVG_DURATION_SQL),
        (trips.station_records, trips_sql.STREAM_EXTREME_TRIPS_SQL),
    ],
    ids=["months", "weekdays", "stations"],
)
def test_trip_streams_resume(spark, awkward_dir, tmp_path, job, statement):
    def start_stream(feed):
        return job(spark, feed, str(tmp_path / "table"))

    assert_matches_sql(
        run_with_restarts(start_stream, awkward_dir, tmp_path, "bike_trips"),
        awkward_dir,
        statement,
    )


def test_label_stream_resumes(spark, awkward_dir, tmp_path):
    def start_stream(applications_feed, outcomes_feed):
        return loans.attach_labels(
            spark, applications_feed, outcomes_feed, str(tmp_path / "table")
        )

    result_df = run_with_restarts(
        start_stream, awkward_dir, tmp_path, "loan_applications", "loan_outcomes"
    )
    assert_matches_sql(result_df, awkward_dir, loans_sql.STREAM_ATTACH_LABELS_SQL)


def test_null_monitor_resumes(spark, awkward_dir, tmp_path):
    def start_stream(feed):
        return loans.monitor_nulls(
            spark,
            table_path(awkward_dir, "loan_history"),
            feed,
            str(tmp_path / "table"),
        )

    result_df = run_with_restarts(
        start_stream, awkward_dir, tmp_path, "loan_applications"
    )
    assert_matches_sql(result_df, awkward_dir, imputation_sql.STREAM_NULL_MONITOR_SQL)


def test_feature_stream_resumes(spark, awkward_dir, tmp_path):
    def start_stream(feed):
        return bureau.extract_features(spark, feed, str(tmp_path / "table"), AS_OF)

    result_df = run_with_restarts(start_stream, awkward_dir, tmp_path, "bureau_files")
    parsed_files = {
        file["file_id"]: read_json(file["body"])
        for file in read_table_rows(awkward_dir, "bureau_files")
    }
    expected_keys = [
        (file_id, report_no)
        for file_id, file in parsed_files.items()
        for report_no in range(len(file.records))
    ]
    assert_rows_equal(result_df.select("file_id", "report_no"), expected_keys)
    quarantined_df = spark.read.parquet(str(tmp_path / "table" / "quarantine")).select(
        "file_id"
    )
    assert_rows_equal(
        quarantined_df,
        [
            (file_id,)
            for file_id, file in parsed_files.items()
            if file.status != "accepted"
        ],
    )


def test_trip_ledger_handles_interrupted_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    first_df, second_df, third_df = split_into_ordered_batches(
        read_table(spark, awkward_dir, "bike_trips"), "loaded_at"
    )
    TripLedger(spark, str(tmp_path)).merge(third_df)
    with stopping_after_first_write():
        TripLedger(spark, str(tmp_path)).merge(first_df)
    ledger = TripLedger(spark, str(tmp_path))
    for batch_df in (first_df, second_df, third_df.filter("month(start_time) = 9")):
        ledger.merge(batch_df)
    assert_matches_sql(
        ledger.trips.read(),
        awkward_dir,
        f"SELECT DISTINCT * FROM ({trips_sql.VALID_TRIPS_SQL})",
    )
    assert_matches_sql(ledger.totals(), awkward_dir, trips_sql.TRIP_TABLE_MERGE_SQL)


def test_feature_store_handles_interrupted_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    first_df, second_df = split_into_ordered_batches(
        read_table(spark, awkward_dir, "bureau_reports"), "report_id", 2
    )
    store = FeatureStore(spark, str(tmp_path), AS_OF)
    store.upsert(second_df)
    with stopping_after_first_write():
        store.upsert(first_df)
    for batch_df in (first_df, second_df):
        store.upsert(batch_df)
    assert_matches_sql(
        store.current.read(), awkward_dir, bureau_sql.BUREAU_FEATURE_UPSERT_SQL
    )
    assert_matches_sql(
        store.quarantine.read(),
        awkward_dir,
        "FROM bureau_reports WHERE application_id IS NULL",
    )


def greatest(rows):
    return rows.groupBy("key").max("value").toDF("key", "value")


def count_rows_on_disk(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_sparse_upsert_writes_only_batch_rows_and_uncommitted_writes_are_ignored(
    spark, tmp_path
):
    initial_df = spark.range(0, 10**12, 10**8).selectExpr("id AS key", "1L AS value")
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, greatest)
    table.upsert(initial_df)
    table.upsert(create_df(spark, [(0, 5), (5 * 10**11, 0), (-1, 5)], table.schema))
    assert count_rows_on_disk(tmp_path) == 10_000 + 3

    with stopping_after_first_write():
        table.upsert(create_df(spark, [(0, 99)], table.schema))
    assert_rows_equal(table.read().filter("value != 1"), [(0, 5), (-1, 5)])
    assert table.read().count() == 10_001


def test_runs_are_compacted_by_size_and_resolved_without_listing_history(
    spark, tmp_path, monkeypatch
):
    initial_df = spark.range(1000).selectExpr("id AS key", "0L AS value")
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, greatest)
    with monkeypatch.context() as patch:
        patch.delattr(stored, "find_paths")
        table.upsert(initial_df)
        for batch_id in range(1, RUNS_PER_MERGE + 1):
            table.upsert(create_df(spark, [(7, batch_id)], table.schema))
        assert_rows_equal(table.read().filter("value > 0"), [(7, RUNS_PER_MERGE)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert count_rows_on_disk(tmp_path) == 1000 + RUNS_PER_MERGE + 1
    assert len(table.superseded()) == RUNS_PER_MERGE


def test_insert_prunes_existing_key_scan_by_range(spark, tmp_path):
    table = InsertOnlyTable(spark, str(tmp_path), spark.range(0).schema, "id")
    table.insert(spark.range(10_000))
    late_batch_df = create_df(
        spark, [(3,), (9_990,), (20_000,), (20_000,)], table.schema
    )
    existing_keys_df = table._known_keys(late_batch_df, table._newest().runs)
    assert "GreaterThanOrEqual(id,9990),LessThanOrEqual(id,9990)" in physical_plan(
        existing_keys_df
    )
    table.insert(late_batch_df)
    assert count_rows_on_disk(tmp_path) == table.read().distinct().count() == 10_001


def test_stream_sets_state_partitions_in_isolated_session(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", None)
    trips.station_records(
        spark, Feed(table_path(awkward_dir, "bike_trips")), str(tmp_path)
    ).result()
    assert len(list(tmp_path.glob("_progress/state/0/[0-9]*"))) == 4


def test_snapshot_can_be_derived_from_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), spark.range(0).schema)
    for _ in range(2):
        table.replace(table.read().union(spark.range(1)))
    assert_rows_equal(table.read(), [(0,), (0,)])
    assert len(table.superseded()) == 1


def test_replay_feed_produces_multiple_micro_batches(spark, data_dir, tmp_path):
    job = trips.weekday_durations(
        spark,
        create_replay_feed(spark, table_path(data_dir, "bike_trips")),
        str(tmp_path),
    )
    job.result()
    assert (
        sum(progress["numInputRows"] > 0 for progress in job.query.recentProgress) >= 3
    )


def test_stream_with_trigger_interval_stays_active(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    rows = read_table_rows(awkward_dir, "bike_trips")
    landing_dir.mkdir()
    job = trips.station_records(
        spark,
        Feed(str(landing_dir)),
        str(tmp_path / "table"),
        interval="100 milliseconds",
    )
    try:
        create_df(spark, rows, TABLE_SCHEMAS["bike_trips"]).write.parquet(
            str(landing_dir), mode="append"
        )
        job.query.processAllAvailable()
        assert job.query.isActive
        assert_matches_sql(
            job.current(), awkward_dir, trips_sql.STREAM_EXTREME_TRIPS_SQL
        )
    finally:
        job.query.stop()
