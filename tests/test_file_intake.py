"""Test CSV and JSON file ingestion, and CSV output."""

import csv
import json
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from riskframe.jobs import bureau, intake
from riskframe.plans import files
from riskframe.plans.bureau import AS_OF
from riskframe.plans.bureau_sql import BUREAU_FEATURES_SQL
from riskframe.schemas import (
    BUREAU_REPORTS,
    DELIVERED_FILES,
    HISTORY_SECTIONS,
    REPORT_ROOT,
    REPORT_SECTIONS,
)
from riskframe.sources import json_files
from riskframe.sources.tables import write_csv
from riskframe.streaming import bureau as bureau_streams
from riskframe.streaming.feeds import Feed
from tests.awkward_tables import NAMES
from tests.plain_readers import read_json
from tests.support import (
    assert_rows_equal,
    create_df,
    append_parquet_file,
    physical_plan,
    run_sql,
    read_table_rows,
    collect_tuples,
)


def write_files_table(base_dir: Path, *bodies: str | None) -> str:
    rows = [
        {"file_id": file_id, "file_name": "file", "body": body}
        for file_id, body in enumerate(bodies)
    ]
    append_parquet_file(base_dir / "files.parquet", rows, DELIVERED_FILES)
    return str(base_dir / "files.parquet")


def read_reference_reports(data_dir: str) -> list[tuple[int, int, dict]]:
    return [
        (file["file_id"], position, report)
        for file in read_table_rows(data_dir, "bureau_files")
        for position, report in enumerate(read_json(file["body"]).records)
    ]


@pytest.fixture
def features_by_sql(data_dir, tmp_path) -> list[tuple]:
    """Return each report's file ID, position and expected features, parsed in pure Python and computed in DuckDB."""
    reports = read_reference_reports(data_dir)
    reports_with_ids = [
        {**report, "report_id": report_id}
        for report_id, (_, _, report) in enumerate(reports)
    ]
    append_parquet_file(
        tmp_path / "bureau_reports.parquet", reports_with_ids, BUREAU_REPORTS
    )
    rows = run_sql(str(tmp_path), BUREAU_FEATURES_SQL).fetchall()
    return [(*reports[report_id][:2], *features) for report_id, *features in rows]


def test_json_files_are_stored_as_nested_reports(spark, data_dir, tmp_path):
    reports_df = bureau.ingest_reports(
        spark, f"{data_dir}/bureau_files.parquet", str(tmp_path / "reports")
    )
    assert_rows_equal(
        reports_df,
        (
            (file_id, position, *report.values())
            for file_id, position, report in read_reference_reports(data_dir)
        ),
    )


def test_json_scan_lists_fields_and_history_sizes(spark, data_dir):
    def expected_row(report: dict) -> tuple:
        sections = report["data"][REPORT_ROOT] or {}
        struct_sections = [
            (name, keys)
            for name, keys in REPORT_SECTIONS.items()
            if name not in HISTORY_SECTIONS
        ]
        values = [
            (sections.get(name) or {}).get(key)
            for name, keys in struct_sections
            for key in keys
        ]
        return (
            report["application_id"],
            *values,
            *(len(sections.get(name) or ()) for name in HISTORY_SECTIONS),
        )

    assert_rows_equal(
        files.json_scan(spark, data_dir),
        (expected_row(report) for _, _, report in read_reference_reports(data_dir)),
    )


def test_feature_job_returns_one_row_per_report(spark, data_dir, features_by_sql):
    assert_rows_equal(
        files.bureau_feature_job(spark, data_dir), (row[2:] for row in features_by_sql)
    )


def test_feature_stream_returns_one_row_per_report(spark, data_dir, features_by_sql):
    assert_rows_equal(files.stream_bureau_features(spark, data_dir), features_by_sql)


@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_write_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_jsonl_file_is_split_across_partitions_and_stream_preserves_report_numbers(
    spark, tmp_path, setting
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "odd [name] 5%.jsonl").write_text(
        "".join(f'{{"application_id": {n}}}\n' for n in range(2000))
    )
    (tmp_path / "in" / "document.json").write_text('{"application_id": 0}')
    setting("spark.sql.files.maxPartitionBytes", "5000")
    reports_df = json_files.scan_reports(spark, str(tmp_path / "in"))
    assert max(
        collect_tuples(reports_df.groupBy(spark_partition_id()).count().select("count"))
    ) < (500,)

    stream = bureau_streams.extract_features(
        spark, Feed(str(tmp_path / "in")), str(tmp_path / "table"), AS_OF
    )
    assert_rows_equal(
        stream.result().select("report_no", "application_id"),
        [(n, n) for n in (0, *range(2000))],
    )


def test_quarantine_counts_match_audit_rejection_counts(spark, awkward_dir, tmp_path):
    paths = (
        f"{awkward_dir}/{name}_files.parquet"
        for name in ("bureau", "training", "scoring")
    )
    audit_df = intake.audit_files(spark, *paths, str(tmp_path))
    rejected_counts_df = audit_df.selectExpr(
        "source_table", "file_id", "if(status = 'accepted', rejected_lines, 1) AS lost"
    )
    quarantine_counts_df = (
        spark.read.parquet(str(tmp_path)).groupBy("source_table", "file_id").count()
    )
    assert_rows_equal(
        quarantine_counts_df, collect_tuples(rejected_counts_df.filter("lost > 0"))
    )


@pytest.mark.parametrize(
    "query",
    [
        files.csv_scan,
        files.prepare_training_table,
        files.json_scan,
        files.bureau_feature_job,
    ],
)
def test_job_parses_input_files_once(spark, sample_dir, query, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(query(spark, sample_dir)))
    assert sum("body:string" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    "query",
    [
        files.csv_scan,
        files.json_scan,
        files.bureau_feature_job,
        files.stream_bureau_features,
        files.file_intake_audit,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_tuples(query(spark, empty_dir)) == []


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = ' ,"\\#\r\n\t\0aé\ufeff\uffff'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [(row_id, text, text) for row_id, text in enumerate(NAMES + texts)]
    assert_rows_equal(
        write_csv(
            create_df(spark, rows, "id bigint, inner string, last string").coalesce(1),
            str(tmp_path),
        ),
        rows,
    )

    (part_file,) = tmp_path.glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as file:
        header, *lines = csv.reader(file)
    assert header == ["id", "inner", "last"]
    assert lines == [[str(row_id), text or "", text or ""] for row_id, text, _ in rows]
