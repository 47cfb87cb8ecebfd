"""Test the command-line interface."""

import inspect

import pytest

from riskframe import cli
from riskframe.plans import trips_sql
from riskframe.sources.tables import table_path
from tests.support import assert_matches_sql, collect_tuples


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_required_parameter_is_an_option(name):
    _, *parameters = inspect.signature(cli.COMMANDS[name]).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    options = cli.build_parser().parse_args(
        [
            name,
            *(
                f"--{param_name.replace('_', '-')}=2024-02-01"
                for param_name in required
            ),
        ]
    )
    assert sorted(vars(options)) == sorted(["command", "show", *required])


def test_queries_are_listed_with_descriptions(capsys):
    cli.main(["queries"])
    assert "The calendar month with the most trips." in capsys.readouterr().out


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name=busiest_month",
            f"--data-dir={awkward_dir}",
            f"--output-path={tmp_path}",
            "--show=0",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), awkward_dir, trips_sql.BUSIEST_MONTH_SQL
    )


def test_extract_features_uses_as_of_date(spark, tmp_path):
    # Synthetic applicant data.
    body = '{"data": {"consumerfullcredit": {"personaldetailssummary": {"birthdate": "1/1/2000"}}}}'
    (tmp_path / "report.json").write_text(body)
    path_args = [
        f"--input-path={tmp_path}/report.json",
        f"--output-path={tmp_path}/features",
    ]
    cli.main(["extract-features", *path_args, "--as-of=2030-06-01"])
    assert collect_tuples(
        spark.read.csv(f"{tmp_path}/features", header=True).select("Age")
    ) == [("30",)]


def test_stream_processes_available_data_and_prints_table(
    spark, awkward_dir, tmp_path, capsys
):
    cli.main(
        [
            "stream-weekdays",
            f"--feed={table_path(awkward_dir, 'bike_trips')}",
            f"--table-path={tmp_path}",
        ]
    )
    assert "Monday" in capsys.readouterr().out
