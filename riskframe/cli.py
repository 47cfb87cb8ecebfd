"""Command-line interface with one subcommand per job and options derived from the job's function signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs import bureau as bureau_jobs
from riskframe.jobs import intake
from riskframe.jobs import loans as loan_jobs
from riskframe.jobs import models as model_jobs
from riskframe.jobs import trips as trip_jobs
from riskframe.ml.model import Boosting
from riskframe.plans import bureau, files, imputation, loans, models, trips
from riskframe.session import build_session
from riskframe.sources.tables import write_table
from riskframe.streaming import bureau as bureau_streams
from riskframe.streaming import loans as loan_streams
from riskframe.streaming import trips as trip_streams
from riskframe.streaming.feeds import Feed, RunningJob

QUERIES = {
    name: function
    for module in (files, bureau, imputation, loans, models, trips)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a built-in query on a directory of tables and optionally write the result as Parquet."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query '{name}'. The command 'queries' lists them."
        )
    result_df = QUERIES[name](spark, data_dir)
    return write_table(result_df, output_path) if output_path else result_df


COMMANDS: dict[str, Callable[..., DataFrame | RunningJob]] = {
    "extract-features": bureau_jobs.extract_features,
    "ingest-reports": bureau_jobs.ingest_reports,
    "build-feature-table": bureau_jobs.build_feature_table,
    "upsert-features": bureau_jobs.upsert_features,
    "validate-reports": bureau_jobs.validate_reports,
    "mask-reports": bureau_jobs.mask_reports,
    "audit-files": intake.audit_files,
    "prepare-training": loan_jobs.prepare_training_table,
    "train": loan_jobs.train_default_model,
    "score": loan_jobs.score_applications,
    "retrain": model_jobs.retrain_model,
    "tune": model_jobs.tune_model,
    "evaluate": model_jobs.evaluate_model,
    "explain": model_jobs.explain_scores,
    "train-scorecard": model_jobs.train_scorecard,
    "apply-scorecard": model_jobs.apply_scorecard,
    "merge-trips": trip_jobs.merge_trips,
    "stream-features": bureau_streams.extract_features,
    "stream-scores": loan_streams.score_applications,
    "stream-labels": loan_streams.attach_labels,
    "stream-nulls": loan_streams.monitor_nulls,
    "stream-months": trip_streams.monthly_counts,
    "stream-weekdays": trip_streams.weekday_durations,
    "stream-stations": trip_streams.station_records,
    "query": run_query,
}

# The argparse keyword arguments for each parameter type. Parameters of other types are not exposed as options.
_OPTION_KWARGS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    Feed: {"type": Feed, "metavar": "LANDING_PATH"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit-risk and trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation in _OPTION_KWARGS_BY_TYPE:
                _add_option(
                    subparser,
                    parameter.name,
                    parameter.annotation,
                    parameter.default is parameter.empty,
                )
            elif parameter.annotation is Boosting:
                for field in fields(Boosting):
                    _add_option(subparser, field.name, field.type, required=False)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="result rows to print; 0 for none",
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: object, required: bool
) -> None:
    option = "--" + name.replace("_", "-")
    parser.add_argument(
        option,
        required=required,
        default=argparse.SUPPRESS,
        **_OPTION_KWARGS_BY_TYPE[param_type],
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        print(
            "\n".join(
                f"{name:<30}{_get_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return
    rows_to_show = options.pop("show")
    if boosting_params := {
        field.name: options.pop(field.name)
        for field in fields(Boosting)
        if field.name in options
    }:
        options["boosting"] = Boosting(**boosting_params)
    job_output = COMMANDS[command](
        SparkSession.getActiveSession() or build_session(), **options
    )
    result_df = (
        job_output.result() if isinstance(job_output, RunningJob) else job_output
    )
    if rows_to_show:
        result_df.show(rows_to_show, truncate=40)
