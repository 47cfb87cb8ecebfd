"""Streaming jobs for loan applications and outcome notices. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from riskframe.functions.columns import typed_literal
from riskframe.functions.dates import days_between, week_start
from riskframe.ml.model import PREDICTION_COLUMN, PROBABILITY_COLUMN, load_model, score
from riskframe.operators.labels import filter_labelled
from riskframe.operators.profiling import profile_nulls
from riskframe.schemas import LABEL, LOAN_APPLICATIONS, LOAN_FEATURES, LOAN_OUTCOMES
from riskframe.sources.stored import InsertOnlyTable, KeyedTable
from riskframe.streaming.feeds import Feed, RunningJob, start_snapshot_stream, start

_DECISIONS_SCHEMA = (
    StructType()
    .add("application_id", "long")
    .add("submitted_at", "timestamp_ntz")
    .add(PREDICTION_COLUMN, "integer")
    .add(PROBABILITY_COLUMN, "double")
)


def score_applications(
    spark: SparkSession,
    model_path: str,
    feed: Feed,
    table_path: str,
    interval: str | None = None,
) -> RunningJob:
    """Score incoming applications with a saved model and append one decision per application to a table."""
    model = load_model(model_path)

    def score_batch(applications: DataFrame) -> DataFrame:
        return score(model, applications).select(
            "application_id", "submitted_at", PREDICTION_COLUMN, PROBABILITY_COLUMN
        )

    stream_df = feed.read(spark, LOAN_APPLICATIONS)
    table = InsertOnlyTable(
        spark, f"{table_path}/decisions", _DECISIONS_SCHEMA, "application_id"
    )
    return RunningJob(
        start(
            stream_df,
            lambda batch_df, _: table.insert(score_batch(batch_df)),
            table_path,
            interval,
        ),
        table.read,
    )


def _merge_application_facts(facts: DataFrame) -> DataFrame:
    notice = when(col("reported_at").isNotNull(), struct("reported_at", LABEL))
    merged_df = facts.groupBy("application_id").agg(
        F.min("submitted_at").alias("submitted_at"), F.max(notice).alias("notice")
    )
    return merged_df.select("application_id", "submitted_at", "notice.*")


def attach_labels(
    spark: SparkSession,
    applications: Feed,
    notices: Feed,
    table_path: str,
    interval: str | None = None,
) -> RunningJob:
    """Maintain a table of applications with their latest label, regardless of arrival order.

    A stream-stream join would keep both inputs in state indefinitely. Instead, both are upserted into a
    table with one row per application and merged using min and max, which are order-independent.
    """
    submissions_df = applications.read(spark, LOAN_APPLICATIONS).select(
        "application_id", "submitted_at"
    )
    facts = submissions_df.unionByName(
        filter_labelled(notices.read(spark, LOAN_OUTCOMES)), allowMissingColumns=True
    )
    table = KeyedTable(spark, table_path, facts.schema, _merge_application_facts)

    def read_current() -> DataFrame:
        matched_df = table.read().dropna(subset=["submitted_at", "reported_at"])
        return matched_df.withColumn(
            "days_to_label", days_between(col("submitted_at"), col("reported_at"))
        )

    query = start(
        facts, lambda batch_df, _: table.upsert(batch_df), table_path, interval
    )
    return RunningJob(query, read_current)


def monitor_nulls(
    spark: SparkSession,
    history_path: str,
    feed: Feed,
    table_path: str,
    interval: str | None = None,
) -> RunningJob:
    """Track each feature's weekly missing-value rate alongside its historical baseline."""
    baseline_df = profile_nulls(spark.read.parquet(history_path), LOAN_FEATURES).select(
        "column_name", "missing_share"
    )
    history_shares = typed_literal(dict(baseline_df.collect()), "map<string, double>")
    week = week_start(col("submitted_at")).alias("week_start")

    def build_weekly_profile(session: SparkSession) -> DataFrame:
        weekly_df = profile_nulls(
            feed.read(session, LOAN_APPLICATIONS), LOAN_FEATURES, week
        )
        return weekly_df.withColumn("history_share", history_shares[col("column_name")])

    return start_snapshot_stream(
        spark, build_weekly_profile, table_path, interval, state_partitions=2
    )
