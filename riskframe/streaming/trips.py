"""Streaming trip aggregations. No watermark is set, so late-arriving trips are always counted."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskframe.jobs.trips import TripLedger
from riskframe.operators import trips
from riskframe.schemas import BIKE_TRIPS
from riskframe.streaming.feeds import Feed, RunningJob, start_snapshot_stream, start


def _make_valid_trips_aggregator(
    feed: Feed, aggregate: Callable[[DataFrame], DataFrame]
) -> Callable[[SparkSession], DataFrame]:
    return lambda spark: aggregate(
        trips.filter_valid_trips(feed.read(spark, BIKE_TRIPS))
    )


def _flag_top_key(
    df: DataFrame, top_row_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    return df.withColumn(
        flag_column, col(key).eqNullSafe(top_row_df.select(key).scalar())
    )


def monthly_counts(
    spark: SparkSession, feed: Feed, table_path: str, interval: str | None = None
) -> RunningJob:
    """Maintain distinct trip counts per month and flag the busiest month.

    Redelivered trips are deduplicated against the stored trip table, with each batch reading only nearby id ranges.
    Deduplicating in streaming state would require retaining every trip id indefinitely.
    """
    ledger = TripLedger(spark, table_path)

    def read_current() -> DataFrame:
        monthly_df = (
            ledger.totals()
            .groupBy("year_month")
            .agg(F.sum("trip_count").alias("trip_count"))
        )
        return _flag_top_key(
            monthly_df, trips.get_busiest_month(monthly_df), "year_month", "is_busiest"
        )

    query = start(
        feed.read(spark, BIKE_TRIPS),
        lambda batch_df, _: ledger.merge(batch_df),
        table_path,
        interval,
    )
    return RunningJob(query, read_current)


def weekday_durations(
    spark: SparkSession, feed: Feed, table_path: str, interval: str | None = None
) -> RunningJob:
    """Maintain the mean trip duration per weekday and flag the weekday with the highest mean."""
    job = start_snapshot_stream(
        spark,
        _make_valid_trips_aggregator(feed, trips.weekday_durations),
        table_path,
        interval,
        state_partitions=1,
    )

    def read_current() -> DataFrame:
        weekday_df = job.current()
        return _flag_top_key(
            weekday_df,
            trips.get_longest_avg_weekday(weekday_df),
            "day_of_week",
            "is_longest",
        )

    return RunningJob(job.query, read_current)


def station_records(
    spark: SparkSession, feed: Feed, table_path: str, interval: str | None = None
) -> RunningJob:
    """Maintain the longest and shortest trip for each start station. State holds one row per station."""
    return start_snapshot_stream(
        spark,
        _make_valid_trips_aggregator(feed, trips.station_records),
        table_path,
        interval,
        state_partitions=4,
    )
