"""Queries on ``bike_trips``."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.trips import merge_trips
from riskframe.operators import trips
from riskframe.sources.tables import read_table, table_path
from riskframe.streaming import trips as trip_streams
from riskframe.streaming.feeds import create_replay_feed
from riskframe.workspace import new_folder


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-way trips between known stations, excluding missing and stolen bikes."""
    return trips.filter_valid_trips(read_table(spark, data_dir, "bike_trips"))


def trip_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month by filter outcome: valid, or the rejection reason."""
    return trips.audit_trip_filter(read_table(spark, data_dir, "bike_trips"))


def weekday_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average trip duration for each day of the week."""
    return trips.weekday_durations(valid_trips(spark, data_dir))


def longest_avg_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week with the longest average trip duration."""
    return trips.get_longest_avg_weekday(
        weekday_avg_duration(spark, data_dir).drop("trip_count")
    )


def monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each calendar month."""
    return trips.count_trips_by_month(valid_trips(spark, data_dir))


def busiest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar month with the most trips."""
    return trips.get_busiest_month(monthly_trip_counts(spark, data_dir))


def ranked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every valid trip by duration, both descending and ascending."""
    return trips.rank_trips(valid_trips(spark, data_dir))


def extreme_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest and shortest trips, each with both duration ranks."""
    return trips.find_extreme_trips(valid_trips(spark, data_dir))


def station_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start station's top weekday by average duration, busiest month, and longest and shortest trips."""
    return trips.summarize_stations(valid_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail duration quantiles per weekday, which are robust to outliers."""
    return trips.compute_duration_quantiles(valid_trips(spark, data_dir))


def trip_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trips into a persisted table in batches and return its totals by month and weekday."""
    return merge_trips(
        spark,
        table_path(data_dir, "bike_trips"),
        new_folder(spark, "trip-ledger"),
        batches=3,
    )


def stream_monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips and maintain distinct trip counts per month, flagging the busiest month."""
    feed = create_replay_feed(spark, table_path(data_dir, "bike_trips"))
    return trip_streams.monthly_counts(
        spark, feed, new_folder(spark, "monthly-counts")
    ).result()


def stream_weekday_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips and maintain the average duration per weekday, flagging the longest average."""
    feed = create_replay_feed(spark, table_path(data_dir, "bike_trips"))
    return trip_streams.weekday_durations(
        spark, feed, new_folder(spark, "weekday-durations")
    ).result()


def stream_extreme_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips and track the longest and shortest trip for each start station."""
    feed = create_replay_feed(spark, table_path(data_dir, "bike_trips"))
    return trip_streams.station_records(
        spark, feed, new_folder(spark, "station-records")
    ).result()
