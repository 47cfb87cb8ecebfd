"""Incrementally load the table of valid trips and maintain its totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.jobs.batches import split_into_ordered_batches
from riskframe.operators.trips import aggregate_by_month_and_weekday, filter_valid_trips
from riskframe.schemas import BIKE_TRIPS
from riskframe.sources.stored import InsertOnlyTable, IncrementalSummary

_TOTALS_SCHEMA = "year_month string, day_of_week string, trip_count bigint, timed_trips bigint, total_minutes bigint"


def _add_to_totals(totals: DataFrame, new_trips: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("trip_count", "timed_trips", "total_minutes")
    )
    return (
        totals.union(aggregate_by_month_and_weekday(new_trips))
        .groupBy("year_month", "day_of_week")
        .agg(*sum_exprs)
    )


class TripLedger:
    """Stores deduplicated valid trips and their totals by month and weekday."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        totals = IncrementalSummary(StructType.fromDDL(_TOTALS_SCHEMA), _add_to_totals)
        self.trips = InsertOnlyTable(
            spark, f"{path}/trips", BIKE_TRIPS, "trip_id", totals
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Insert a batch's new valid trips and update the totals. The operation is atomic and idempotent."""
        self.trips.insert(filter_valid_trips(batch_df))

    def totals(self) -> DataFrame:
        """Return the trip count, count of trips with a duration, and total minutes by month and weekday."""
        return self.trips.read_summary()


def merge_trips(
    spark: SparkSession, input_path: str, table_path: str, batches: int = 1
) -> DataFrame:
    """Merge incoming trips into the stored trip table and return its totals by month and weekday."""
    store = TripLedger(spark, table_path)
    for batch_df in split_into_ordered_batches(
        spark.read.schema(BIKE_TRIPS).parquet(input_path), "loaded_at", batches
    ):
        store.merge(batch_df)
    return store.totals()
