"""Bike-trip analytics. Apart from the filter and its audit, every operator expects valid trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    avg,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from riskframe.functions.columns import nulls_last_sort_key
from riskframe.functions.dates import (
    month_label,
    month_start,
    weekday_name,
    weekday_number,
)
from riskframe.functions.numbers import parse_integer
from riskframe.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from riskframe.operators.ordering import PARTITION_ID_COLUMN, add_row_numbers_with_runs
from riskframe.operators.quantiles import SKETCH_ACCURACY

# Placeholder end-station names for bikes that were never returned.
LOST_BIKE_STATION_NAMES = ("Missing", "Stolen")


def _end_station() -> Column:
    return parse_integer(col("end_station_id"), "bigint")


def _weekday() -> Column:
    return weekday_number(col("start_time")).alias("weekday")


def _month() -> Column:
    return month_start(col("start_time")).alias("month")


def _day_of_week() -> Column:
    return weekday_name(col("weekday")).alias("day_of_week")


def _year_month() -> Column:
    return month_label(col("month")).alias("year_month")


def _shortest_first() -> Column:
    return nulls_last_sort_key(
        col("duration_minutes"), col("start_time"), col("trip_id")
    )


def _longest_first() -> Column:
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    return nulls_last_sort_key(
        bitwise_not("duration_minutes"), col("start_time"), col("trip_id")
    )


def filter_valid_trips(
    trips: DataFrame, lost_bike_stations: Sequence[str] = LOST_BIKE_STATION_NAMES
) -> DataFrame:
    """Keep one-way trips between known stations where the bike was returned."""
    return trips.filter(
        col("end_station_name").isNotNull()
        & col("end_station_id").isNotNull()
        & ~col("end_station_name").isin(*lost_bike_stations)
        & (col("start_station_id") != _end_station())
    )


def audit_trip_filter(
    trips: DataFrame, lost_bike_stations: Sequence[str] = LOST_BIKE_STATION_NAMES
) -> DataFrame:
    """Count each month's trips by the first ``filter_valid_trips`` check they fail, or as 'valid'."""
    outcome = (
        when(col("end_station_name").isNull(), "no_end_name")
        .when(col("end_station_name").isin(*lost_bike_stations), "lost_bike")
        .when(col("start_station_id").isNull(), "no_start_id")
        .when(col("end_station_id").isNull(), "no_end_id")
        .when(col("end_station").isNull(), "bad_end_id")
        .when(col("end_station") == col("start_station_id"), "round_trip")
        .otherwise("valid")
    )
    month_share = col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("month")
    )
    return (
        trips.withColumn("end_station", _end_station())
        .groupBy(_month(), outcome.alias("outcome"))
        .agg(count("*").alias("trip_count"))
        .select(
            _year_month(), "outcome", "trip_count", month_share.alias("month_share")
        )
    )


def weekday_durations(trips: DataFrame) -> DataFrame:
    """Compute the trip count and mean duration for each day of the week."""
    return (
        trips.groupBy(_weekday())
        .agg(
            count("*").alias("trip_count"),
            avg("duration_minutes").alias("avg_trip_duration_minutes"),
        )
        .select(_day_of_week(), "trip_count", "avg_trip_duration_minutes")
    )


def get_longest_avg_weekday(weekday_stats: DataFrame) -> DataFrame:
    """Return the ``weekday_durations`` row with the highest mean duration, breaking ties alphabetically."""
    sorted_stats = weekday_stats.orderBy(
        desc_nulls_last("avg_trip_duration_minutes"), asc_nulls_last("day_of_week")
    )
    return sorted_stats.limit(1)


def count_trips_by_month(trips: DataFrame) -> DataFrame:
    """Count the trips in each calendar month."""
    return (
        trips.groupBy(_month())
        .agg(count("*").alias("trip_count"))
        .select(_year_month(), "trip_count")
    )


def get_busiest_month(monthly_counts: DataFrame) -> DataFrame:
    """Return the ``count_trips_by_month`` row with the most trips, breaking ties by earliest month."""
    return monthly_counts.orderBy(
        desc("trip_count"), asc_nulls_last("year_month")
    ).limit(1)


def aggregate_by_month_and_weekday(trips: DataFrame) -> DataFrame:
    """Compute the trip count, non-null duration count and total minutes per month and day of the week."""
    return (
        trips.groupBy(_month(), _weekday())
        .agg(
            count("*").alias("trip_count"),
            count("duration_minutes").alias("timed_trips"),
            coalesce(F.sum("duration_minutes"), lit(0)).alias("total_minutes"),
        )
        .select(
            _year_month(), _day_of_week(), "trip_count", "timed_trips", "total_minutes"
        )
    )


def compute_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile duration for each day of the week."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "duration_minutes", list(probabilities.values()), SKETCH_ACCURACY
    )
    return (
        trips.filter(col("duration_minutes").isNotNull())
        .groupBy(_weekday())
        .agg(count("*").alias("trip_count"), quantiles.alias("quantiles"))
        .select(
            _day_of_week(),
            "trip_count",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(probabilities)
            ),
        )
    )


def rank_trips(
    trips: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add each trip's rank by descending (``rt_longest``) and ascending (``rt_shortest``) duration.

    Ties are broken by earlier start time, then lower ID, and nulls sort last. Trips of equal duration
    therefore have the same order in both rankings, so one sort is enough: ``rt_longest`` is
    ``rt_shortest`` plus an offset that depends only on the duration.
    """
    order = [
        asc_nulls_last(name) for name in ("duration_minutes", "start_time", "trip_id")
    ]
    ranked, partition_runs = add_row_numbers_with_runs(
        trips, order, "rt_shortest", "duration_minutes"
    )

    # Each run has one row per partition it spans, so a common duration does not become a hot join key.
    duration_window = Window.partitionBy("duration_minutes")
    non_null_runs = partition_runs.filter(col("duration_minutes").isNotNull())
    first_rank = F.min("rt_shortest").over(duration_window)
    run_length = F.sum("count").over(duration_window)
    run_bounds = non_null_runs.select(
        "duration_minutes",
        PARTITION_ID_COLUMN,
        first_rank.alias("_first"),
        (first_rank + run_length - 1).alias("_last"),
    )
    longer_trip_count = non_null_runs.select(F.sum("count")).scalar() - col("_last")
    rank_in_run = col("rt_shortest") - col("_first") + 1
    return ranked.join(
        broadcast_if_small(run_bounds, broadcast_limit),
        ["duration_minutes", PARTITION_ID_COLUMN],
        "left",
    ).select(
        *trips.columns,
        coalesce(longer_trip_count + rank_in_run, "rt_shortest").alias("rt_longest"),
        "rt_shortest",
    )


def find_extreme_trips(trips: DataFrame) -> DataFrame:
    """Return the ``rank_trips`` rows with rank 1 in either ranking, without sorting the table.

    Each is the first trip with the maximum or minimum duration. In the opposite ranking it directly
    follows the trips of all other non-null durations, so a count per duration gives both ranks.
    """
    duration = col("duration_minutes")
    non_null_run = when(
        duration.isNotNull(), struct(duration.alias("minutes"), "count")
    )
    extremes = (
        trips.groupBy(duration)
        .count()
        .agg(
            F.max(non_null_run).alias("longest"),
            F.min(non_null_run).alias("shortest"),
            F.sum(non_null_run["count"]).alias("timed"),
        )
    )
    # If all durations are null, both extremes are null and the earliest trip is first in both rankings.
    opposite_rank = col("timed") - col("run.count") + 1
    extreme_ranks = extremes.withColumn(
        "run", explode(array_distinct(array("longest", "shortest")))
    ).select(
        col("run.minutes").alias("_minutes"),
        *(
            when(col("run").eqNullSafe(col(kind)), 1)
            .otherwise(opposite_rank)
            .alias(f"rt_{kind}")
            for kind in ("longest", "shortest")
        ),
    )
    return (
        trips.join(broadcast(extreme_ranks), duration.eqNullSafe(col("_minutes")))
        .groupBy("rt_longest", "rt_shortest")
        .agg(min_by(struct(*trips.columns), _shortest_first()).alias("_trip"))
        .select("_trip.*", "rt_longest", "rt_shortest")
    )


def station_records(trips: DataFrame) -> DataFrame:
    """Return each start station's longest and shortest trip as two rows.

    Trips with a null duration are ignored. Supports streaming.
    """
    fields = ("trip_id", "start_time", "duration_minutes")
    agg_exprs = [
        min_by(struct(lit(kind).alias("record_kind"), *fields), sort_key).alias(kind)
        for kind, sort_key in (
            ("longest", _longest_first()),
            ("shortest", _shortest_first()),
        )
    ]
    return (
        trips.filter(col("duration_minutes").isNotNull())
        .groupBy("start_station_id")
        .agg(*agg_exprs)
        .select("start_station_id", inline(array("longest", "shortest")))
    )


def summarize_stations(trips: DataFrame) -> DataFrame:
    """Return each start station's top weekday by mean duration, busiest month, and longest and shortest trip.

    Trips are pre-aggregated by station, month and weekday to avoid skew: even a busy station sends its
    task at most one row per month and weekday.
    """
    station_stats = trips.groupBy("start_station_id", _month(), _weekday()).agg(
        count("*").alias("trips"),
        count("duration_minutes").alias("timed"),
        F.sum(col("duration_minutes").cast("double")).alias("minutes"),
        F.min(struct(_longest_first().alias("order"), "trip_id")).alias("longest"),
        F.min(struct(_shortest_first().alias("order"), "trip_id")).alias("shortest"),
    )
    weekday_window = Window.partitionBy("start_station_id", "weekday")
    month_window = Window.partitionBy("start_station_id", "month")
    weekday_mean = try_divide(
        F.sum("minutes").over(weekday_window), F.sum("timed").over(weekday_window)
    )
    station_stats = station_stats.repartition("start_station_id").select(
        "*",
        _day_of_week(),
        weekday_mean.alias("avg_trip_duration_minutes"),
        _year_month(),
        F.sum("trips").over(month_window).alias("month_trip_count"),
    )

    def max_by_metric(key_col: str, metric_col: str) -> Column:
        return min_by(
            struct(key_col, metric_col),
            nulls_last_sort_key(-col(metric_col), col(key_col)),
        )

    return (
        station_stats.groupBy("start_station_id")
        .agg(
            F.sum("trips").alias("trip_count"),
            max_by_metric("day_of_week", "avg_trip_duration_minutes").alias("weekday"),
            max_by_metric("year_month", "month_trip_count").alias("month"),
            F.min("longest")["trip_id"].alias("longest_trip_id"),
            F.min("shortest")["trip_id"].alias("shortest_trip_id"),
        )
        .select(
            "start_station_id",
            "trip_count",
            "weekday.*",
            "month.*",
            "longest_trip_id",
            "shortest_trip_id",
        )
    )
