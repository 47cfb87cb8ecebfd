"""DuckDB SQL equivalents of the queries in ``plans.trips``."""

from riskframe.plans.common_sql import integer

_END_STATION = integer("end_station_id", "BIGINT")
_MONTH = "strftime(start_time, '%Y-%m') AS year_month"
_WEEKDAY = "dayname(start_time) AS day_of_week"
_TIE_BREAKERS = "start_time NULLS LAST, trip_id"

VALID_TRIPS_SQL = f"""
SELECT * FROM bike_trips
WHERE end_station_name NOT IN ('Missing', 'Stolen') AND start_station_id <> {_END_STATION}
"""

TRIP_FILTER_AUDIT_SQL = f"""
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY year_month) AS month_share
FROM (
    SELECT {_MONTH},
           CASE WHEN end_station_name IS NULL THEN 'no_end_name'
                WHEN end_station_name IN ('Missing', 'Stolen') THEN 'lost_bike'
                WHEN start_station_id IS NULL THEN 'no_start_id'
                WHEN end_station_id IS NULL THEN 'no_end_id'
                WHEN {_END_STATION} IS NULL THEN 'bad_end_id'
                WHEN {_END_STATION} = start_station_id THEN 'round_trip'
                ELSE 'valid' END AS outcome,
           count(*) AS trip_count
    FROM bike_trips GROUP BY ALL
)
"""

WEEKDAY_AVG_DURATION_SQL = f"""
SELECT {_WEEKDAY}, count(*) AS trip_count, avg(duration_minutes) AS avg_trip_duration_minutes
FROM ({VALID_TRIPS_SQL}) GROUP BY ALL
"""

LONGEST_AVG_WEEKDAY_SQL = f"""
SELECT * EXCLUDE (trip_count) FROM ({WEEKDAY_AVG_DURATION_SQL})
ORDER BY avg_trip_duration_minutes DESC NULLS LAST, day_of_week NULLS LAST LIMIT 1
"""

MONTHLY_TRIP_COUNTS_SQL = (
    f"SELECT {_MONTH}, count(*) AS trip_count FROM ({VALID_TRIPS_SQL}) GROUP BY ALL"
)

BUSIEST_MONTH_SQL = f"SELECT * FROM ({MONTHLY_TRIP_COUNTS_SQL}) ORDER BY trip_count DESC, year_month NULLS LAST LIMIT 1"

RANKED_TRIPS_SQL = f"""
SELECT * EXCLUDE (copy_no),
       row_number() OVER (ORDER BY duration_minutes DESC NULLS LAST, {_TIE_BREAKERS}, copy_no) AS rt_longest,
       row_number() OVER (ORDER BY duration_minutes NULLS LAST, {_TIE_BREAKERS}, copy_no) AS rt_shortest
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id) AS copy_no FROM ({VALID_TRIPS_SQL}))
"""

EXTREME_TRIPS_SQL = (
    f"SELECT * FROM ({RANKED_TRIPS_SQL}) WHERE 1 IN (rt_longest, rt_shortest)"
)

STATION_TRIP_SUMMARY_SQL = f"""
WITH trips AS ({VALID_TRIPS_SQL}),
weekdays AS (
    SELECT DISTINCT ON (start_station_id) start_station_id, {_WEEKDAY},
           avg(duration_minutes) AS avg_trip_duration_minutes
    FROM trips GROUP BY 1, 2 ORDER BY 1, 3 DESC NULLS LAST, 2 NULLS LAST
),
months AS (
    SELECT DISTINCT ON (start_station_id) start_station_id, {_MONTH}, count(*) AS month_trip_count
    FROM trips GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2 NULLS LAST
),
stations AS (
    SELECT start_station_id, count(*) AS trip_count,
           first(trip_id ORDER BY duration_minutes DESC NULLS LAST, {_TIE_BREAKERS}) AS longest_trip_id,
           first(trip_id ORDER BY duration_minutes NULLS LAST, {_TIE_BREAKERS}) AS shortest_trip_id
    FROM trips GROUP BY 1
)
SELECT start_station_id, trip_count, day_of_week, avg_trip_duration_minutes, year_month, month_trip_count,
       longest_trip_id, shortest_trip_id
FROM stations JOIN weekdays USING (start_station_id) JOIN months USING (start_station_id)
"""

TRIP_TABLE_MERGE_SQL = f"""
SELECT {_MONTH}, {_WEEKDAY}, count(*) AS trip_count, count(duration_minutes) AS timed_trips,
       coalesce(sum(duration_minutes), 0)::BIGINT AS total_minutes
FROM (SELECT DISTINCT * FROM ({VALID_TRIPS_SQL})) GROUP BY ALL
"""

STREAM_MONTHLY_TRIP_COUNTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY trip_count DESC, year_month NULLS LAST) = 1 AS is_busiest
FROM (SELECT {_MONTH}, count(DISTINCT trip_id) AS trip_count FROM ({VALID_TRIPS_SQL}) GROUP BY ALL)
"""

STREAM_WEEKDAY_AVG_DURATION_SQL = f"""
SELECT *,
       row_number() OVER (ORDER BY avg_trip_duration_minutes DESC NULLS LAST, day_of_week NULLS LAST) = 1 AS is_longest
FROM ({WEEKDAY_AVG_DURATION_SQL})
"""

STREAM_EXTREME_TRIPS_SQL = f"""
SELECT start_station_id, record_kind, trip_id, start_time, duration_minutes
FROM (
    SELECT *, unnest(['longest', 'shortest']) AS record_kind, unnest([-1, 1]) AS direction
    FROM ({VALID_TRIPS_SQL}) WHERE duration_minutes IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY start_station_id, record_kind ORDER BY direction * duration_minutes::HUGEINT, {_TIE_BREAKERS}
) = 1
"""
