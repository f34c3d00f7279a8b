"""Per-trip feature jobs: distance, speed, coordinate differences and time keys.

Every job projects the columns it needs before removing repeated trip rows,
so the only shuffle (on ``id``) carries a handful of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.functions.geo import coordinate_diffs as diff_columns
from tripsentinel.functions.geo import trip_metres
from tripsentinel.functions.metrics import duration_residual, speed
from tripsentinel.functions.timecols import (
    calendar_hour,
    epoch_seconds,
    month_label,
    relative_hour,
)
from tripsentinel.schema import COORDINATE_COLUMNS
from tripsentinel.sources.tables import distinct_trips, read_trips


def first_pickup_seconds(trips: DataFrame) -> Column:
    """Epoch seconds of the earliest pickup, as a scalar subquery column."""
    return trips.select(F.min(epoch_seconds("pickup_datetime"))).scalar()


def with_trip_features(trips: DataFrame) -> DataFrame:
    """Trips with every derived per-trip feature added as columns."""
    origin = first_pickup_seconds(trips)
    diffs = diff_columns()
    metres = trip_metres()
    return trips.select(
        "*",
        calendar_hour("pickup_datetime").alias("ds"),
        relative_hour("pickup_datetime", origin).alias("hour"),
        month_label("pickup_datetime").alias("month"),
        metres.alias("metres"),
        speed(metres).alias("speed"),
        *[c.alias(n) for n, c in diffs.items()],
    )


def trip_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid distance in metres from pickup to dropoff, one row per trip."""
    trips = read_trips(spark, tables_dir)
    return distinct_trips(trips.select("id", trip_metres().alias("metres")))


def trip_distance_radian(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploratory double-radian distance, one row per trip."""
    trips = read_trips(spark, tables_dir)
    return distinct_trips(trips.select("id", trip_metres(radian_inputs=True).alias("metres")))


def trip_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metres per second (null for zero or missing durations), one row per trip."""
    trips = read_trips(spark, tables_dir)
    return distinct_trips(trips.select("id", speed().alias("speed")))


def coordinate_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed and absolute coordinate differences, one row per trip."""
    trips = read_trips(spark, tables_dir)
    diffs = diff_columns()
    return distinct_trips(trips.select("id", *[c.alias(n) for n, c in diffs.items()]))


def calendar_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar hour of each pickup (wall clock, no zone shift)."""
    trips = read_trips(spark, tables_dir)
    return distinct_trips(trips.select("id", calendar_hour("pickup_datetime").alias("ds")))


def relative_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole hours since the earliest pickup of all trips."""
    trips = read_trips(spark, tables_dir)
    origin = first_pickup_seconds(trips)
    return distinct_trips(trips.select("id", relative_hour("pickup_datetime", origin).alias("hour")))


def month_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Jan 2016' style month label of each pickup."""
    trips = read_trips(spark, tables_dir)
    return distinct_trips(trips.select("id", month_label("pickup_datetime").alias("month")))


def duration_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose billed duration differs from dropoff minus pickup."""
    trips = read_trips(spark, tables_dir)
    res = trips.select("id", duration_residual().alias("residual"))
    return distinct_trips(res.where(F.col("residual") != 0))


def rounded_coordinate_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct one-decimal values (halves to even) of each coordinate column."""
    trips = read_trips(spark, tables_dir)
    long = trips.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.bround(F.col(c), 1).alias("value"))
                    for c in COORDINATE_COLUMNS
                ]
            )
        ).alias("p")
    ).select("p.column", "p.value")
    return long.distinct()


def forest_trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative hour, month label, distance and duration per trip."""
    trips = read_trips(spark, tables_dir)
    origin = first_pickup_seconds(trips)
    return distinct_trips(
        trips.select(
            "id",
            relative_hour("pickup_datetime", origin).alias("hour"),
            month_label("pickup_datetime").alias("month"),
            trip_metres().alias("distance"),
            "trip_duration",
        )
    )


# The same results stated in SQL (DuckDB dialect, tables as views named
# after them); the test suite compares both.

_METRES_SQL = """1000 * sqrt(pow(greatest(ad, bc) - (ad - bc) / 2, 2) + pow(l, 2) - pow((ad - bc) / 2, 2))"""

_LEGS_SQL = """111.2 * cos(radians({lat1})) * abs({lon1} - {lon2}) AS ad,
       111.2 * cos(radians({lat2})) * abs({lon1} - {lon2}) AS bc,
       111.2 * abs({lat2} - {lat1}) AS l"""

TRIP_DISTANCE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trips),
legs AS (
  SELECT id, {_LEGS_SQL.format(lon1='pickup_longitude', lat1='pickup_latitude',
                               lon2='dropoff_longitude', lat2='dropoff_latitude')}
  FROM t)
SELECT id, {_METRES_SQL} AS metres FROM legs
"""

TRIP_DISTANCE_RADIAN_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM trips),
legs AS (
  SELECT id, {_LEGS_SQL.format(lon1='radians(pickup_longitude)', lat1='radians(pickup_latitude)',
                               lon2='radians(dropoff_longitude)', lat2='radians(dropoff_latitude)')}
  FROM t)
SELECT id, {_METRES_SQL} AS metres FROM legs
"""

TRIP_SPEED_SQL = f"""
WITH d AS ({TRIP_DISTANCE_SQL}),
t AS (SELECT DISTINCT id, trip_duration FROM trips)
SELECT t.id, CASE WHEN trip_duration <> 0 THEN metres / trip_duration END AS speed
FROM t JOIN d USING (id)
"""

COORDINATE_DIFFS_SQL = """
SELECT DISTINCT id,
       dropoff_longitude - pickup_longitude AS longitude_dif,
       dropoff_latitude - pickup_latitude AS latitude_dif,
       abs(dropoff_longitude - pickup_longitude) AS dif_longitude,
       abs(dropoff_latitude - pickup_latitude) AS dif_latitude
FROM trips
"""

CALENDAR_HOURS_SQL = """
SELECT DISTINCT id, date_trunc('hour', pickup_datetime) AS ds FROM trips
"""

RELATIVE_HOURS_SQL = """
SELECT DISTINCT id,
       CAST(floor((epoch(pickup_datetime) - epoch((SELECT min(pickup_datetime) FROM trips))) / 3600) AS BIGINT) AS hour
FROM trips
"""

MONTH_LABELS_SQL = """
SELECT DISTINCT id, strftime(pickup_datetime, '%b %Y') AS month FROM trips
"""

DURATION_RESIDUALS_SQL = """
SELECT DISTINCT id,
       CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) - trip_duration AS residual
FROM trips
WHERE CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) - trip_duration <> 0
"""

ROUNDED_COORDINATE_VALUES_SQL = """
WITH long AS (
  SELECT 'pickup_longitude' AS "column", pickup_longitude AS v FROM trips
  UNION ALL SELECT 'pickup_latitude', pickup_latitude FROM trips
  UNION ALL SELECT 'dropoff_longitude', dropoff_longitude FROM trips
  UNION ALL SELECT 'dropoff_latitude', dropoff_latitude FROM trips)
SELECT DISTINCT "column",
       CAST(round_even(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 12)), 1) AS DOUBLE) AS value
FROM long
"""

FOREST_TRIP_FEATURES_SQL = f"""
WITH d AS ({TRIP_DISTANCE_SQL}),
h AS ({RELATIVE_HOURS_SQL}),
m AS ({MONTH_LABELS_SQL}),
t AS (SELECT DISTINCT id, trip_duration FROM trips)
SELECT t.id, h.hour, m.month, d.metres AS distance, t.trip_duration
FROM t JOIN h USING (id) JOIN m USING (id) JOIN d USING (id)
"""
