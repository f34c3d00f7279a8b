"""Hourly series built from trips: per relative hour for the forest detector
and per calendar hour for the trend-band detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.functions.timecols import calendar_hour, epoch_seconds, month_label, relative_hour
from tripsentinel.operators import hourly
from tripsentinel.operators.series import clean_series_points
from tripsentinel.plans.features import with_trip_features
from tripsentinel.schema import FIVE_MEAN_SERIES, SEVEN_SERIES
from tripsentinel.sources.tables import distinct_trips, read_table, read_trips


def trip_feature_rows(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """One row per trip id with the named trip columns and derived features
    (ds, hour, month, metres, speed, coordinate differences)."""
    feats = with_trip_features(read_trips(spark, tables_dir))
    return distinct_trips(feats.select("id", *columns))


def trip_key_rows(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Trip rows (repeats not removed) with the named trip columns and
    derived features; for jobs that filter first and de-duplicate after."""
    return with_trip_features(read_trips(spark, tables_dir)).select("id", *columns)


def hourly_trip_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per relative hour: mean duration, trip amount, mean distance, month."""
    feats = trip_feature_rows(spark, tables_dir, "hour", "trip_duration", "metres", "month")
    return hourly.relative_hour_stats(feats.withColumnRenamed("metres", "distance"))


def month_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last relative hour of each month label (repeats cannot change a max)."""
    trips = read_trips(spark, tables_dir)
    origin = trips.select(F.min(epoch_seconds("pickup_datetime"))).scalar()
    feats = trips.select(
        relative_hour("pickup_datetime", origin).alias("hour"), month_label("pickup_datetime").alias("month")
    )
    return hourly.month_ticks(feats)


def hourly_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per calendar hour."""
    feats = trip_feature_rows(spark, tables_dir, "ds")
    return hourly.calendar_hour_aggregates(feats, {"trip_count": F.count(F.lit(1))})


def hourly_passenger_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest passenger count per calendar hour, compared as integers."""
    trips = read_trips(spark, tables_dir)
    feats = trips.select(calendar_hour("pickup_datetime").alias("ds"), "passenger_count")
    return hourly.calendar_hour_aggregates(feats, {"passenger_count": F.max("passenger_count")})


def hourly_passenger_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean passenger count per calendar hour."""
    feats = trip_feature_rows(spark, tables_dir, "ds", "passenger_count")
    return hourly.calendar_hour_aggregates(feats, {"passenger_count": F.avg("passenger_count")})


def hourly_metric_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means of five per-trip metrics, long form."""
    feats = trip_feature_rows(
        spark, tables_dir, "ds", "dif_longitude", "dif_latitude", "metres", "speed", "trip_duration"
    )
    aggs = {s: hourly.seven_series_aggregates()[s] for s in FIVE_MEAN_SERIES}
    return hourly.to_long(hourly.calendar_hour_aggregates(feats, aggs), FIVE_MEAN_SERIES)


def hourly_pickup_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pickup longitude and latitude per calendar hour."""
    feats = trip_feature_rows(spark, tables_dir, "ds", "pickup_longitude", "pickup_latitude")
    return hourly.calendar_hour_aggregates(
        feats,
        {"pickup_longitude": F.avg("pickup_longitude"), "pickup_latitude": F.avg("pickup_latitude")},
    )


def seven_series_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide frame: one row per calendar hour, one column per trend-band series."""
    feats = trip_feature_rows(
        spark, tables_dir, "ds", "passenger_count", "dif_longitude", "dif_latitude", "metres", "speed",
        "trip_duration",
    )
    return hourly.calendar_hour_aggregates(feats, hourly.seven_series_aggregates())


def all_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven trend-band series in one long (series, ds, y) table, built
    from a single aggregation pass."""
    return hourly.to_long(seven_series_frame(spark, tables_dir), SEVEN_SERIES)


def series_points_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Given hourly series with one value per (series, ds)."""
    return clean_series_points(read_table(spark, tables_dir, "hourly_series"))


# The same results stated in SQL (DuckDB dialect); the test suite compares both.

TRIP_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips),
legs AS (
  SELECT *,
         111.2 * cos(radians(pickup_latitude)) * abs(pickup_longitude - dropoff_longitude) AS ad,
         111.2 * cos(radians(dropoff_latitude)) * abs(pickup_longitude - dropoff_longitude) AS bc,
         111.2 * abs(dropoff_latitude - pickup_latitude) AS l
  FROM t),
m AS (
  SELECT *, 1000 * sqrt(pow(greatest(ad, bc) - (ad - bc) / 2, 2) + pow(l, 2) - pow((ad - bc) / 2, 2)) AS metres
  FROM legs)
SELECT id, passenger_count, trip_duration, pickup_longitude, pickup_latitude,
       date_trunc('hour', pickup_datetime) AS ds,
       CAST(floor((epoch(pickup_datetime) - epoch((SELECT min(pickup_datetime) FROM trips))) / 3600) AS BIGINT) AS hour,
       strftime(pickup_datetime, '%b %Y') AS month,
       metres,
       CASE WHEN trip_duration <> 0 THEN metres / trip_duration END AS speed,
       abs(dropoff_longitude - pickup_longitude) AS dif_longitude,
       abs(dropoff_latitude - pickup_latitude) AS dif_latitude
FROM m
"""

HOURLY_TRIP_STATS_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT hour, avg(trip_duration) AS trip_duration, count(trip_duration) AS trips_amount,
       avg(metres) AS distance, min(month) AS month
FROM f GROUP BY hour
"""

MONTH_TICKS_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT month, max(hour) AS hour FROM f GROUP BY month
"""

HOURLY_TRIP_COUNT_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT ds, count(*) AS trip_count FROM f GROUP BY ds
"""

HOURLY_PASSENGER_MAX_SQL = """
SELECT date_trunc('hour', pickup_datetime) AS ds, max(passenger_count) AS passenger_count
FROM trips GROUP BY 1
"""

HOURLY_PASSENGER_MEAN_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT ds, avg(passenger_count) AS passenger_count FROM f GROUP BY ds
"""

HOURLY_PICKUP_MEANS_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT ds, avg(pickup_longitude) AS pickup_longitude, avg(pickup_latitude) AS pickup_latitude
FROM f GROUP BY ds
"""

_SEVEN_WIDE_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL})
SELECT ds,
       CAST(max(passenger_count) AS DOUBLE) AS passenger_count,
       CAST(count(*) AS DOUBLE) AS trip_count,
       avg(dif_longitude) AS dif_longitude, avg(dif_latitude) AS dif_latitude,
       avg(metres) AS metres, avg(speed) AS speed, avg(trip_duration) AS duration
FROM f GROUP BY ds
"""

ALL_HOURLY_SERIES_SQL = f"""
WITH w AS ({_SEVEN_WIDE_SQL})
SELECT series, ds, y FROM w
UNPIVOT INCLUDE NULLS (y FOR series IN (passenger_count, trip_count, dif_longitude, dif_latitude, metres, speed, duration))
"""

HOURLY_METRIC_MEANS_SQL = f"""
WITH w AS ({_SEVEN_WIDE_SQL})
SELECT series, ds, y FROM w
UNPIVOT INCLUDE NULLS (y FOR series IN (dif_longitude, dif_latitude, metres, speed, duration))
"""

SERIES_POINTS_CLEAN_SQL = """
SELECT series, ds, avg(y) AS y, count(*) AS n_values
FROM (SELECT DISTINCT series, ds, y FROM hourly_series WHERE y IS NOT NULL)
GROUP BY series, ds
"""
