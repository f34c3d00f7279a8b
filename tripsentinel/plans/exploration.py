"""Exploratory-analysis jobs over the trips table: clean-up, peeks, threshold
filters, validation checks, column profiles and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.functions.geo import trip_metres
from tripsentinel.functions.metrics import duration_residual, speed
from tripsentinel.functions.timecols import epoch_seconds, relative_hour
from tripsentinel.operators import cleaning, profile
from tripsentinel.schema import COORDINATE_COLUMNS, TRIP_COLUMNS
from tripsentinel.sources.tables import distinct_trips, read_trips


def deduplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct trip row once, all columns unchanged."""
    return cleaning.deduplicate(read_trips(spark, tables_dir))


def complete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips without a null in any column (repeats kept)."""
    return cleaning.complete_rows(read_trips(spark, tables_dir))


def head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct trips in id order."""
    return cleaning.head_by_key(read_trips(spark, tables_dir), "id", n)


def trip_lookup(spark: SparkSession, tables_dir: str, trip_id: str | None = None) -> DataFrame:
    """The trip with id ``trip_id`` (repeats once); without an id, the trip
    with the largest id."""
    trips = read_trips(spark, tables_dir)
    if trip_id is None:
        return cleaning.lookup(trips, "id", trips.select(F.max("id")).scalar())
    return cleaning.lookup(trips, "id", trip_id)


def eda_threshold_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast trips (double-radian speed > 1), crowded trips (more than six
    passengers) and pickups west of longitude -1.5, as labelled rows."""
    trips = read_trips(spark, tables_dir)
    slim = distinct_trips(
        trips.select(
            "id",
            speed(trip_metres(radian_inputs=True)).alias("speed"),
            "passenger_count",
            "pickup_longitude",
        )
    )
    rules = {
        "speed_over_1": (F.col("speed") > 1, F.col("speed")),
        "passengers_over_6": (F.col("passenger_count") > 6, F.col("passenger_count")),
        "longitude_below_minus_1_5": (F.col("pickup_longitude") < -1.5, F.col("pickup_longitude")),
    }
    return cleaning.labelled_filters(slim, "id", rules)


def trip_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (trip, failed check) of the exploratory validation."""
    trips = cleaning.deduplicate(read_trips(spark, tables_dir))
    any_null = F.lit(False)
    for c in TRIP_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    checks = {
        "has_null": any_null,
        "duration_mismatch": duration_residual() != 0,
        "zero_duration": F.col("trip_duration") == 0,
        "passengers_over_6": F.col("passenger_count") > 6,
        "zero_passengers": F.col("passenger_count") == 0,
    }
    return cleaning.failed_checks(trips, "id", checks)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-null count and row count of every trips column."""
    return profile.column_profile(read_trips(spark, tables_dir))


def passenger_count_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct passenger counts (a null row if any count is null)."""
    return read_trips(spark, tables_dir).select("passenger_count").distinct()


def distinct_relative_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct relative hours holding at least one pickup."""
    trips = read_trips(spark, tables_dir)
    origin = trips.select(F.min(epoch_seconds("pickup_datetime"))).scalar()
    return trips.agg(F.count_distinct(relative_hour("pickup_datetime", origin)).alias("hours"))


def geo_histograms(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Ten-bin equal-width histograms of the four coordinate columns."""
    trips = read_trips(spark, tables_dir)
    return profile.equal_width_histogram(profile.unpivot_columns(trips, COORDINATE_COLUMNS), bins=bins)


def crowded_passenger_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Histogram of passenger counts above six."""
    trips = read_trips(spark, tables_dir)
    vals = trips.where(F.col("passenger_count") > 6).select(F.col("passenger_count").cast("double").alias("value"))
    return profile.equal_width_histogram(vals, group=None, bins=bins)


def fast_trip_speed_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Histogram of double-radian speeds above 1 m/s over complete trips."""
    trips = cleaning.complete_rows(read_trips(spark, tables_dir))
    vals = trips.select(speed(trip_metres(radian_inputs=True)).alias("value")).where(F.col("value") > 1)
    return profile.equal_width_histogram(vals, group=None, bins=bins)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null values per trips column, one scan."""
    return profile.approx_distinct_counts(read_trips(spark, tables_dir))


# The same results stated in SQL (DuckDB dialect); the test suite compares both.

DEDUPLICATE_TRIPS_SQL = "SELECT DISTINCT * FROM trips"

COMPLETE_TRIPS_SQL = "SELECT * FROM trips WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in TRIP_COLUMNS)

HEAD_ROWS_SQL = "SELECT DISTINCT * FROM trips ORDER BY id LIMIT 5"

TRIP_LOOKUP_SQL = "SELECT DISTINCT * FROM trips WHERE id = (SELECT max(id) FROM trips)"

EDA_THRESHOLD_FILTERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips),
legs AS (
  SELECT id, passenger_count, pickup_longitude, trip_duration,
         111.2 * cos(radians(radians(pickup_latitude))) * abs(radians(pickup_longitude) - radians(dropoff_longitude)) AS ad,
         111.2 * cos(radians(radians(dropoff_latitude))) * abs(radians(pickup_longitude) - radians(dropoff_longitude)) AS bc,
         111.2 * abs(radians(dropoff_latitude) - radians(pickup_latitude)) AS l
  FROM t),
s AS (
  SELECT *, CASE WHEN trip_duration <> 0 THEN
      1000 * sqrt(pow(greatest(ad, bc) - (ad - bc) / 2, 2) + pow(l, 2) - pow((ad - bc) / 2, 2)) / trip_duration END AS speed
  FROM legs)
SELECT 'speed_over_1' AS rule, id, speed AS value FROM s WHERE speed > 1
UNION ALL SELECT 'passengers_over_6', id, CAST(passenger_count AS DOUBLE) FROM s WHERE passenger_count > 6
UNION ALL SELECT 'longitude_below_minus_1_5', id, pickup_longitude FROM s WHERE pickup_longitude < -1.5
"""

TRIP_QUALITY_FLAGS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips)
SELECT id, 'has_null' AS "check" FROM t WHERE """ + " OR ".join(f"{c} IS NULL" for c in TRIP_COLUMNS) + """
UNION ALL SELECT id, 'duration_mismatch' FROM t
  WHERE CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT) <> trip_duration
UNION ALL SELECT id, 'zero_duration' FROM t WHERE trip_duration = 0
UNION ALL SELECT id, 'passengers_over_6' FROM t WHERE passenger_count > 6
UNION ALL SELECT id, 'zero_passengers' FROM t WHERE passenger_count = 0
"""

_PROFILE_TYPES = {
    "id": "STRING", "vendor_id": "INT", "pickup_datetime": "TIMESTAMP_NTZ",
    "dropoff_datetime": "TIMESTAMP_NTZ", "passenger_count": "INT",
    "pickup_longitude": "DOUBLE", "pickup_latitude": "DOUBLE", "dropoff_longitude": "DOUBLE",
    "dropoff_latitude": "DOUBLE", "store_and_fwd_flag": "STRING", "trip_duration": "INT",
}

COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, count({c}) AS non_null, count(*) AS rows FROM trips"
    for c, t in _PROFILE_TYPES.items()
)

PASSENGER_COUNT_VALUES_SQL = "SELECT DISTINCT passenger_count FROM trips"

DISTINCT_RELATIVE_HOURS_SQL = """
SELECT count(DISTINCT floor((epoch(pickup_datetime) - epoch((SELECT min(pickup_datetime) FROM trips))) / 3600)) AS hours
FROM trips
"""


def _histogram_sql(values_sql: str, group_expr: str = "") -> str:
    g = f"{group_expr}, " if group_expr else ""
    on = f"b.{group_expr} = v.{group_expr} AND " if group_expr else ""
    return f"""
WITH v AS ({values_sql}),
b0 AS (SELECT {g}min(x) AS lo0, max(x) AS hi0 FROM v WHERE x IS NOT NULL {"GROUP BY " + group_expr if group_expr else "HAVING count(x) > 0"}),
b AS (SELECT {g}CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
grid AS (SELECT b.*, CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 10 AS lower, lo + (i + 1) * (hi - lo) / 10 AS upper
         FROM b, range(10) r(i))
SELECT {"grid." + group_expr + ", " if group_expr else ""}grid.bin, grid.lower, grid.upper,
       (SELECT count(*) FROM v WHERE {on.replace('b.', 'grid.')}v.x >= grid.lower
            AND (v.x < grid.upper OR (grid.bin = 9 AND v.x <= grid.hi))) AS count
FROM grid
"""


GEO_HISTOGRAMS_SQL = _histogram_sql(
    """SELECT 'pickup_longitude' AS "column", pickup_longitude AS x FROM trips
       UNION ALL SELECT 'pickup_latitude', pickup_latitude FROM trips
       UNION ALL SELECT 'dropoff_longitude', dropoff_longitude FROM trips
       UNION ALL SELECT 'dropoff_latitude', dropoff_latitude FROM trips""",
    '"column"',
)

CROWDED_PASSENGER_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(passenger_count AS DOUBLE) AS x FROM trips WHERE passenger_count > 6"
)

FAST_TRIP_SPEED_HISTOGRAM_SQL = _histogram_sql(
    """SELECT x FROM (
         SELECT CASE WHEN trip_duration <> 0 THEN 1000 * sqrt(pow(greatest(ad, bc) - (ad - bc) / 2, 2) + pow(l, 2)
                - pow((ad - bc) / 2, 2)) / trip_duration END AS x
         FROM (SELECT trip_duration,
                 111.2 * cos(radians(radians(pickup_latitude))) * abs(radians(pickup_longitude) - radians(dropoff_longitude)) AS ad,
                 111.2 * cos(radians(radians(dropoff_latitude))) * abs(radians(pickup_longitude) - radians(dropoff_longitude)) AS bc,
                 111.2 * abs(radians(dropoff_latitude) - radians(pickup_latitude)) AS l
               FROM trips WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in TRIP_COLUMNS) + """))
       WHERE x > 1"""
)
