"""Band jobs: flags on given forecasts, straight-line bands on hourly
series, the hour-level consensus and pivot, and their expansion to trips.

Hour-level frames hold one row per hour of the span; joins of those onto
trips are left to adaptive execution, which broadcasts them when their
measured size is small and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.operators import bands
from tripsentinel.operators.culprits import culprits
from tripsentinel.plans.hourly_jobs import (
    ALL_HOURLY_SERIES_SQL,
    HOURLY_TRIP_STATS_SQL,
    SERIES_POINTS_CLEAN_SQL,
    TRIP_FEATURES_SQL,
    all_hourly_series,
    hourly_trip_stats,
    series_points_clean,
    trip_feature_rows,
    trip_key_rows,
)
from tripsentinel.schema import FIVE_MEAN_SERIES, SEVEN_SERIES
from tripsentinel.session import cut_lineage
from tripsentinel.sources.tables import distinct_trips, read_table

FOREST_METRICS = ["trip_duration", "trips_amount", "distance"]


def band_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed flag and importance for every given forecast row."""
    fb = read_table(spark, tables_dir, "forecast_bands")
    return bands.band_flags(fb).select(
        "series", "ds", "fact", "yhat_lower", "yhat_upper", "anomaly", "importance"
    )


def band_flag_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and hour: observed value and whether it left the band."""
    fb = read_table(spark, tables_dir, "forecast_bands")
    out = (F.col("fact") > F.col("yhat_upper")) | (F.col("fact") < F.col("yhat_lower"))
    return fb.select("series", "ds", "fact", F.coalesce(out, F.lit(False)).alias("anomaly"))


def line_band_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line 99% band for every given hourly series."""
    return bands.line_band(series_points_clean(spark, tables_dir))


def seven_series_line_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line 99% band over each of the seven hourly trip series."""
    return bands.line_band(all_hourly_series(spark, tables_dir))


def flag_pivot(forecast: DataFrame, series: list[str]) -> DataFrame:
    """One row per ds present in every series, one boolean flag per series
    (anomaly != 0): the hour join of the series done as one aggregation."""
    flags = forecast.groupBy("ds").agg(
        *[
            F.max(F.when(F.col("series") == s, F.col("anomaly") != 0)).alias(f"anomaly_{s}")
            for s in series
        ]
    )
    present = F.lit(True)
    for s in series:
        present = present & F.col(f"anomaly_{s}").isNotNull()
    return flags.where(present)


def series_flag_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar hour, the band flag of each of the seven series."""
    return flag_pivot(seven_series_line_band(spark, tables_dir), SEVEN_SERIES)


def any_flag(pivot: DataFrame, series: list[str]) -> DataFrame:
    """is_anomalous (any flag) and the number of flags per hour."""
    n = sum(F.col(f"anomaly_{s}").cast("int") for s in series)
    return pivot.select("ds", (n > 0).alias("is_anomalous"), n.cast("int").alias("flags"))


def any_flag_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar hours split into anomalous (any series flagged) and normal."""
    return any_flag(series_flag_pivot(spark, tables_dir), SEVEN_SERIES)


def trips_in_hours(trip_hours: DataFrame, hours: DataFrame, key: str) -> DataFrame:
    """Distinct trips (id, key) whose hour ``key`` is in ``hours``.

    The hour set (one row per hour of the span) filters the trip rows first;
    repeated trips are removed afterwards, so only the matching trips are
    shuffled.
    """
    return distinct_trips(trip_hours.join(hours.select(key), on=key, how="left_semi").select("id", key))


def trips_in_flagged_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids of calendar hours flagged by any of the seven line bands."""
    flagged = any_flag_split(spark, tables_dir).where("is_anomalous")
    return trips_in_hours(trip_key_rows(spark, tables_dir, "ds"), flagged, "ds")


def hour_anomaly_culprits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hourly mean outside its line band the trips that cause it.

    A few broken records have to be told from an hour that was unusual as a
    whole: trips go, farthest first, until the mean of the rest is back in the
    band. ``culprits`` and ``y_rest`` are null where that takes all of them.
    """
    band = seven_series_line_band(spark, tables_dir).where((F.col("anomaly") != 0) & F.col("series").isin(FIVE_MEAN_SERIES))
    bound = F.when(F.col("anomaly") == 1, F.col("yhat_upper")).otherwise(F.col("yhat_lower"))
    flagged = cut_lineage(band.select("series", "ds", "anomaly", F.col("fact").alias("y"), bound.alias("bound")), "flagged-hours")
    metrics = {name: "trip_duration" if name == "duration" else name for name in FIVE_MEAN_SERIES}
    trips = trip_key_rows(spark, tables_dir, "ds", *metrics.values()).join(flagged.select("ds").distinct(), "ds", "left_semi")
    values = F.array(*[F.struct(F.lit(s).alias("series"), F.col(c).cast("double").alias("value")) for s, c in metrics.items()])
    rows = distinct_trips(trips).select("ds", "id", F.explode(values).alias("p")).select("p.series", "ds", "id", "p.value")
    found = culprits(rows, flagged.select("series", "ds", F.col("anomaly").alias("side"), "bound"), ["series", "ds"])
    return flagged.join(found, ["series", "ds"]).select(
        "series", "ds", "anomaly", "y", "trips", "culprits", F.col("rest").alias("y_rest")
    )


def trip_count_line_band_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of the calendar hours whose trip count leaves its line band."""
    feats = trip_feature_rows(spark, tables_dir, "ds")
    counts = feats.groupBy("ds").agg(F.count(F.lit(1)).alias("trip_count"))
    band = bands.line_band(
        counts.select(F.lit("trip_count").alias("series"), "ds", F.col("trip_count").cast("double").alias("y"))
    )
    flagged = band.where(F.col("anomaly") != 0).select(
        "ds", F.col("fact").cast("bigint").alias("trip_count"), "yhat", "anomaly"
    )
    trips = trips_in_hours(trip_key_rows(spark, tables_dir, "ds"), flagged, "ds")
    return trips.join(flagged, on="ds", how="inner").select("id", "ds", "trip_count", "yhat", "anomaly")


def hour_consensus(stats: DataFrame, metrics: list[str], flagged: DataFrame) -> DataFrame:
    """Hours flagged in every metric series, with their statistics."""
    agree = flagged.groupBy("hour").agg(F.count(F.lit(1)).alias("__k")).where(F.col("__k") == len(metrics))
    return stats.join(agree.select("hour"), on="hour", how="left_semi")


def hour_consensus_line_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative hours whose mean duration, trip amount and mean distance all
    leave their straight-line bands."""
    stats = hourly_trip_stats(spark, tables_dir)
    long = stats.select(
        "hour",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("series"), F.col(m).cast("double").alias("y")) for m in FOREST_METRICS])
        ).alias("p"),
    ).select("p.series", "hour", "p.y")
    band = bands.line_band(long, time="hour", time_is_hours=True)
    flagged = band.where(F.col("anomaly") != 0).select("series", "hour")
    return hour_consensus(stats, FOREST_METRICS, flagged).select(
        "hour", "trip_duration", "trips_amount", "distance", "month"
    )


def trips_in_consensus_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips picked up in the line-band consensus hours."""
    hours = hour_consensus_line_band(spark, tables_dir)
    return trips_in_hours(trip_key_rows(spark, tables_dir, "hour"), hours, "hour")


def percentile_cut_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values below the exact 5% percentile of their series labelled -1."""
    pts = series_points_clean(spark, tables_dir).select("series", "ds", "y")
    return bands.percentile_cut(pts, 0.05).select("series", "ds", "y", "cut", "label")


def percentile_cut_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values below an approximate 5% percentile of their series labelled -1."""
    pts = series_points_clean(spark, tables_dir).select("series", "ds", "y")
    return bands.percentile_cut_approx(pts, 0.05).select("series", "ds", "y", "cut", "label")


# The same results stated in SQL (DuckDB dialect); the test suite compares both.

BAND_FLAGS_SQL = """
WITH f AS (
  SELECT *, CAST(CASE WHEN fact > yhat_upper THEN 1 WHEN fact < yhat_lower THEN -1 ELSE 0 END AS INTEGER) AS anomaly
  FROM forecast_bands)
SELECT series, ds, fact, yhat_lower, yhat_upper, anomaly,
       CASE WHEN anomaly = 0 THEN 0.0
            WHEN fact = 0 THEN 'Infinity'::DOUBLE
            WHEN anomaly = 1 THEN (fact - yhat_upper) / fact
            ELSE (yhat_lower - fact) / fact END AS importance
FROM f
"""

BAND_FLAG_CHART_SQL = """
SELECT series, ds, fact, coalesce(fact > yhat_upper OR fact < yhat_lower, false) AS anomaly
FROM forecast_bands
"""


def _line_band_sql(points_sql: str, time_expr: str = "(epoch(ds) - min(epoch(ds)) OVER w) / 3600.0", time_col: str = "ds") -> str:
    return f"""
WITH p AS (SELECT * FROM ({points_sql}) WHERE y IS NOT NULL),
t AS (SELECT *, {time_expr} AS t FROM p WINDOW w AS (PARTITION BY series)),
fit AS (
  SELECT *, regr_intercept(y, t) OVER w + regr_slope(y, t) OVER w * t AS yhat,
         count(*) OVER w AS n, max(abs(y)) OVER w AS mx
  FROM t WINDOW w AS (PARTITION BY series)),
sig AS (SELECT *, sqrt(avg((y - yhat) * (y - yhat)) OVER (PARTITION BY series)) AS sigma FROM fit),
b AS (
  SELECT series, {time_col}, yhat, yhat - 2.5758293035489 * sigma AS yhat_lower,
         yhat + 2.5758293035489 * sigma AS yhat_upper, y AS fact,
         n >= 3 AND sigma > 1e-12 * (1 + mx) AS ok
  FROM sig),
f AS (
  SELECT *, CAST(CASE WHEN NOT ok THEN 0 WHEN fact > yhat_upper THEN 1 WHEN fact < yhat_lower THEN -1 ELSE 0 END AS INTEGER) AS anomaly
  FROM b)
SELECT series, {time_col}, yhat, yhat_lower, yhat_upper, fact, anomaly,
       CASE WHEN anomaly = 0 THEN 0.0
            WHEN fact = 0 THEN 'Infinity'::DOUBLE
            WHEN anomaly = 1 THEN (fact - yhat_upper) / fact
            ELSE (yhat_lower - fact) / fact END AS importance
FROM f
"""


LINE_BAND_FORECAST_SQL = _line_band_sql(SERIES_POINTS_CLEAN_SQL)

SEVEN_SERIES_LINE_BAND_SQL = _line_band_sql(ALL_HOURLY_SERIES_SQL)

SERIES_FLAG_PIVOT_SQL = f"""
WITH b AS ({SEVEN_SERIES_LINE_BAND_SQL})
SELECT ds, """ + ",\n       ".join(
    f"bool_or(CASE WHEN series = '{s}' THEN anomaly <> 0 END) AS anomaly_{s}" for s in SEVEN_SERIES
) + """
FROM b GROUP BY ds HAVING count(DISTINCT series) = 7
"""

ANY_FLAG_SPLIT_SQL = f"""
WITH p AS ({SERIES_FLAG_PIVOT_SQL})
SELECT ds, (""" + " + ".join(f"CAST(anomaly_{s} AS INTEGER)" for s in SEVEN_SERIES) + """) > 0 AS is_anomalous,
       CAST(""" + " + ".join(f"CAST(anomaly_{s} AS INTEGER)" for s in SEVEN_SERIES) + """ AS INTEGER) AS flags
FROM p
"""

TRIPS_IN_FLAGGED_HOURS_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL}), a AS ({ANY_FLAG_SPLIT_SQL})
SELECT id, ds FROM f WHERE ds IN (SELECT ds FROM a WHERE is_anomalous)
"""

HOUR_ANOMALY_CULPRITS_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL}),
b AS (
  SELECT series, ds, anomaly, fact, anomaly * CASE anomaly WHEN 1 THEN yhat_upper ELSE yhat_lower END AS bound
  FROM ({SEVEN_SERIES_LINE_BAND_SQL}) WHERE anomaly <> 0 AND series NOT IN ('trip_count', 'passenger_count')),
v AS (
  SELECT b.*, id, anomaly * CASE series WHEN 'dif_longitude' THEN dif_longitude WHEN 'dif_latitude' THEN dif_latitude
         WHEN 'metres' THEN metres WHEN 'speed' THEN speed ELSE trip_duration END AS v
  FROM b JOIN f USING (ds)),
o AS (
  SELECT *, avg(v) OVER (PARTITION BY series, ds ORDER BY v, id DESC ROWS UNBOUNDED PRECEDING) AS m
  FROM v WHERE v IS NOT NULL),
g AS (
  SELECT series, ds, anomaly, fact AS y, count(*) AS trips, min(m) > any_value(bound) AS whole,
         list(id ORDER BY v DESC, id) FILTER (m > bound) AS culprits, anomaly * avg(v) FILTER (m <= bound) AS y_rest
  FROM o GROUP BY series, ds, anomaly, fact)
SELECT series, ds, anomaly, y, trips, CASE WHEN NOT whole THEN culprits END AS culprits, y_rest FROM g
"""

TRIP_COUNT_LINE_BAND_TRIPS_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL}),
c AS (SELECT 'trip_count' AS series, ds, CAST(count(*) AS DOUBLE) AS y FROM f GROUP BY ds),
b AS ({_line_band_sql("SELECT * FROM c")})
SELECT f.id, f.ds, CAST(b.fact AS BIGINT) AS trip_count, b.yhat, b.anomaly
FROM f JOIN b ON f.ds = b.ds WHERE b.anomaly <> 0
"""

HOUR_CONSENSUS_LINE_BAND_SQL = f"""
WITH s AS ({HOURLY_TRIP_STATS_SQL}),
l AS (
  SELECT 'trip_duration' AS series, hour, trip_duration AS y FROM s
  UNION ALL SELECT 'trips_amount', hour, CAST(trips_amount AS DOUBLE) FROM s
  UNION ALL SELECT 'distance', hour, distance FROM s),
b AS ({_line_band_sql("SELECT * FROM l", "CAST(hour AS DOUBLE)", "hour")}),
k AS (SELECT hour FROM b WHERE anomaly <> 0 GROUP BY hour HAVING count(*) = 3)
SELECT hour, trip_duration, trips_amount, distance, month FROM s WHERE hour IN (SELECT hour FROM k)
"""

TRIPS_IN_CONSENSUS_HOURS_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL}), h AS ({HOUR_CONSENSUS_LINE_BAND_SQL})
SELECT id, hour FROM f WHERE hour IN (SELECT hour FROM h)
"""

PERCENTILE_CUT_LABELS_SQL = f"""
WITH p AS ({SERIES_POINTS_CLEAN_SQL}),
c AS (SELECT series, quantile_cont(y, 0.05) AS cut FROM p GROUP BY series)
SELECT p.series, p.ds, p.y, c.cut, CAST(CASE WHEN p.y < c.cut THEN -1 ELSE 1 END AS INTEGER) AS label
FROM p JOIN c USING (series)
"""
