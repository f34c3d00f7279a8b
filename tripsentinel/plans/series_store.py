"""Stored hourly series, brought up to date as trips land.

Besides the series the store keeps what they are made from: the trips, one row
per id, and sums and counts per hour. New trips are added to the sums of their
own hours, so a refresh reads the ids of the history but none of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.functions.geo import coordinate_diffs, trip_metres
from tripsentinel.functions.metrics import speed
from tripsentinel.functions.timecols import calendar_hour
from tripsentinel.operators.hourly import to_long
from tripsentinel.plans.hourly_jobs import ALL_HOURLY_SERIES_SQL
from tripsentinel.plans.ingest_jobs import TRIP_CSV_INGEST_SQL
from tripsentinel.schema import SEVEN_SERIES, TRIP_COLUMNS
from tripsentinel.session import cut_lineage, fresh_path
from tripsentinel.sources.tables import distinct_trips, read_table, read_trips
from tripsentinel.sources.trip_lines import classify_lines, winning_trips
from tripsentinel.sources.versions import VersionedTables

MEANS = ["dif_longitude", "dif_latitude", "metres", "speed", "duration"]


def hour_sums(trips: DataFrame) -> DataFrame:
    """Per calendar hour what the seven series are made from; sums of two sets
    of trips can be merged."""
    metres = trip_metres()
    values = {**coordinate_diffs(), "metres": metres, "speed": speed(metres), "duration": F.col("trip_duration").cast("double")}
    rows = trips.select(calendar_hour("pickup_datetime").alias("ds"), "passenger_count", *[values[m].alias(m) for m in MEANS])
    return rows.groupBy("ds").agg(
        F.count("*").alias("trip_count"), F.max("passenger_count").alias("passenger_count"),
        *[f(m).alias(f"{m}_{name}") for m in MEANS for name, f in (("sum", F.sum), ("n", F.count))],
    )


def merged_sums(sums: DataFrame) -> DataFrame:
    """One row per hour from several rows of ``hour_sums``."""
    added = [c for c in sums.columns if c not in ("ds", "passenger_count")]
    return sums.groupBy("ds").agg(F.max("passenger_count").alias("passenger_count"), *[F.sum(c).alias(c) for c in added])


def series_of(sums: DataFrame) -> DataFrame:
    """The seven series (series, ds, y) of hourly sums."""
    means: list[Column] = [F.try_divide(f"{m}_sum", f"{m}_n").alias(m) for m in MEANS]
    return to_long(sums.select("ds", "passenger_count", "trip_count", *means), SEVEN_SERIES)


def start_store(trips: DataFrame, folder: str) -> VersionedTables:
    """A new store below ``folder`` that holds ``trips``, one row per id."""
    store = VersionedTables(trips.sparkSession, folder)
    trips = cut_lineage(distinct_trips(trips.select(*TRIP_COLUMNS)), "trips")
    sums = cut_lineage(hour_sums(trips), "hour-sums")
    store.publish({"trips": trips, "sums": sums, "series": series_of(sums)})
    return store


def add_trips(store: VersionedTables, trips: DataFrame) -> DataFrame:
    """Add the ``trips`` (one row per id) whose id the store doesn't hold yet,
    and return every series' value before and after for each hour they fall in.

    The same trips again change nothing and return no rows.
    """
    known, old = store.read("trips"), store.read("sums")
    new = cut_lineage(trips.select(*TRIP_COLUMNS).join(known.select("id"), "id", "left_anti"), "new-trips")
    fresh = cut_lineage(hour_sums(new), "new-sums")
    before = old.join(fresh.select("ds"), "ds", "left_semi")
    after = cut_lineage(merged_sums(before.unionByName(fresh)), "changed-sums")
    changes = series_of(after).join(series_of(before).withColumnRenamed("y", "y_before"), ["series", "ds"], "left").join(
        fresh.select("ds", F.col("trip_count").alias("new_trips")), "ds"
    )
    changes = cut_lineage(changes.select("series", "ds", "y_before", "y", "new_trips"), "changed-series")
    if not fresh.isEmpty():
        sums = old.join(fresh.select("ds"), "ds", "left_anti").unionByName(after)
        series = store.read("series").join(fresh.select("ds"), "ds", "left_anti").unionByName(changes.select("series", "ds", "y"))
        store.publish({"sums": sums, "series": series}, {"trips": new})
    return changes


def hourly_series_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add the landed trips of ``trip_lines`` to the trip history and report the
    hours whose series changed. A store already in ``store_dir`` is continued."""
    store = VersionedTables(spark, store_dir or fresh_path(spark, "series-store"))
    if not store.version:
        store = start_store(read_trips(spark, tables_dir), store.folder)
    return add_trips(store, winning_trips(classify_lines(read_table(spark, tables_dir, "trip_lines"))))


HOURLY_SERIES_REFRESH_SQL = f"""
WITH new_trips AS (SELECT * FROM ({TRIP_CSV_INGEST_SQL}) WHERE id NOT IN (SELECT id FROM trips)),
hours AS (SELECT date_trunc('hour', pickup_datetime) AS ds, count(*) AS new_trips FROM new_trips GROUP BY ALL),
before AS ({ALL_HOURLY_SERIES_SQL}),
after AS (WITH trips AS (SELECT * FROM trips UNION ALL SELECT * FROM new_trips) SELECT * FROM ({ALL_HOURLY_SERIES_SQL}))
SELECT series, ds, before.y AS y_before, after.y, new_trips
FROM after JOIN hours USING (ds) LEFT JOIN before USING (series, ds)
"""
