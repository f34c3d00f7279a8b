"""Alarms for hourly series, day by day as their values land.

The landing folder holds parquet files of hourly values (series, ds, y), all
values of a calendar day in one file, earlier days first. The values of each day
are compared with the band that the trend forecaster gives from all earlier days,
so neither the day itself nor what comes later changes a forecast.

What has landed is kept in a table beside the alarms, and both grow in one step:
a batch that is run again after a stop finds its hours there and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripsentinel.operators.series import clean_series_points
from tripsentinel.operators.trend import NEXT_DAY_SCHEMA, next_day_forecasts
from tripsentinel.session import cut_lineage
from tripsentinel.sources.versions import VersionedTables
from tripsentinel.streaming.trip_stream import start_batches

VALUES_SCHEMA = "series string, ds timestamp_ntz, y double"


def start_series_alarms(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alarms, read by ``read_series_alarms``. Series whose name ends
    in '/trip_count' have a daily cycle. Values for an hour that a series already
    has are ignored."""
    VersionedTables(spark, out_dir).start(points=VALUES_SCHEMA, alarms=f"{NEXT_DAY_SCHEMA}, anomaly int")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store = VersionedTables(batch.sparkSession, out_dir)
        stored = store.read("points")
        landed = clean_series_points(batch).select("series", "ds", "y")
        fresh = cut_lineage(landed.join(stored, ["series", "ds"], "left_anti"), "series-points")
        if fresh.isEmpty():
            return
        earlier = stored.join(fresh.select("series"), "series", "left_semi").withColumn("new", F.lit(False))
        points = earlier.unionByName(fresh.withColumn("new", F.lit(True)))
        alarms = next_day_forecasts(points, F.col("new"), daily=F.col("series").endswith("/trip_count"))
        store.append(points=fresh, alarms=alarms)

    return start_batches(spark, VALUES_SCHEMA, landing_dir, checkpoint_dir, write_batch, max_files_per_trigger, available_now)


def read_series_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every hour with enough history: its value, the band forecast from earlier
    days, and ``anomaly`` (1 above the band, -1 below, 0 inside)."""
    return VersionedTables(spark, out_dir).read("alarms")
