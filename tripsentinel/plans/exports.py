"""Export jobs: published-style band results, the exploratory metrics file
and its reload, and the shared per-trip feature table.

Each job writes below a folder it is given (by default a new folder under
the session's checkpoint root) and returns the rows it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsentinel.functions.geo import trip_metres
from tripsentinel.functions.metrics import speed
from tripsentinel.operators.bands import band_flags
from tripsentinel.operators.cleaning import complete_rows
from tripsentinel.plans.features import with_trip_features
from tripsentinel.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tripsentinel.session import checkpoint_root, fresh_path, shuffles_removed
from tripsentinel.sources.tables import distinct_trips, read_table, read_trips
from tripsentinel.sources.tsv import read_tsv, with_row_index, write_tsv

BAND_RESULT_COLUMNS = ["series", "ds", "trend", "yhat", "yhat_lower", "yhat_upper", "fact", "anomaly", "importance"]

METRICS_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [T.StructField(c, T.DoubleType()) for c in ["metres", "speed", "longitude_dif", "latitude_dif"]]
)

FEATURE_COLUMNS = ["id", "ds", "hour", "month", "metres", "speed", "dif_longitude", "dif_latitude",
                   "passenger_count", "trip_duration"]


def band_results(forecasts: DataFrame) -> DataFrame:
    """Rows leaving their band, with signed flag and importance."""
    return band_flags(forecasts).where(F.col("anomaly") != 0).select(*BAND_RESULT_COLUMNS)


def band_results_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one tab-separated file with header per series (rows by ds) of
    the given forecasts that leave their band; returns those rows."""
    out_dir = out_dir or fresh_path(spark, "band-results")
    rows = band_results(read_table(spark, tables_dir, "forecast_bands"))
    write_tsv(rows, out_dir, partition_by="series", sort_by=["ds"])
    return rows


def trip_metrics(trips: DataFrame) -> DataFrame:
    """Complete, distinct trips with the exploratory double-radian metres,
    speed and signed coordinate differences."""
    metres = trip_metres(radian_inputs=True)
    # Repeats go first, so that the shuffle carries none of the derived columns.
    return distinct_trips(complete_rows(trips).select(*TRIP_COLUMNS)).select(
        *TRIP_COLUMNS,
        metres.alias("metres"),
        speed(metres).alias("speed"),
        (F.col("dropoff_longitude") - F.col("pickup_longitude")).alias("longitude_dif"),
        (F.col("dropoff_latitude") - F.col("pickup_latitude")).alias("latitude_dif"),
    )


def trip_metrics_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the exploratory metrics as one tab-separated file set with a
    header; returns the exported rows."""
    out_dir = out_dir or fresh_path(spark, "trip-metrics")
    rows = trip_metrics(read_trips(spark, tables_dir))
    write_tsv(rows, out_dir)
    return rows


def trip_metrics_reload(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the metrics with a leading unnamed row-index column, as a data
    frame export does, then read the file back by its header."""
    import pyspark.pandas as ps

    out_dir = out_dir or fresh_path(spark, "trip-metrics-indexed")
    rows = trip_metrics(read_trips(spark, tables_dir))
    # Reading the shuffled trips again for the row counts is cheaper than keeping a copy of them.
    with shuffles_removed(spark), ps.option_context("compute.default_index_cache", "NONE"):
        write_tsv(with_row_index(rows, ""), out_dir)
    return read_tsv(spark, out_dir, METRICS_SCHEMA, drop_leading_index=True)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write the per-trip feature table partitioned by month label, replacing
    any previous contents of ``path``."""
    features.write.mode("overwrite").partitionBy("month").parquet(path)


def trip_feature_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Persist one feature row per trip, partitioned by month, and return the
    table as read back. Reruns replace the table."""
    path = path or f"{checkpoint_root(spark)}/trip_features"
    feats = distinct_trips(with_trip_features(read_trips(spark, tables_dir)).select(*FEATURE_COLUMNS))
    write_feature_table(feats, path)
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)
