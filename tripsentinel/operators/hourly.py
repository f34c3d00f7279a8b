"""Hourly aggregation of per-trip features.

All aggregates of one hour key are computed in a single ``groupBy`` (partial
aggregation map-side, one shuffle of partial rows), and long (series, ds, y)
frames are produced by unpivoting that one result rather than by one pass
per metric.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def relative_hour_stats(features: DataFrame) -> DataFrame:
    """Per relative hour: mean duration, trips with a duration, mean
    distance and the smallest month label (text order).

    ``features`` holds one row per trip with hour, trip_duration, distance
    and month.
    """
    return features.groupBy("hour").agg(
        F.avg("trip_duration").alias("trip_duration"),
        F.count("trip_duration").alias("trips_amount"),
        F.avg("distance").alias("distance"),
        F.min("month").alias("month"),
    )


def month_ticks(features: DataFrame) -> DataFrame:
    """Last relative hour of each month label."""
    return features.groupBy("month").agg(F.max("hour").alias("hour"))


def calendar_hour_aggregates(features: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """One row per calendar hour ``ds`` with the named aggregates."""
    return features.groupBy("ds").agg(*[c.alias(n) for n, c in aggregates.items()])


def to_long(wide: DataFrame, series: list[str], key: str = "ds") -> DataFrame:
    """(series, key, y) rows from a wide frame, y cast to double."""
    return wide.select(
        key,
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("y")) for s in series])
        ).alias("__p"),
    ).select("__p.series", key, "__p.y")


def seven_series_aggregates() -> dict[str, Column]:
    """Aggregates of the seven trend-band series, by series name, over a
    frame with one row per trip."""
    return {
        "passenger_count": F.max("passenger_count"),
        "trip_count": F.count(F.lit(1)),
        "dif_longitude": F.avg("dif_longitude"),
        "dif_latitude": F.avg("dif_latitude"),
        "metres": F.avg("metres"),
        "speed": F.avg("speed"),
        "duration": F.avg("trip_duration"),
    }
