"""Trip geometry as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree of arc used by the trapezoid distance.
KM_PER_DEGREE = 111.2


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trapezoid_metres(lon1, lat1, lon2, lat2, radian_inputs: bool = False) -> Column:
    """Trapezoid distance in metres between (lon1, lat1) and (lon2, lat2).

    The two parallels through the end points are the trapezoid's bases
    (AD at lat1, BC at lat2, both g*cos(lat)*|dlon|), L = g*|dlat| its side;
    the result is 1000*sqrt((max(AD, BC) - h)^2 + L^2 - h^2) with
    h = (AD - BC)/2. It is not symmetric in the two ends when AD < BC.

    With ``radian_inputs`` every coordinate is first converted to radians and
    the formula is applied to those numbers as if they were degrees (the
    variant the exploratory analysis used). Null when any input is null.
    """
    lon1, lat1, lon2, lat2 = (_col(c) for c in (lon1, lat1, lon2, lat2))
    if radian_inputs:
        lon1, lat1, lon2, lat2 = (c * (math.pi / 180.0) for c in (lon1, lat1, lon2, lat2))
    g = F.lit(KM_PER_DEGREE)
    dlon = F.abs(lon1 - lon2)
    ad = g * F.cos(F.radians(lat1)) * dlon
    bc = g * F.cos(F.radians(lat2)) * dlon
    side = g * F.abs(lat2 - lat1)
    h = (ad - bc) / 2
    return F.sqrt(F.pow(F.greatest(ad, bc) - h, 2) + F.pow(side, 2) - F.pow(h, 2)) * 1000


def trip_metres(radian_inputs: bool = False) -> Column:
    """Trapezoid distance from pickup to dropoff of a trips row."""
    return trapezoid_metres(
        "pickup_longitude",
        "pickup_latitude",
        "dropoff_longitude",
        "dropoff_latitude",
        radian_inputs=radian_inputs,
    )


def coordinate_diffs() -> dict[str, Column]:
    """Signed (dropoff - pickup) and absolute coordinate differences."""
    lon = F.col("dropoff_longitude") - F.col("pickup_longitude")
    lat = F.col("dropoff_latitude") - F.col("pickup_latitude")
    return {
        "longitude_dif": lon,
        "latitude_dif": lat,
        "dif_longitude": F.abs(lon),
        "dif_latitude": F.abs(lat),
    }
