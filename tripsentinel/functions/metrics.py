"""Per-trip metrics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripsentinel.functions.geo import trip_metres
from tripsentinel.functions.timecols import epoch_seconds


def speed(metres: Column | None = None, duration: Column | None = None) -> Column:
    """Metres per second; null for a zero or null duration (never infinite)."""
    metres = trip_metres() if metres is None else metres
    duration = F.col("trip_duration") if duration is None else duration
    return F.when(duration != 0, metres / duration.cast("double"))


def duration_residual() -> Column:
    """(dropoff - pickup in whole seconds) - billed trip_duration."""
    return (
        epoch_seconds("dropoff_datetime")
        - epoch_seconds("pickup_datetime")
        - F.col("trip_duration").cast("bigint")
    )
