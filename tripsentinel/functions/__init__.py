"""Column-expression building blocks (no UDFs): geometry, time keys, metrics."""

from tripsentinel.functions.geo import coordinate_diffs, trapezoid_metres
from tripsentinel.functions.timecols import (
    calendar_hour,
    epoch_seconds,
    month_label,
    relative_hour,
)
from tripsentinel.functions.metrics import duration_residual, speed

__all__ = [
    "calendar_hour",
    "coordinate_diffs",
    "duration_residual",
    "epoch_seconds",
    "month_label",
    "relative_hour",
    "speed",
    "trapezoid_metres",
]
