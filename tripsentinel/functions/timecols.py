"""Time keys for naive wall-clock timestamps (TIMESTAMP_NTZ).

Every expression here works on the wall clock only, so results do not depend
on the session time zone or daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December, used in month labels.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock timestamp."""
    c = _col(c)
    return (
        F.unix_date(F.to_date(c)).cast("bigint") * 86400
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.second(c)
    )


def calendar_hour(c) -> Column:
    """The timestamp with minutes, seconds and fractions set to zero."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def relative_hour(c, origin_seconds: Column) -> Column:
    """Whole hours elapsed since an origin given in epoch seconds."""
    return F.floor((epoch_seconds(c) - origin_seconds) / 3600).cast("bigint")


def month_label(c) -> Column:
    """'Jan 2016' style label of a timestamp's month."""
    c = _col(c)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(
        F.element_at(names, F.month(c)), F.lit(" "), F.lpad(F.year(c).cast("string"), 4, "0")
    )


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` (fractional), wall clock."""
    return (epoch_seconds(end) - epoch_seconds(start)) / 3600.0
