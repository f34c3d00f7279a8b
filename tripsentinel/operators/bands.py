"""Prediction bands: signed flags and importance, the straight-line band per
series, and contamination cuts at a percentile of each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsentinel.functions.timecols import epoch_seconds

# Two-sided 99% quantile of the standard normal distribution.
Z99 = 2.5758293035489


def signed_flag(fact: Column, lower: Column, upper: Column) -> Column:
    """1 above the band, -1 below it, 0 inside, on a bound or for null facts."""
    return (
        F.when(fact > upper, F.lit(1))
        .when(fact < lower, F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def importance(fact: Column, lower: Column, upper: Column, flag: Column) -> Column:
    """Relative distance outside the band: (fact - upper)/fact above,
    (lower - fact)/fact below, 0 inside; +Infinity for a zero fact outside."""
    inf = F.lit(float("inf"))
    return (
        F.when(flag == 0, F.lit(0.0))
        .when(fact == 0, inf)
        .when(flag == 1, (fact - upper) / fact)
        .otherwise((lower - fact) / fact)
    )


def band_flags(df: DataFrame, fact: str = "fact", lower: str = "yhat_lower", upper: str = "yhat_upper") -> DataFrame:
    """``df`` with ``anomaly`` and ``importance`` columns added."""
    flag = signed_flag(F.col(fact), F.col(lower), F.col(upper))
    return df.withColumn("anomaly", flag).withColumn(
        "importance", importance(F.col(fact), F.col(lower), F.col(upper), F.col("anomaly"))
    )


def line_band(
    points: DataFrame,
    group: list[str] | None = None,
    time: str = "ds",
    value: str = "y",
    time_is_hours: bool = False,
    z: float = Z99,
) -> DataFrame:
    """Straight-line trend with a normal band per group.

    t = hours since the group's first ``time`` (or ``time`` itself when it is
    already an hour number); least-squares line yhat = a + b t; sigma = root
    mean squared residual (a group of one point in time has its mean as yhat);
    band yhat -/+ z*sigma; fact = value, with signed
    flag and importance. Groups of fewer than 3 points, or with sigma at
    rounding level (<= 1e-12*(1 + max|y|)), flag nothing.

    All statistics are window aggregates over one partitioning by group, so
    the plan shuffles the points once; a group holds one point per hour, so
    its size is bounded by the hours of the span, not by the data volume.
    """
    group = group or ["series"]
    w = Window.partitionBy(*group)
    pts = points.where(F.col(value).isNotNull())
    if time_is_hours:
        t = F.col(time).cast("double")
    else:
        secs = epoch_seconds(time)
        t = (secs - F.min(secs).over(w)) / 3600.0
    pts = pts.withColumn("__t", t)
    fit = pts.select(
        "*",
        F.coalesce(F.regr_slope(value, "__t").over(w), F.lit(0.0)).alias("__b"),
        F.coalesce(F.regr_intercept(value, "__t").over(w), F.avg(value).over(w)).alias("__a"),
        F.count(F.lit(1)).over(w).alias("__n"),
        F.max(F.abs(value)).over(w).alias("__mx"),
    ).withColumn("yhat", F.col("__a") + F.col("__b") * F.col("__t"))
    fit = fit.withColumn("__sigma", F.sqrt(F.avg(F.pow(F.col(value) - F.col("yhat"), 2)).over(w)))
    half = F.lit(z) * F.col("__sigma")
    fit = fit.select(
        *group,
        time,
        "yhat",
        (F.col("yhat") - half).alias("yhat_lower"),
        (F.col("yhat") + half).alias("yhat_upper"),
        F.col(value).alias("fact"),
        ((F.col("__n") >= 3) & (F.col("__sigma") > F.lit(1e-12) * (1 + F.col("__mx")))).alias("__ok"),
    )
    flag = F.when(F.col("__ok"), signed_flag(F.col("fact"), F.col("yhat_lower"), F.col("yhat_upper"))).otherwise(0)
    out = fit.withColumn("anomaly", flag.cast("int"))
    out = out.withColumn(
        "importance", importance(F.col("fact"), F.col("yhat_lower"), F.col("yhat_upper"), F.col("anomaly"))
    )
    return out.drop("__ok")


def percentile_cut(
    points: DataFrame, fraction: float = 0.05, group: list[str] | None = None, value: str = "y"
) -> DataFrame:
    """Exact contamination cut: per group the linearly interpolated
    ``fraction`` percentile of ``value`` (position fraction*(n-1));
    label -1 where value < cut (strict), else 1.

    One window partitioning by group (a series holds one value per hour, so
    a group is bounded by the hours of the span).
    """
    group = group or ["series"]
    w = Window.partitionBy(*group)
    out = points.withColumn("cut", F.percentile(F.col(value), F.lit(fraction)).over(w))
    return out.withColumn("label", F.when(F.col(value) < F.col("cut"), -1).otherwise(1).cast("int"))


def percentile_cut_approx(
    points: DataFrame,
    fraction: float = 0.05,
    group: list[str] | None = None,
    value: str = "y",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate contamination cut for very many or very long groups.

    ``percentile_approx`` finds a value near the percentile with sketches that
    merge map-side, so no group is ever gathered in one task; its rank error is
    n/accuracy. One more aggregate counts the values around it and interpolates
    with its neighbours, which makes the cut exact wherever the sketch is.
    """
    group = group or ["series"]
    vals = points.where(F.col(value).isNotNull())
    near = vals.groupBy(*group).agg(F.percentile_approx(value, fraction, accuracy).alias("__near"))
    v, near_value = F.col(value), F.col("__near")
    around = vals.join(near, on=group).groupBy(*group, "__near").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(v < near_value).alias("__less"),
        F.count_if(v <= near_value).alias("__upto"),
        F.max(F.when(v < near_value, v)).alias("__below"),
        F.min(F.when(v > near_value, v)).alias("__above"),
    )
    position = F.lit(fraction) * (F.col("__n") - 1)

    def at(rank: Column) -> Column:
        return (
            F.when(rank == F.col("__less") - 1, F.col("__below"))
            .when(rank == F.col("__upto"), F.col("__above"))
            .otherwise(near_value)
        )

    low, high = at(F.floor(position)), at(F.ceil(position))
    cuts = around.select(*group, (low + (position - F.floor(position)) * (high - low)).cast("double").alias("cut"))
    out = points.join(cuts, on=group, how="left")
    return out.withColumn("label", F.when(F.col(value) < F.col("cut"), -1).otherwise(1).cast("int"))


def exact_percentile(rows: DataFrame, value: str, fraction: float, accuracy: int = 100_000) -> float | None:
    """The linearly interpolated percentile of a column of any length (position
    fraction*(n-1)); null without values.

    An approximate percentile on either side brackets it, and only the few
    values between them, about 4 in ``accuracy`` of all, are put in order.
    """
    v = F.col(value)
    n = rows.where(v.isNotNull()).count()
    if not n:
        return None
    low, high = (min(max(fraction + side * (2 / accuracy + 2 / n), 0.0), 1.0) for side in (-1, 1))
    ends = rows.select(F.percentile_approx(v, [low, high], accuracy).alias("p")).first()["p"]
    below = rows.where(v < ends[0]).count()
    counts = rows.where(v.between(*ends)).groupBy(v.alias("v")).agg(F.count("*").alias("n"))
    upto = counts.select("v", (F.sum("n").over(Window.orderBy("v")) + below).alias("upto"))
    at = fraction * (n - 1)
    first, second = upto.agg(*[F.min(F.when(F.col("upto") > int(at) + step, F.col("v"))) for step in (0, 1)]).first()
    return first if second is None else first + (at - int(at)) * (second - first)
