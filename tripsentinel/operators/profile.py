"""Profiling operators: column profile, distinct counts and equal-width
histograms, each computed in a single aggregation pass."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: name, SQL type, non-null count and the table's row count.

    One aggregate computes every count; the single result row is turned into
    one row per column.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(df.schema[c].dataType.simpleString().upper()).alias("type"),
                F.col(f"__nn{i}").alias("non_null"),
                F.col("__rows").alias("rows"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(rows))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column an HyperLogLog++ estimate of its distinct non-null values.

    Values are unpivoted to (column, text) and sketched per column name, so
    one small sketch buffer per column is merged map-side (one wide
    aggregate would carry every column's registers in a single buffer).
    Text forms are exact for every type; doubles are normalised so that
    -0.0 and 0.0 count as one value.
    """
    def as_text(c: str) -> Column:
        dt = df.schema[c].dataType
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            return (F.col(c) + F.lit(0.0)).cast("string")
        return F.col(c).cast("string")

    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), as_text(c).alias("v")) for c in df.columns])).alias("p")
    ).select("p.column", "p.v")
    est = long.groupBy("column").agg(F.approx_count_distinct("v", rsd).cast("bigint").alias("distinct_estimate"))
    # Keep a row for every column, also when a column holds only nulls.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    return names.join(est, on="column", how="left").select(
        "column", F.coalesce(F.col("distinct_estimate"), F.lit(0)).cast("bigint").alias("distinct_estimate")
    )


def unpivot_columns(df: DataFrame, columns: list[str], name: str = "column", value: str = "value") -> DataFrame:
    """Long form (name, value) of several same-typed columns, in one pass."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
        ).alias("__p")
    ).select(f"__p.{name}", f"__p.{value}")


def equal_width_histogram(
    long_df: DataFrame, value: str = "value", group: str | None = "column", bins: int = 10
) -> DataFrame:
    """Equal-width histogram of ``value`` per ``group`` (nulls ignored).

    lo/hi are the group's min/max (widened by 0.5 each way when equal); edges
    e_i = lo + i*(hi - lo)/bins; bin i holds e_i <= x < e_(i+1), the last bin
    also x = hi. Every bin is returned, empty ones with count 0; a group with
    no values has no rows.

    Plan: one aggregate for the bounds (one row per group, broadcast), one
    partial/final aggregate for the counts, and a join with the generated
    bin list, so the data are scanned twice and shuffled only as counts.
    """
    if group is None:
        hist = equal_width_histogram(long_df.withColumn("__g", F.lit(0)), value, "__g", bins)
        return hist.drop("__g")
    keys = [group]
    vals = long_df.where(F.col(value).isNotNull())
    bounds = vals.groupBy(*keys).agg(F.min(value).alias("__lo0"), F.max(value).alias("__hi0"))
    bounds = bounds.select(
        *keys,
        F.when(F.col("__lo0") == F.col("__hi0"), F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("__lo"),
        F.when(F.col("__lo0") == F.col("__hi0"), F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("__hi"),
    )

    def edge(i: Column) -> Column:
        return F.col("__lo") + i * (F.col("__hi") - F.col("__lo")) / bins

    x = F.col(value)
    raw = F.least(
        F.greatest(F.floor((x - F.col("__lo")) / ((F.col("__hi") - F.col("__lo")) / bins)), F.lit(0)),
        F.lit(bins - 1),
    ).cast("int")
    # Correct the arithmetic guess against the edges themselves, so a value
    # on an edge lands in the bin the edge opens.
    fixed = (
        F.when(x < edge(raw), raw - 1)
        .when((raw < bins - 1) & (x >= edge(raw + 1)), raw + 1)
        .otherwise(raw)
    )
    joined = vals.join(bounds, on=keys, how="inner")
    counts = joined.select(*keys, fixed.alias("bin")).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*keys, "__lo", "__hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, on=keys + ["bin"], how="left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
