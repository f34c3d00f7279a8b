"""Which rows push a group's mean beyond a bound.

Rows are taken out from the far end until the mean of the rest is back within
the bound. The mean never moves away from the bound on the way, so a row goes
exactly if the mean of it and all rows nearer than it is still beyond.

That test is made twice. Sums by group and size class tell in which classes any
row goes, and only the rows of these are then put in order. So a group's many
ordinary rows are summed where they lie, however large the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsentinel.session import cut_lineage


def size_class(value: Column) -> Column:
    """A whole number that never falls as ``value`` grows; values in a class
    differ by at most a tenth."""
    return F.coalesce(F.signum(value) * (20_000 + F.floor(8 * F.log2(F.abs(value)))), F.lit(0)).cast("int")


def culprits(rows: DataFrame, bounds: DataFrame, group: list[str]) -> DataFrame:
    """Judge every group of ``bounds`` (group, side, bound), whose mean lies
    above (``side`` 1) or below (-1) its bound, by its ``rows`` (group, id, value).

    Returns group, ``trips`` (its rows with a value), ``culprits`` (ids in the
    order they are taken out: farthest first, ties to the smaller id) and
    ``rest``, the mean of the others. The last two are null where even the last
    row left is beyond the bound.
    """
    # Turned over for groups below their bound, so that the largest always go.
    turned = rows.where("value is not null").join(bounds, group).select(
        *group, "side", "id", (F.col("value") * F.col("side")).alias("v"), (F.col("bound") * F.col("side")).alias("b")
    )
    turned = cut_lineage(turned.withColumn("class", size_class(F.col("v"))), "bounded-rows")
    whole, so_far = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("class")
    classes = turned.groupBy(*group, "side", "b", "class").agg(F.sum("v").alias("s"), F.count("*").alias("n"), F.min("v").alias("least"))
    classes = classes.select(
        *group, "side", "b", "class",
        F.sum("n").over(whole).alias("trips"), (F.min("least").over(whole) <= F.col("b")).alias("mends"),
        F.sum("s").over(so_far).alias("upto"), F.sum("n").over(so_far).alias("n_upto"), "s", "n",
    ).withColumn("touched", F.col("mends") & (F.col("upto") / F.col("n_upto") > F.col("b")))
    classes = cut_lineage(classes, "size-classes")
    groups = classes.groupBy(*group).agg(F.first("trips").alias("trips"))
    near = classes.where("touched").groupBy(*group).agg(
        F.min("class").alias("first"), F.min_by(F.col("upto") - F.col("s"), "class").alias("near"), F.min_by(F.col("n_upto") - F.col("n"), "class").alias("n_near")
    )
    upwards = Window.partitionBy(*group).orderBy("v", F.desc("id"))
    ordered = turned.join(near, group).where(F.col("class") >= F.col("first")).select(
        "*", (F.col("near") + F.sum("v").over(upwards.rowsBetween(Window.unboundedPreceding, 0))).alias("sum"),
        (F.col("n_near") + F.row_number().over(upwards)).alias("count"),
    )
    goes = F.col("sum") / F.col("count") > F.col("b")
    found = ordered.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.when(goes, F.struct((-F.col("v")).alias("v"), "id")))).alias("gone"),
        (F.first("side") * (F.first("near") + F.sum(F.when(goes, 0.0).otherwise(F.col("v")))) / (F.first("n_near") + F.count_if(~goes))).alias("rest"),
    )
    return groups.join(found, group, "left").select(*group, "trips", F.col("gone.id").alias("culprits"), "rest")
