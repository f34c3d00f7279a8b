"""Outlier-factor jobs over trips: neighbours, one-round scores, the three
narrowing rounds, their glued labels, counts and chart table, and the factor
that sets each outlier apart.

Points are distinct trips with non-null passenger_count, trip_duration and
metres, unscaled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.operators.knn import knn_join
from tripsentinel.operators.lof import iterated_lof, local_outlier_factor, outliers_with_surroundings, scored_rounds
from tripsentinel.plans.hourly_jobs import TRIP_FEATURES_SQL, trip_feature_rows
from tripsentinel.schema import LOF_FACTORS
from tripsentinel.session import drop_stages, fresh_path
from tripsentinel.sources.tables import table_path

ROUND_NEIGHBOURS = (300, 500, 20)


def lof_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trips with all three factors present."""
    feats = trip_feature_rows(spark, tables_dir, *LOF_FACTORS)
    return feats.where(" AND ".join(f"{c} IS NOT NULL" for c in LOF_FACTORS))


def knn_neighbours(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Exact k nearest other trips of every trip in factor space."""
    return knn_join(lof_points(spark, tables_dir), LOF_FACTORS, k)


def lof_scores(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """One round of local outlier factor with k neighbours over all trips."""
    return local_outlier_factor(lof_points(spark, tables_dir), LOF_FACTORS, k)


def outlier_reasons(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """For every trip that ``lof_scores`` flags the factor that sets it apart
    from its k nearest neighbours, and what is usual there.

    A factor's gap is the sum of squared differences from the neighbours;
    ``share`` is the largest gap's part of all. Only flagged trips have their
    neighbours looked up.
    """
    found = outliers_with_surroundings(lof_points(spark, tables_dir), LOF_FACTORS, k)
    gaps = [F.col("gap")[i] for i in range(len(LOF_FACTORS))]
    reason = F.coalesce(*[
        F.when(gap == F.greatest(*gaps), F.struct(F.lit(f).alias("factor"), F.col(f).alias("value"), F.col("usual")[i].alias("usual")))
        for i, (f, gap) in enumerate(zip(LOF_FACTORS, gaps))
    ])
    share = F.greatest(*gaps) / sum(gaps[1:], gaps[0])
    return found.select("id", "lof", share.alias("share"), reason.alias("r")).select("id", "lof", "r.factor", "share", "r.value", "r.usual")


def lof_rounds(
    spark: SparkSession, tables_dir: str, neighbours: Sequence[int] = ROUND_NEIGHBOURS
) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """(step labels, last-round scores, points) of the iterated detector."""
    points = lof_points(spark, tables_dir)
    steps, last = iterated_lof(points, LOF_FACTORS, neighbours)
    return steps, last, points


def lof_round_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier-factor score and label of every trip in each round it entered,
    to see how a trip came to be kept or dropped."""
    rounds = scored_rounds(lof_points(spark, tables_dir), LOF_FACTORS, ROUND_NEIGHBOURS)
    out = spark.createDataFrame([], "id string, round int, lof double, label int")
    for r, scores in enumerate(rounds, start=1):
        out = out.unionByName(scores.select("id", F.lit(r).alias("round"), "lof", "label"))
    return out


def lof_step_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its label in each round, null where not passed on."""
    steps, _, _ = lof_rounds(spark, tables_dir)
    return steps


def lof_iterated_anomalies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trips labelled outlier in round three, with their factors and lof. The
    labels of all trips in all rounds are kept as table ``step_labels`` in
    ``out_dir``."""
    steps, last, points = lof_rounds(spark, tables_dir)
    labels = table_path(out_dir or fresh_path(spark, "lof-rounds"), "step_labels")
    steps.write.mode("overwrite").parquet(labels)
    drop_stages(steps)
    if last is None:
        return points.select("id", *LOF_FACTORS, F.lit(None).cast("double").alias("lof")).limit(0)
    outliers = last.where(F.col("label") == -1).select("id", "lof")
    return points.join(outliers, on="id", how="inner").select("id", *LOF_FACTORS, "lof")


def step_counts(steps: DataFrame, n_steps: int) -> DataFrame:
    """Trips per (step, label), null labels not counted."""
    long = steps.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("step"), F.col(f"is_anomaly_step_{r}").alias("label"))
                    for r in range(1, n_steps + 1)
                ]
            )
        ).alias("p")
    ).select("p.step", "p.label")
    return (
        long.where(F.col("label").isNotNull())
        .groupBy("step", "label")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.col("step").cast("int"), F.col("label").cast("int"), "trips")
    )


def lof_step_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips each round labels outlier and inlier."""
    return step_counts(lof_step_labels(spark, tables_dir), len(ROUND_NEIGHBOURS))


def lof_chart_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration against distance, coloured by the final-round label."""
    steps, _ = iterated_lof(lof_points(spark, tables_dir), LOF_FACTORS, ROUND_NEIGHBOURS, keep=("trip_duration", "metres"))
    last = f"is_anomaly_step_{len(ROUND_NEIGHBOURS)}"
    return steps.where("id IS NOT NULL").select(
        "id", "trip_duration", F.col("metres").alias("distance"), F.col(last).alias("label")
    )


# The same results stated in SQL (DuckDB dialect) by brute force over all
# pairs, for small inputs only.

LOF_POINTS_SQL = f"""
SELECT id, CAST(passenger_count AS DOUBLE) AS x, CAST(trip_duration AS DOUBLE) AS y, metres AS z
FROM ({TRIP_FEATURES_SQL})
WHERE passenger_count IS NOT NULL AND trip_duration IS NOT NULL AND metres IS NOT NULL
"""


def _knn_sql(points_sql: str, k: int) -> str:
    # Top-k per point with a bounded aggregate (ties to the smaller id), so
    # the pairs stream through instead of being sorted as a whole.
    return f"""
WITH p AS ({points_sql}),
nn AS (
  SELECT a.id,
         min_by(struct_pack(nid := b.id, d2 := (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)),
                struct_pack(d2 := (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z), nid := b.id),
                {k}) AS l
  FROM p a JOIN p b ON a.id <> b.id
  GROUP BY a.id)
SELECT id, CAST(r AS INTEGER) AS rank, l[r].nid AS neighbour_id, sqrt(l[r].d2) AS distance
FROM nn, LATERAL (SELECT unnest(generate_series(1, len(l))) AS r)
"""


KNN_NEIGHBOURS_SQL = _knn_sql(LOF_POINTS_SQL, 20)


def _lof_sql(points_sql: str, k: int) -> str:
    return f"""
WITH kn AS ({_knn_sql(points_sql, k)}),
kk AS (SELECT max(rank) AS k FROM kn),
kd AS (SELECT id, distance AS kdist FROM kn WHERE rank = (SELECT k FROM kk)),
lrd AS (
  SELECT kn.id, 1.0 / (avg(greatest(kn.distance, kd.kdist)) + 1e-10) AS lrd
  FROM kn JOIN kd ON kn.neighbour_id = kd.id GROUP BY kn.id),
lof AS (
  SELECT kn.id, avg(o.lrd) / max(p.lrd) AS lof
  FROM kn JOIN lrd o ON kn.neighbour_id = o.id JOIN lrd p ON kn.id = p.id GROUP BY kn.id)
SELECT id, lof, CAST(CASE WHEN lof > 1.5 THEN -1 ELSE 1 END AS INTEGER) AS label FROM lof
"""


LOF_SCORES_SQL = _lof_sql(LOF_POINTS_SQL, 200)


def _reasons_sql(points_sql: str, k: int) -> str:
    return f"""
WITH p AS ({points_sql}),
g AS (
  SELECT a.id, a.x, a.y, a.z, avg(b.x) AS ux, avg(b.y) AS uy, avg(b.z) AS uz,
         sum((a.x - b.x) ** 2) AS gx, sum((a.y - b.y) ** 2) AS gy, sum((a.z - b.z) ** 2) AS gz
  FROM ({_knn_sql(points_sql, k)}) n JOIN p a ON n.id = a.id JOIN p b ON n.neighbour_id = b.id
  GROUP BY a.id, a.x, a.y, a.z),
f AS (
  SELECT g.*, l.lof, greatest(gx, gy, gz) AS top
  FROM g JOIN ({_lof_sql(points_sql, k)}) l ON g.id = l.id WHERE l.label = -1)
SELECT id, lof,
       CASE top WHEN gx THEN 'passenger_count' WHEN gy THEN 'trip_duration' ELSE 'metres' END AS factor,
       top / (gx + gy + gz) AS share,
       CASE top WHEN gx THEN x WHEN gy THEN y ELSE z END AS value,
       CASE top WHEN gx THEN ux WHEN gy THEN uy ELSE uz END AS usual
FROM f
"""


OUTLIER_REASONS_SQL = _reasons_sql(LOF_POINTS_SQL, 200)
