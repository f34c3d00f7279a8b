from tripsentinel.plans import lof_jobs as lj
from tests.compare import assert_same_rows, duck


def test_knn_neighbours_match_brute_force_sql(spark, sf0001):
    assert_same_rows(lj.knn_neighbours(spark, sf0001), lj.KNN_NEIGHBOURS_SQL, sf0001, sort_by=["id", "rank"])


def test_lof_scores_match_sql(spark, sf0001):
    assert_same_rows(lj.lof_scores(spark, sf0001), lj.LOF_SCORES_SQL, sf0001, sort_by=["id"], rtol=1e-7)


def test_outlier_reasons_match_sql(spark, sf0001):
    assert_same_rows(lj.outlier_reasons(spark, sf0001), lj.OUTLIER_REASONS_SQL, sf0001, sort_by=["id"], rtol=1e-7)


def test_outlier_reasons_name_the_factor_that_is_off(spark, tmp_path):
    # Made-up trips along one street; one of them took far too long.
    trips = spark.range(60).selectExpr(
        "concat('t', id) as id", "1 as vendor_id", "timestamp_ntz'2016-01-05 10:00:00' as pickup_datetime",
        "timestamp_ntz'2016-01-05 10:10:00' as dropoff_datetime", "1 as passenger_count", "-73.9D as pickup_longitude",
        "40.7D as pickup_latitude", "-73.9D as dropoff_longitude", "40.71D + id * 1e-5 as dropoff_latitude",
        "'N' as store_and_fwd_flag", "if(id = 7, 9000, cast(600 + id % 5 as int)) as trip_duration",
    )
    trips.write.parquet(str(tmp_path / "trips.parquet"))
    (row,) = lj.outlier_reasons(spark, str(tmp_path), k=10).collect()
    assert (row["id"], row["factor"], row["value"]) == ("t7", "trip_duration", 9000.0)
    assert row["share"] > 0.99 and 600 <= row["usual"] <= 604
    trips.limit(1).write.parquet(str(tmp_path / "one" / "trips.parquet"))
    assert lj.outlier_reasons(spark, str(tmp_path / "one")).count() == 0


def test_round_laws_and_counts(spark, sf0001, tmp_path):
    steps = lj.lof_step_labels(spark, sf0001).toPandas()
    n_points = duck(sf0001).execute(f"SELECT count(*) FROM ({lj.LOF_POINTS_SQL})").fetchone()[0]
    assert len(steps) == n_points and steps["id"].is_unique
    for a, b in [(1, 2), (2, 3)]:
        nxt = steps[f"is_anomaly_step_{b}"].notna()
        if nxt.any():
            assert (nxt == (steps[f"is_anomaly_step_{a}"] == -1)).all()
    counts = lj.step_counts(spark.createDataFrame(steps), 3).toPandas()
    for step in (1, 2):
        out = counts[(counts.step == step) & (counts.label == -1)]["trips"].sum()
        nxt = counts[counts.step == step + 1]["trips"].sum()
        if nxt:
            assert nxt == out
    final = lj.lof_iterated_anomalies(spark, sf0001, str(tmp_path)).toPandas()
    kept = spark.read.parquet(str(tmp_path / "step_labels.parquet")).toPandas()
    assert kept.set_index("id").sort_index().equals(steps.set_index("id").sort_index())
    assert set(final["id"]) == set(steps.loc[steps["is_anomaly_step_3"] == -1, "id"])
    assert (final["lof"] > 1.5).all()
