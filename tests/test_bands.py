import random

import pytest
from pyspark.sql import functions as F

from tripsentinel.operators import bands
from tripsentinel.operators.culprits import culprits
from tripsentinel.plans import band_jobs as bj
from tests.compare import assert_same_rows, duck

CASES = [
    (bj.band_flags, bj.BAND_FLAGS_SQL),
    (bj.band_flag_chart, bj.BAND_FLAG_CHART_SQL),
    (bj.line_band_forecast, bj.LINE_BAND_FORECAST_SQL),
    (bj.seven_series_line_band, bj.SEVEN_SERIES_LINE_BAND_SQL),
    (bj.series_flag_pivot, bj.SERIES_FLAG_PIVOT_SQL),
    (bj.any_flag_split, bj.ANY_FLAG_SPLIT_SQL),
    (bj.trips_in_flagged_hours, bj.TRIPS_IN_FLAGGED_HOURS_SQL),
    (bj.hour_anomaly_culprits, bj.HOUR_ANOMALY_CULPRITS_SQL),
    (bj.trip_count_line_band_trips, bj.TRIP_COUNT_LINE_BAND_TRIPS_SQL),
    (bj.hour_consensus_line_band, bj.HOUR_CONSENSUS_LINE_BAND_SQL),
    (bj.trips_in_consensus_hours, bj.TRIPS_IN_CONSENSUS_HOURS_SQL),
    (bj.percentile_cut_labels, bj.PERCENTILE_CUT_LABELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_band_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_hour_anomaly_culprits_match_sql_on_more_trips(spark, sf001):
    assert_same_rows(bj.hour_anomaly_culprits(spark, sf001), bj.HOUR_ANOMALY_CULPRITS_SQL, sf001, sort_by=["series", "ds"])


def test_culprits_by_hand(spark):
    rows = {
        "one": [("a", 1.0), ("b", 1.2), ("c", 50.0), ("d", None)],
        "ties": [("b", 9.0), ("a", 9.0), ("c", 1.0), ("d", 0.0)],
        "low": [("a", 10.0), ("b", 0.0), ("c", -3.0), ("d", 11.0)],
        "whole": [("a", 7.0), ("b", 8.0)],
        "single": [("a", 7.0)],
    }
    bounds = [("one", 1, 2.0), ("ties", 1, 4.0), ("low", -1, 5.0), ("whole", 1, 5.0), ("single", 1, 5.0)]
    frame = spark.createDataFrame([(g, *row) for g, some in rows.items() for row in some], "g string, id string, value double")
    got = culprits(frame, spark.createDataFrame(bounds, "g string, side int, bound double"), ["g"]).collect()
    found = {row["g"]: (row["trips"], row["culprits"], row["rest"]) for row in got}
    assert found == {
        "one": (3, ["c"], pytest.approx(1.1)), "ties": (4, ["a"], pytest.approx(10 / 3)), "low": (4, ["c"], 7.0),
        "whole": (2, None, None), "single": (1, None, None),
    }


def test_percentile_cut_approx_within_band(spark, odd):
    got = bj.percentile_cut_approx(spark, odd).toPandas()
    con = duck(odd)
    q = con.execute(
        "SELECT series, quantile_cont(y, 0.04) lo, quantile_cont(y, 0.06) hi FROM ("
        + bj.SERIES_POINTS_CLEAN_SQL + ") GROUP BY series"
    ).fetchdf().set_index("series")
    cuts = got.groupby("series")["cut"].agg(["min", "max"])
    assert (cuts["min"] == cuts["max"]).all()
    joined = cuts.join(q)
    assert ((joined["min"] >= joined["lo"] - 1e-9) & (joined["min"] <= joined["hi"] + 1e-9)).all()
    assert ((got["y"] < got["cut"]) == (got["label"] == -1)).all()


def test_published_band_rows(spark):
    # Rows of published band results: (fact, lower, upper, anomaly, importance).
    rows = [
        (155.16998668500815, 27.845722634781595, 122.74627582741776, 1, 0.20895607166229802),
        (0.0, 18.960885808794746, 126.02613972470903, -1, float("inf")),
        (29515.597014925374, -380.301294229781, 2259.9150632455458, 1, 0.9234331915392815),
        (0.03857878387951437, 0.009951141717969009, 0.035450038531567654, 1, 0.08110015488611871),
        (0.009260177612305333, 0.009702820703565002, 0.03555261028483577, -1, 0.047801),
        (5.0, 5.0, 6.0, 0, 0.0),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "fact double, yhat_lower double, yhat_upper double")
    got = bands.band_flags(df).collect()
    for g, r in zip(got, rows):
        assert g["anomaly"] == r[3]
        assert g["importance"] == pytest.approx(r[4], rel=1e-5) if r[4] != float("inf") else g["importance"] == r[4]


def test_line_band_flat_and_short_series(spark):
    import datetime as dt

    base = dt.datetime(2016, 1, 1)
    rows = [("flat", base + dt.timedelta(hours=i), 4.0) for i in range(10)]
    rows += [("short", base + dt.timedelta(hours=i), float(i * i)) for i in range(2)]
    rows += [("spike", base + dt.timedelta(hours=i), 100.0 if i == 30 else 1.0 + (i % 2) * 0.1) for i in range(60)]
    df = spark.createDataFrame(rows, "series string, ds timestamp_ntz, y double")
    out = bands.line_band(df).groupBy("series").agg(F.sum(F.abs("anomaly")).alias("k")).collect()
    k = {r["series"]: r["k"] for r in out}
    assert k["flat"] == 0 and k["short"] == 0 and k["spike"] >= 1


def test_approximate_cut_interpolates_like_the_exact_one(spark):
    draw = random.Random(1)
    rows = [(f"s{n}", float(draw.randint(0, 30))) for n in (1, 2, 19, 20, 21, 40, 1500) for _ in range(n)]
    df = spark.createDataFrame(rows, "series string, y double")
    exact = {(r["series"], r["y"], round(r["cut"], 9), r["label"]) for r in bands.percentile_cut(df).collect()}
    found = {(r["series"], r["y"], round(r["cut"], 9), r["label"]) for r in bands.percentile_cut_approx(df).collect()}
    assert found == exact


def test_line_band_of_one_point_is_its_value(spark):
    df = spark.createDataFrame([("a", 3, 8.0)], "series string, ds int, y double")
    row = bands.line_band(df, time_is_hours=True).first()
    assert (row["yhat"], row["yhat_lower"], row["yhat_upper"], row["anomaly"]) == (8.0, 8.0, 8.0, 0)
