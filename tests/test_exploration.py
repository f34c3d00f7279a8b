import pytest

from tripsentinel.plans import exploration as ex
from tests.compare import assert_same_rows, duck

CASES = [
    (ex.deduplicate_trips, ex.DEDUPLICATE_TRIPS_SQL),
    (ex.complete_trips, ex.COMPLETE_TRIPS_SQL),
    (ex.head_rows, ex.HEAD_ROWS_SQL),
    (ex.trip_lookup, ex.TRIP_LOOKUP_SQL),
    (ex.eda_threshold_filters, ex.EDA_THRESHOLD_FILTERS_SQL),
    (ex.trip_quality_flags, ex.TRIP_QUALITY_FLAGS_SQL),
    (ex.column_profile, ex.COLUMN_PROFILE_SQL),
    (ex.passenger_count_values, ex.PASSENGER_COUNT_VALUES_SQL),
    (ex.distinct_relative_hours, ex.DISTINCT_RELATIVE_HOURS_SQL),
    (ex.geo_histograms, ex.GEO_HISTOGRAMS_SQL),
    (ex.crowded_passenger_histogram, ex.CROWDED_PASSENGER_HISTOGRAM_SQL),
    (ex.fast_trip_speed_histogram, ex.FAST_TRIP_SPEED_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_exploration_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_approx_distinct_within_five_percent(spark, odd):
    got = {r["column"]: r["distinct_estimate"] for r in ex.approx_distinct_counts(spark, odd).collect()}
    con = duck(odd)
    for c, est in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM trips").fetchone()[0]
        assert abs(est - exact) <= max(1, 0.05 * exact), (c, est, exact)
    assert len(got) == 11


def test_histogram_constant_column_and_last_bin(spark):
    from tripsentinel.operators.profile import equal_width_histogram

    const = spark.createDataFrame([(3.0,), (3.0,), (None,)], "value double")
    rows = equal_width_histogram(const, group=None).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["count"] for r in rows) == 2
    assert rows[0]["lower"] == 2.5 and abs(rows[9]["upper"] - 3.5) < 1e-12
    spread = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "value double")
    rows = equal_width_histogram(spread, group=None).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]


def test_head_rows_in_binary_order(spark):
    from tripsentinel.operators.cleaning import head_by_key

    df = spark.createDataFrame([("b",), ("a",), ("B",), ("a",), ("é",), ("c",)], "id string").repartition(3)
    assert [r["id"] for r in head_by_key(df, "id", 3).collect()] == ["B", "a", "b"]
