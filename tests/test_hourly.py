import pytest

from tripsentinel.plans import hourly_jobs as hj
from tests.compare import assert_same_rows

CASES = [
    (hj.hourly_trip_stats, hj.HOURLY_TRIP_STATS_SQL),
    (hj.month_ticks, hj.MONTH_TICKS_SQL),
    (hj.hourly_trip_count, hj.HOURLY_TRIP_COUNT_SQL),
    (hj.hourly_passenger_max, hj.HOURLY_PASSENGER_MAX_SQL),
    (hj.hourly_passenger_mean, hj.HOURLY_PASSENGER_MEAN_SQL),
    (hj.hourly_metric_means, hj.HOURLY_METRIC_MEANS_SQL),
    (hj.hourly_pickup_means, hj.HOURLY_PICKUP_MEANS_SQL),
    (hj.all_hourly_series, hj.ALL_HOURLY_SERIES_SQL),
    (hj.series_points_clean, hj.SERIES_POINTS_CLEAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hourly_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_hour_keys_hand_cases(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from tripsentinel.functions.timecols import calendar_hour, epoch_seconds, relative_hour

    rows = [(dt.datetime(2016, 1, 1, 0, 59, 50),), (dt.datetime(2016, 1, 1, 1, 0, 5),), (dt.datetime(2016, 1, 1, 1, 59, 55),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    origin = df.select(F.min(epoch_seconds("t"))).scalar()
    got = df.select(F.hour(calendar_hour("t")).alias("c"), relative_hour("t", origin).alias("r")).orderBy("r", "c").collect()
    assert [r["c"] for r in got] == [0, 1, 1]
    assert [r["r"] for r in got] == [0, 0, 1]
