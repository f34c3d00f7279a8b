"""The stored hourly series after new trips, against a full recomputation."""

from tests.compare import assert_same_rows
from tripsentinel.plans import series_store
from tripsentinel.plans.hourly_jobs import all_hourly_series


def as_values(series):
    return {(r["series"], r["ds"]): r["y"] for r in series.collect()}


def test_changes_equal_sql(spark, sf0001):
    assert_same_rows(series_store.hourly_series_refresh(spark, sf0001), series_store.HOURLY_SERIES_REFRESH_SQL, sf0001, sort_by=["series", "ds"])
