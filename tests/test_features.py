import pytest

from tripsentinel.plans import features as feat
from tests.compare import assert_same_rows

CASES = [
    (feat.trip_distance, feat.TRIP_DISTANCE_SQL),
    (feat.trip_distance_radian, feat.TRIP_DISTANCE_RADIAN_SQL),
    (feat.trip_speed, feat.TRIP_SPEED_SQL),
    (feat.coordinate_diffs, feat.COORDINATE_DIFFS_SQL),
    (feat.calendar_hours, feat.CALENDAR_HOURS_SQL),
    (feat.relative_hours, feat.RELATIVE_HOURS_SQL),
    (feat.month_labels, feat.MONTH_LABELS_SQL),
    (feat.duration_residuals, feat.DURATION_RESIDUALS_SQL),
    (feat.rounded_coordinate_values, feat.ROUNDED_COORDINATE_VALUES_SQL),
    (feat.forest_trip_features, feat.FOREST_TRIP_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
