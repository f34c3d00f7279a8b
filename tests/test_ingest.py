import pytest

from tripsentinel.plans import ingest_jobs as ij
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (ij.trip_line_rejects, ij.TRIP_LINE_REJECTS_SQL),
        (ij.trip_file_summary, ij.TRIP_FILE_SUMMARY_SQL),
        (ij.trip_csv_ingest, ij.TRIP_CSV_INGEST_SQL),
    ],
    ids=["rejects", "file_summary", "ingest"],
)
def test_ingest_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
