"""Batch jobs over landed trip CSV lines: quarantine, per-file monitoring and
the typed trips table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripsentinel.session import fresh_path
from tripsentinel.sources.tables import read_table
from tripsentinel.sources.trip_lines import classify_lines, file_summary, ingest_lines, rejected_lines


def trip_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line with the first validation rule it breaks."""
    return rejected_lines(classify_lines(read_table(spark, tables_dir, "trip_lines")))


def trip_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: header, blank, valid and rejected line counts and the
    span of its valid pickups."""
    return file_summary(classify_lines(read_table(spark, tables_dir, "trip_lines")))


def trip_csv_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse landed lines into a typed trips table (one row per id) and a
    quarantine table, both written as parquet below ``out_dir`` (a new folder
    under the session's checkpoint root by default); returns the trips table."""
    out_dir = out_dir or fresh_path(spark, "trip-ingest")
    ingest_lines(read_table(spark, tables_dir, "trip_lines"), f"{out_dir}/trips", f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/trips")


# The same results stated in SQL (DuckDB dialect); the test suite compares both.

_CLASSIFIED_SQL = r"""
WITH l AS (
  SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS t FROM trip_lines),
s AS (
  SELECT *, string_split(t, ',') AS raw FROM l),
c AS (
  SELECT *, list_transform(raw, lambda x: CASE WHEN trim(x, ' ') = '' THEN NULL
            WHEN length(trim(x, ' ')) >= 2 AND starts_with(trim(x, ' '), '"') AND ends_with(trim(x, ' '), '"')
              THEN CASE WHEN length(trim(x, ' ')) = 2 THEN NULL ELSE trim(x, ' ')[2:length(trim(x, ' ')) - 1] END
            ELSE trim(x, ' ') END) AS f
  FROM s),
v AS (
  SELECT *,
    regexp_full_match(t, ' *') AS is_blank,
    trim(raw[1], ' ') = 'id' AS is_header,
    CASE
      WHEN len(raw) <> 11 THEN 'field_count'
      WHEN f[1] IS NULL OR f[2] IS NULL OR f[3] IS NULL THEN 'missing_required'
      WHEN (f[2] IS NOT NULL AND (NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL))
        OR (f[5] IS NOT NULL AND (NOT regexp_full_match(f[5], '[+-]?[0-9]+') OR TRY_CAST(f[5] AS INTEGER) IS NULL))
        OR (f[11] IS NOT NULL AND (NOT regexp_full_match(f[11], '[+-]?[0-9]+') OR TRY_CAST(f[11] AS INTEGER) IS NULL))
        THEN 'bad_integer'
      WHEN (f[3] IS NOT NULL AND (NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NULL))
        OR (f[4] IS NOT NULL AND (NOT regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NULL))
        THEN 'bad_timestamp'
      WHEN (f[6] IS NOT NULL AND NOT regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
        OR (f[7] IS NOT NULL AND NOT regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
        OR (f[8] IS NOT NULL AND NOT regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
        OR (f[9] IS NOT NULL AND NOT regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
        THEN 'bad_number'
    END AS reason
  FROM c)
SELECT *, CASE WHEN is_blank THEN 'blank' WHEN is_header THEN 'header'
               WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS kind
FROM v
"""

TRIP_LINE_REJECTS_SQL = f"""
SELECT line_id, file, line_no, line, reason FROM ({_CLASSIFIED_SQL}) WHERE kind = 'rejected'
"""

TRIP_FILE_SUMMARY_SQL = f"""
SELECT file, min(received_at) AS received_at, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'blank') AS blanks,
       count(*) FILTER (WHERE kind = 'valid') AS valid,
       count(*) FILTER (WHERE kind = 'rejected') AS rejected,
       min(CASE WHEN kind = 'valid' THEN strptime(f[3], '%Y-%m-%d %H:%M:%S') END) AS first_pickup,
       max(CASE WHEN kind = 'valid' THEN strptime(f[3], '%Y-%m-%d %H:%M:%S') END) AS last_pickup
FROM ({_CLASSIFIED_SQL}) GROUP BY file
"""

TRIP_CSV_INGEST_SQL = f"""
SELECT f[1] AS id, CAST(f[2] AS INTEGER) AS vendor_id,
       strptime(f[3], '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       CAST(f[5] AS INTEGER) AS passenger_count,
       CAST(f[6] AS DOUBLE) AS pickup_longitude, CAST(f[7] AS DOUBLE) AS pickup_latitude,
       CAST(f[8] AS DOUBLE) AS dropoff_longitude, CAST(f[9] AS DOUBLE) AS dropoff_latitude,
       f[10] AS store_and_fwd_flag, CAST(f[11] AS INTEGER) AS trip_duration
FROM ({_CLASSIFIED_SQL}) WHERE kind = 'valid'
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY received_at, line_id) = 1
"""
