"""Reading the trip tables.

Tables are parquet files named after the table inside a folder that the
caller passes in; nothing here knows any particular location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripsentinel.schema import TRIP_COLUMNS, TRIP_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips table with its 11 columns in their documented order."""
    return read_table(spark, tables_dir, "trips").select(*TRIP_COLUMNS)


def distinct_trips(df: DataFrame) -> DataFrame:
    """One row per trip id.

    Repeated trip rows are exact copies, so keeping one row per id equals
    removing exact duplicates; callers project to the columns they need
    first, so the shuffle on ``id`` moves only those columns.
    """
    return df.dropDuplicates(["id"])


def read_trip_csv(spark: SparkSession, path: str, bad_records_column: str | None = None) -> DataFrame:
    """Trips from comma-separated files with a header row, typed by the trip
    schema (timestamps as yyyy-MM-dd HH:mm:ss wall-clock time).

    No schema inference: the explicit schema lets Spark split the files and
    skip the inference pass. Malformed rows are kept with nulls; when
    ``bad_records_column`` is given, their raw text is kept in that column.
    """
    schema = TRIP_SCHEMA
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    )
    if bad_records_column:
        schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField(bad_records_column, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", bad_records_column)
    return reader.schema(schema).csv(path)
