"""Anomalies of landed trip CSV files: files in, one table of verdicts out.

The detectors take minutes, questions about their verdicts should take seconds.
So the verdicts of all three are stored, one row for each trip, and every later
question is a filter on that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.plans.ensemble import DETECTORS, ISOLATION_FOREST, LOF, TREND_BAND, AnomalyKit, detector_name
from tripsentinel.schema import TRIP_COLUMNS
from tripsentinel.session import fresh_path
from tripsentinel.sources.tables import read_table, table_path
from tripsentinel.sources.trip_lines import ingest_lines

VERDICT_COLUMNS = {LOF: "lof", ISOLATION_FOREST: "isolation_forest", TREND_BAND: "trend_band"}


class StoredVerdicts:
    """Answers questions from a folder that ``run_trip_files`` filled. Starts no
    detector."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = read_table(spark, folder, "verdicts")
        self.trips = read_table(spark, folder, "trips").select(*TRIP_COLUMNS)

    def _trips_of(self, verdicts: DataFrame) -> DataFrame:
        return self.trips.join(verdicts.select("id"), "id", "left_semi").select(*TRIP_COLUMNS)

    def points(self, name: str) -> DataFrame:
        """Trips that the named detector flags; unknown names raise ValueError."""
        return self._trips_of(self.table.where(VERDICT_COLUMNS[detector_name(name)]))

    def confident(self) -> DataFrame:
        """Trips that all detectors flag."""
        return self._trips_of(self.table.where(F.col("detectors") == len(DETECTORS)))

    def all(self) -> DataFrame:
        """Ids of trips that any detector flags, with the detectors' sorted names."""
        names = F.array(*[F.when(F.col(c), F.lit(name)) for name, c in VERDICT_COLUMNS.items()])
        return self.table.where("detectors >= 1").select("id", F.array_sort(F.array_compact(names)).alias("algorithms"))


def run_trip_files(spark: SparkSession, lines: DataFrame, folder: str) -> StoredVerdicts:
    """Ingest landed CSV ``lines``, run each detector once over their trips and
    write trips, rejected lines and verdicts below ``folder``."""
    ingest_lines(lines, table_path(folder, "trips"), table_path(folder, "quarantine"))
    kit = AnomalyKit(spark, folder)
    kit.run()
    # Each flag as a row, so that one aggregation by id gives all three.
    trips = kit.features.select("id", F.lit(None).cast("string").alias("name"))
    flags = [kit.result(name).ids.select("id", F.lit(name).alias("name")) for name in DETECTORS]
    verdicts = reduce(DataFrame.unionByName, flags, trips).groupBy("id").agg(
        *[F.coalesce(F.bool_or(F.col("name") == name), F.lit(False)).alias(c) for name, c in VERDICT_COLUMNS.items()]
    )
    n = sum(F.col(c).cast("int") for c in VERDICT_COLUMNS.values())
    verdicts.withColumn("detectors", n).write.mode("overwrite").parquet(table_path(folder, "verdicts"))
    return StoredVerdicts(spark, folder)


def trip_files_anomaly_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One verdict row per landed trip: what each detector says of it, and how
    many flag it. Kept in ``out_dir`` for ``StoredVerdicts``."""
    lines = read_table(spark, tables_dir, "trip_lines")
    return run_trip_files(spark, lines, out_dir or fresh_path(spark, "trip-files")).table
