"""Verdicts of landed trip files, kept and asked again."""

import pytest
from pyspark.sql import functions as F
from tripsentinel.plans import trip_files
from tripsentinel.sources.tables import read_table


def test_redelivered_files_change_nothing(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "trip_lines").where("file < 'incoming/2016-02'")
    again = lines.withColumns({"line_id": F.col("line_id") + 10**9, "file": F.concat("file", F.lit("_resend.csv")), "received_at": F.expr("received_at + interval 9 days")})
    once = trip_files.run_trip_files(spark, lines, str(tmp_path / "once")).table
    twice = trip_files.run_trip_files(spark, lines.unionByName(again), str(tmp_path / "twice")).table
    assert sorted(once.collect()) == sorted(twice.collect())
