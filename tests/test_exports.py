import glob
import os
import tempfile

import pandas as pd

from tripsentinel.plans import exports as ex
from tripsentinel.plans.band_jobs import BAND_FLAGS_SQL
from tripsentinel.sources.tables import read_trips
from tripsentinel.sources.tsv import with_row_index
from tests.compare import duck


def test_band_results_export_files(spark, odd):
    out = tempfile.mkdtemp(prefix="bands-")
    rows = ex.band_results_export(spark, odd, out).toPandas()
    want = duck(odd).execute(f"SELECT count(*) FROM ({BAND_FLAGS_SQL}) WHERE anomaly <> 0").fetchone()[0]
    assert len(rows) == want
    folders = glob.glob(os.path.join(out, "series=*"))
    assert len(folders) == rows["series"].nunique()
    for folder in folders:
        files = glob.glob(os.path.join(folder, "*.csv"))
        assert len(files) == 1
        text = pd.read_csv(files[0], sep="\t")
        assert list(text.columns) == ex.BAND_RESULT_COLUMNS[1:]
        assert text["ds"].is_monotonic_increasing


def test_metrics_export_and_reload_round_trip(spark, odd):
    exported = ex.trip_metrics_export(spark, odd, tempfile.mkdtemp(prefix="m-")).toPandas()
    folder = tempfile.mkdtemp(prefix="mi-")
    reloaded = ex.trip_metrics_reload(spark, odd, folder).toPandas()
    with open(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)[0]) as lines:
        assert lines.readline().startswith("\tid\t")
    assert exported.notna().all().drop(["speed"]).all()
    a = exported.sort_values("id").reset_index(drop=True)
    b = reloaded.sort_values("id").reset_index(drop=True)
    assert list(a.columns) == list(b.columns)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_metrics_are_derived_after_the_shuffle(spark, odd, capsys):
    ex.trip_metrics(read_trips(spark, odd)).explain("formatted")
    before, shuffle, after = capsys.readouterr().out.partition(") Exchange\n")
    assert shuffle and "metres" not in before and "metres" in after


def test_row_index_is_consecutive_and_needs_no_copy_of_the_rows(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, None), (None, None)] * 20
    frame = spark.createDataFrame(rows, "number int, `a.b` string").repartition(7)
    indexed = with_row_index(frame, "")
    assert indexed.inputFiles() == []
    found = indexed.collect()
    assert sorted(r[0] for r in found) == list(range(100))
    assert sorted(map(repr, (tuple(r[1:]) for r in found))) == sorted(map(repr, rows))
    assert indexed.dtypes == [("", "bigint"), *frame.dtypes]
    assert with_row_index(frame.where("number > 5"), "").collect() == []


def test_feature_table_overwrites(spark, odd):
    path = os.path.join(tempfile.mkdtemp(prefix="ft-"), "features")
    first = ex.trip_feature_table(spark, odd, path).count()
    second = ex.trip_feature_table(spark, odd, path).count()
    assert first == second
    ids = duck(odd).execute("SELECT count(DISTINCT id) FROM trips").fetchone()[0]
    assert second == ids
    assert glob.glob(os.path.join(path, "month=*"))
