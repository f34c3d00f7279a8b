"""Daily alarms of hourly series against one plain forecast for each day."""

import datetime as dt

import numpy as np
import pandas as pd
from tripsentinel.streaming.series_alarms import read_series_alarms, start_series_alarms

START = dt.datetime(2016, 3, 1)
SCHEMA = "series string, ds timestamp_ntz, y double"
FOUND = ["history", "fact", "yhat", "yhat_lower", "yhat_upper", "anomaly"]


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def alarms(spark, folder, batches):
    """Land the batches one after another, with a new run of the stream for each."""
    for batch in batches:
        land(spark, f"{folder}/landing", batch)
        start_series_alarms(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return read_series_alarms(spark, f"{folder}/out").toPandas().set_index(["series", "ds"]).sort_index()


def made_up_values():
    draw, rows = np.random.default_rng(3), []
    for hour in range(24 * 6):
        ds = START + dt.timedelta(hours=hour)
        rows.append(("a/speed", ds, float(5 + hour / 50 + draw.normal() + (90 if hour == 100 else 0))))
        if hour % 3:
            rows.append(("b/trip_count", ds, float(20 + 9 * np.sin(hour * np.pi / 12) + draw.normal() - (80 if hour == 124 else 0))))
    rows += [rows[60], (*rows[70][:2], None), ("c/speed", START, 1.0), ("d/speed", START, None)]
    return sorted(rows, key=lambda row: row[1])


def test_straight_lines_are_forecast(spark, tmp_path):
    rows = [("line", START + dt.timedelta(hours=h), 3.0 * h - 200) for h in range(24 * 23)]
    got = alarms(spark, str(tmp_path), [rows]).query("history >= 500")
    assert len(got) and (abs(got["yhat"] - got["fact"]) <= 0.01 * got["fact"]).all()
    assert ((got["yhat_lower"] <= got["yhat"]) & (got["yhat"] <= got["yhat_upper"])).all()
