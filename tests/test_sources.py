import os
import tempfile

from tripsentinel.sources.tables import read_trip_csv


def test_read_trip_csv_typed_with_bad_rows(spark):
    # Made-up trip rows; the last data row is malformed on purpose.
    text = (
        "id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,pickup_latitude,"
        "dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration\n"
        "id1,2,2016-03-14 17:24:55,2016-03-14 17:32:30,1,-73.98,40.76,-73.96,40.76,N,455\n"
        "id2,1,2016-06-12 00:43:35,2016-06-12 00:54:38,,-73.98,40.73,-73.99,40.72,Y,663\n"
        "id3,one,2016-06-12 00:43:35,2016-06-12 00:54:38,1,-73.98,40.73,-73.99,40.72,N,663\n"
    )
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "trips.csv"), "w") as fh:
        fh.write(text)
    df = read_trip_csv(spark, folder, bad_records_column="_bad").orderBy("id")
    rows = df.collect()
    assert [r["id"] for r in rows] == ["id1", "id2", "id3"]
    assert rows[0]["trip_duration"] == 455 and str(rows[0]["pickup_datetime"]) == "2016-03-14 17:24:55"
    assert rows[1]["passenger_count"] is None and rows[1]["_bad"] is None
    assert rows[2]["_bad"] is not None
    assert dict(df.dtypes)["pickup_datetime"] == "timestamp_ntz"
