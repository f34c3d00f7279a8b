"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

TRIP_COLUMNS = [
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "store_and_fwd_flag",
    "trip_duration",
]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("trip_duration", T.IntegerType()),
    ]
)

COORDINATE_COLUMNS = [
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]

# Point coordinates of the outlier-factor detector, in this order, unscaled.
LOF_FACTORS = ["passenger_count", "trip_duration", "metres"]

# The seven hourly series of the trend-band detector.
SEVEN_SERIES = [
    "passenger_count",
    "trip_count",
    "dif_longitude",
    "dif_latitude",
    "metres",
    "speed",
    "duration",
]

# The five hourly mean series fed to the forecaster in the exploratory run.
FIVE_MEAN_SERIES = ["dif_longitude", "dif_latitude", "metres", "speed", "duration"]

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("ds", T.TimestampNTZType()),
        T.StructField("y", T.DoubleType()),
    ]
)
