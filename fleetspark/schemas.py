"""Explicit schemas for every stored dataset.

Readers pass these instead of inferring, so a drifted file or a CSV with
``2.0`` in an integer-looking column cannot silently change a type.
"""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampType,
)

# Position reports as polled from the feed; lon is a plain double.
PINGS = StructType([
    StructField("batch_id", LongType()),
    StructField("polled_at", TimestampType()),
    StructField("service_date", DateType()),
    StructField("line", StringType()),
    StructField("vehicle", StringType()),
    StructField("brigade", StringType()),
    StructField("time", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
])

PING_COLUMNS_ORDER = [f.name for f in PINGS.fields]

# Drifted poll files: lon arrives as a two-member union.
LON_UNION = StructType([
    StructField("member0", DoubleType()),
    StructField("member1", IntegerType()),
])
PINGS_DRIFT = StructType([
    f if f.name != "lon" else StructField("lon", LON_UNION) for f in PINGS.fields
])

SEGMENTS = StructType([
    StructField("service_date", DateType()),
    StructField("batch_id", LongType()),
    StructField("polled_at", TimestampType()),
    StructField("line", StringType()),
    StructField("vehicle", StringType()),
    StructField("brigade", StringType()),
    StructField("ts", TimestampType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("prev_ts", TimestampType()),
    StructField("prev_lat", DoubleType()),
    StructField("prev_lon", DoubleType()),
    StructField("delta_s", LongType()),
    StructField("delta_m", DoubleType()),
    StructField("speed_mps", DoubleType()),
])
SEGMENT_COLUMNS = [f.name for f in SEGMENTS.fields]

WEATHER_MEASURES = [
    "temp", "dew_point", "rel_humidity", "prcp", "snow", "wind_dir",
    "wind_speed", "wind_gust", "pressure", "sunshine_min", "coco",
]

WEATHER_OBS = StructType(
    [
        StructField("station", StringType()),
        StructField("obs_ts", TimestampType()),
        StructField("fetched_at", TimestampType()),
    ]
    + [StructField(m, DoubleType()) for m in WEATHER_MEASURES]
)

# The hourly export: date and hour first, then the measures.
WEATHER_HOURLY = StructType(
    [StructField("date", DateType()), StructField("hour", IntegerType())]
    + [StructField(m, DoubleType()) for m in WEATHER_MEASURES]
)

STAT_CELLS = StructType([
    StructField("table_name", StringType()),
    StructField("row_key", StringType()),
    StructField("column", StringType()),
    StructField("value", StringType()),
    StructField("written_at", TimestampType()),
])

RECORD = MapType(StringType(), StringType())

# Saved condition report: the published column names of vehicle x condition rows.
CONDITION_REPORT_CSV = StructType([
    StructField("Lines", StringType()),
    StructField("VehicleNumber", StringType()),
    StructField("Brigade", StringType()),
    StructField("coco", DoubleType()),
    StructField("TotalDist_km", DoubleType()),
    StructField("TotalTime_h", DoubleType()),
    StructField("AvgSpeed_kmph", DoubleType()),
])

# Saved line report of one day; the speed is in metres per second.
LINE_REPORT_CSV = StructType([
    StructField("Lines", StringType()),
    StructField("TotalDistLine_km", DoubleType()),
    StructField("TotalTimeLine_h", DoubleType()),
    StructField("AvgSpeedLine_mps", DoubleType()),
])
