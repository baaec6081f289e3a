"""Schemas and column lists of the raw and derived tables."""

from pyspark.sql import types as T

# The 13 fields of a raw trip record, in export order.
TRIP_FIELDS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

# Raw trips as text: every field is read as a string and parsed by the job.
RAW_TRIP_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TRIP_FIELDS])

CLEAN_TRIP_COLUMNS = TRIP_FIELDS + ["duration", "started_at_full", "ended_at_full"]

# The 28 columns of a raw weather observation, in delivery order.
WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.LongType(), True),
        T.StructField("dt_iso", T.StringType(), True),
        T.StructField("timezone", T.StringType(), True),
        T.StructField("city_name", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("temp", T.DoubleType(), True),
        T.StructField("visibility", T.DoubleType(), True),
        T.StructField("dew_point", T.DoubleType(), True),
        T.StructField("feels_like", T.DoubleType(), True),
        T.StructField("temp_min", T.DoubleType(), True),
        T.StructField("temp_max", T.DoubleType(), True),
        T.StructField("pressure", T.DoubleType(), True),
        T.StructField("sea_level", T.DoubleType(), True),
        T.StructField("grnd_level", T.DoubleType(), True),
        T.StructField("humidity", T.DoubleType(), True),
        T.StructField("wind_speed", T.DoubleType(), True),
        T.StructField("wind_deg", T.DoubleType(), True),
        T.StructField("wind_gust", T.DoubleType(), True),
        T.StructField("rain_1h", T.DoubleType(), True),
        T.StructField("rain_3h", T.DoubleType(), True),
        T.StructField("snow_1h", T.DoubleType(), True),
        T.StructField("snow_3h", T.DoubleType(), True),
        T.StructField("clouds_all", T.DoubleType(), True),
        T.StructField("weather_id", T.IntegerType(), True),
        T.StructField("weather_main", T.StringType(), True),
        T.StructField("weather_description", T.StringType(), True),
        T.StructField("weather_icon", T.StringType(), True),
    ]
)

WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields]

# The twelve weather attributes that survive cleaning, in panel order.
WEATHER_ATTRIBUTES = [
    "temp",
    "visibility",
    "feels_like",
    "humidity",
    "wind_speed",
    "wind_deg",
    "wind_gust",
    "rain_1h",
    "snow_1h",
    "clouds_all",
    "weather_main",
    "weather_description",
]

CLEAN_WEATHER_COLUMNS = ["time"] + WEATHER_ATTRIBUTES

STATION_COLUMNS = ["station_id", "station_name", "station_lat", "station_lng", "zone_id"]
ZONE_COLUMNS = ["zone_id", "zone_lat", "zone_lng"]

# The 18 columns of the zone-by-hour panel, in order.
PANEL_COLUMNS = ["zone_id", "zone_lat", "zone_lng", "time"] + WEATHER_ATTRIBUTES + ["demand", "supply"]

# The 13 model features, in vector order.
FEATURE_COLUMNS = [
    "zone_id",
    "zone_lat",
    "zone_lng",
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "lag_1",
    "lag_24",
    "lag_168",
    "rolling_3h_mean",
    "rolling_24h_max",
    "delta_1h",
]

FEATURE_TABLE_COLUMNS = ["time", "label"] + FEATURE_COLUMNS
