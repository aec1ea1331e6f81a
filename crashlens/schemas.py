"""Fixed schemas of the engine's inputs and outputs.

Schemas are applied on read and never inferred: the raw export is all text,
the curated table, events and reports have explicit types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the 46-field incident export, in export order (lower-cased,
# units as suffixes).
RAW_COLUMNS = [
    "id", "source", "severity", "start_time", "end_time", "start_lat", "start_lng",
    "end_lat", "end_lng", "distance_mi", "description", "street", "city", "county",
    "state", "zipcode", "country", "timezone", "airport_code", "weather_timestamp",
    "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi",
    "wind_direction", "wind_speed_mph", "precipitation_in", "weather_condition",
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
    "sunrise_sunset", "civil_twilight", "nautical_twilight", "astronomical_twilight",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# The twelve road flags used as features and event fields (turning_loop is
# left out on purpose: it is always False in the export).
ROAD_FLAGS = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal",
]

# Severity at or above this value is a severe outcome.
SEVERE_MIN = 3

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("distance_mi", T.DoubleType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("temperature_f", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pressure_in", T.DoubleType()),
        T.StructField("visibility_mi", T.DoubleType()),
        T.StructField("wind_speed_mph", T.DoubleType()),
        T.StructField("precipitation_in", T.DoubleType()),
    ]
    + [T.StructField(f, T.IntegerType()) for f in ROAD_FLAGS]
    + [
        T.StructField("is_night", T.IntegerType()),
        T.StructField("weather_bucket", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("duration_min", T.DoubleType()),
    ]
)

CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

# Fields of a live incident event message, with their JSON types.
EVENT_FIELDS = (
    [
        ("id", T.StringType()),
        ("event_time", T.StringType()),
        ("local_time", T.StringType()),
        ("lat", T.DoubleType()),
        ("lng", T.DoubleType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("street", T.StringType()),
        ("severity_actual", T.IntegerType()),
    ]
    + [(f, T.IntegerType()) for f in ROAD_FLAGS]
    + [
        ("temperature_f", T.DoubleType()),
        ("humidity", T.DoubleType()),
        ("visibility_mi", T.DoubleType()),
        ("wind_speed_mph", T.DoubleType()),
        ("precipitation_in", T.DoubleType()),
        ("weather_condition", T.StringType()),
        ("weather_bucket", T.StringType()),
        ("weather_source", T.StringType()),
        ("is_night", T.IntegerType()),
    ]
)

EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])

# The landed broker topic (also the shape a Kafka source delivers once the
# key and value are cast to text).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

# Current-weather reply body of the weather service.
WEATHER_CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("relative_humidity_2m", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("wind_speed_10m", T.DoubleType()),
        T.StructField("visibility", T.DoubleType()),
        T.StructField("is_day", T.IntegerType()),
    ]
)

# Field-report document body; every field may be absent.
REPORT_LOCATION = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.ArrayType(T.DoubleType()))]
)
REPORT_ROAD = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)
REPORT_BODY_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("vehicles_involved", T.LongType()),
        T.StructField("distance_mi", T.DoubleType()),
        T.StructField("repair_cost_usd", T.StringType()),
        T.StructField("is_night", T.BooleanType()),
        T.StructField("reported_at", T.StringType()),
        T.StructField("location", REPORT_LOCATION),
        T.StructField("road", REPORT_ROAD),
        T.StructField("wind_chill_f", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)
