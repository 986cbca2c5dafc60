"""Schemas of the feed: wire readings, provider responses, observations.

Field names and types of a reading on the topic are fixed by the producer:
a reading is the provider response flattened with '_' and tagged with the
station's region name.  Epoch times travel as 32-bit integers, so a time past
2038-01-19 03:14:07 UTC does not fit and parses as null.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 fields of one reading in an envelope, with their types.
WIRE_FIELDS: list[tuple[str, T.DataType]] = [
    ("data_clouds", T.IntegerType()),
    ("data_dew_point", T.DoubleType()),
    ("data_dt", T.IntegerType()),
    ("data_feels_like", T.DoubleType()),
    ("data_humidity", T.IntegerType()),
    ("data_pressure", T.IntegerType()),
    ("data_sunrise", T.IntegerType()),
    ("data_sunset", T.IntegerType()),
    ("data_temp", T.DoubleType()),
    ("data_uvi", T.DoubleType()),
    ("data_visibility", T.IntegerType()),
    ("data_weather_description", T.StringType()),
    ("data_weather_icon", T.StringType()),
    ("data_weather_id", T.IntegerType()),
    ("data_weather_main", T.StringType()),
    ("data_wind_deg", T.IntegerType()),
    ("data_wind_gust", T.DoubleType()),
    ("data_wind_speed", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("region_name", T.StringType()),
    ("timezone", T.StringType()),
    ("timezone_offset", T.IntegerType()),
]

WIRE_READING = T.StructType([T.StructField(n, t, True) for n, t in WIRE_FIELDS])
WIRE_ENVELOPE = T.ArrayType(WIRE_READING, True)

# The second version of a reading: times as 64-bit integers, rain and alerts.
# It reads readings of the first version as they are.
WIDE_TIMES = ("data_dt", "data_sunrise", "data_sunset")
WIDE_WIRE_READING = T.StructType(
    [T.StructField(n, T.LongType() if n in WIDE_TIMES else t, True) for n, t in WIRE_FIELDS]
    + [T.StructField("data_rain_1h", T.DoubleType()), T.StructField("data_alert_description", T.StringType())]
)

# What the second version adds to an observation, by wire field.
WIDE_COLUMNS = {
    "rain_1h": "data_rain_1h",
    "alert_description": "data_alert_description",
    "clouds": "data_clouds",
    "weather_id": "data_weather_id",
    "timezone_offset": "timezone_offset",
}

# How a wire field becomes an observation column; epoch fields become
# timestamps.  data_clouds, data_weather_id and timezone_offset are dropped.
OBSERVATION_SOURCES: list[tuple[str, str, bool]] = [
    ("dew_point", "data_dew_point", False),
    ("feels_like", "data_feels_like", False),
    ("humidity", "data_humidity", False),
    ("pressure", "data_pressure", False),
    ("sunrise", "data_sunrise", True),
    ("sunset", "data_sunset", True),
    ("temp", "data_temp", False),
    ("uvi", "data_uvi", False),
    ("visibility", "data_visibility", False),
    ("description", "data_weather_description", False),
    ("main", "data_weather_main", False),
    ("wind_deg", "data_wind_deg", False),
    ("wind_gust", "data_wind_gust", False),
    ("wind_speed", "data_wind_speed", False),
    ("lat", "lat", False),
    ("lon", "lon", False),
    ("region", "region_name", False),
    ("timezone", "timezone", False),
    ("icon", "data_weather_icon", False),
    ("timestamp", "data_dt", True),
]

# The 20 observation columns, in the order the weather store keeps them.
OBSERVATION_COLUMNS: list[str] = [name for name, _, _ in OBSERVATION_SOURCES]

# Identity of a reading on the topic.
RECORD_KEY = ["topic", "partition", "offset"]
READING_KEY = RECORD_KEY + ["pos"]

# Raw topic records as a Kafka source (or its folder stand-in) delivers them.
FEED_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# A provider response body: one-call time-machine answer for one instant.
WEATHER_ITEM = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)

RESPONSE_DATA_FIELDS: list[tuple[str, T.DataType]] = [
    ("dt", T.IntegerType()),
    ("sunrise", T.IntegerType()),
    ("sunset", T.IntegerType()),
    ("temp", T.DoubleType()),
    ("feels_like", T.DoubleType()),
    ("pressure", T.IntegerType()),
    ("humidity", T.IntegerType()),
    ("dew_point", T.DoubleType()),
    ("uvi", T.DoubleType()),
    ("clouds", T.IntegerType()),
    ("visibility", T.IntegerType()),
    ("wind_speed", T.DoubleType()),
    ("wind_deg", T.IntegerType()),
    ("wind_gust", T.DoubleType()),
]

RESPONSE_TOP_FIELDS: list[tuple[str, T.DataType]] = [
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("timezone", T.StringType()),
    ("timezone_offset", T.IntegerType()),
]

# A stored prediction document.
PREDICTION = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
    ]
)

# One element of a forecast reply's "predictions" list.
PREDICTION_ITEM = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
    ]
)

# Options for every JSON parse: strict numbers, so that "NaN" text in a
# numeric field is a type mismatch (null) rather than a number, and double
# quotes only.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def reading_schema(fields: list[str] | None = None, wire: T.StructType = WIRE_READING) -> T.StructType:
    """The wire reading, optionally pruned to ``fields`` (keeps wire order)."""
    if fields is None:
        return wire
    wanted = set(fields)
    return T.StructType([f for f in wire.fields if f.name in wanted])


FORECAST_REPLY = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
