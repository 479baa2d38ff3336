"""Schemas and field lists shared by the loaders, models and checks."""

from __future__ import annotations

from pyspark.sql import types as T

# The observation table: one row per accepted weather document.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("weather_description", T.StringType(), True),
        T.StructField("wind_speed", T.DoubleType(), True),
        T.StructField("time", T.TimestampNTZType(), True),
        T.StructField("inserted_at", T.TimestampNTZType(), True),
        T.StructField("utc_offset", T.StringType(), True),
    ]
)
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]
OBSERVATION_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA.fields)

# Landed payload rows: one JSON document per line of a landed file.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# Reject tables: the rejected line kept whole, with where it came from and why.
REJECT_DDL = (
    "landing_id bigint, source_file string, line_no int, landed_at timestamp, payload string, reason string"
)
# Rejected weather-service bodies, keyed by request.
FETCH_REJECT_DDL = "request_id bigint, payload string, reason string"

# The six document fields that feed the observation table, as
# (JSON path, observation column).  weather_descriptions feeds
# weather_description through its first element.
LOADED_FIELDS = [
    ("location.name", "city"),
    ("location.localtime", "time"),
    ("location.utc_offset", "utc_offset"),
    ("current.temperature", "temperature"),
    ("current.wind_speed", "wind_speed"),
    ("current.weather_descriptions", "weather_description"),
]

# Load outcomes in the order the rejection rules are tried.
REJECT_REASONS = ["malformed_json", "missing_field", "no_description", "bad_number", "bad_timestamp"]
OUTCOMES = ["accepted"] + REJECT_REASONS

# Every leaf of a weather document as (JSON path, kind).  Kinds:
# string, double, int, bigint, list (a list of strings).
DOCUMENT_LEAVES = [
    ("request.type", "string"),
    ("request.query", "string"),
    ("request.language", "string"),
    ("request.unit", "string"),
    ("location.name", "string"),
    ("location.country", "string"),
    ("location.region", "string"),
    ("location.lat", "string"),
    ("location.lon", "string"),
    ("location.timezone_id", "string"),
    ("location.localtime", "string"),
    ("location.localtime_epoch", "bigint"),
    ("location.utc_offset", "string"),
    ("current.observation_time", "string"),
    ("current.temperature", "double"),
    ("current.weather_code", "int"),
    ("current.weather_icons", "list"),
    ("current.weather_descriptions", "list"),
    ("current.astro.sunrise", "string"),
    ("current.astro.sunset", "string"),
    ("current.astro.moonrise", "string"),
    ("current.astro.moonset", "string"),
    ("current.astro.moon_phase", "string"),
    ("current.astro.moon_illumination", "int"),
    ("current.air_quality.co", "string"),
    ("current.air_quality.no2", "string"),
    ("current.air_quality.o3", "string"),
    ("current.air_quality.so2", "string"),
    ("current.air_quality.pm2_5", "string"),
    ("current.air_quality.pm10", "string"),
    ("current.air_quality.us-epa-index", "string"),
    ("current.air_quality.gb-defra-index", "string"),
    ("current.wind_speed", "double"),
    ("current.wind_degree", "int"),
    ("current.wind_dir", "string"),
    ("current.pressure", "double"),
    ("current.precip", "double"),
    ("current.humidity", "int"),
    ("current.cloudcover", "int"),
    ("current.feelslike", "double"),
    ("current.uv_index", "double"),
    ("current.visibility", "double"),
    ("current.is_day", "string"),
]

# Numeric measures of a document, including the air-quality readings that
# arrive as text.
NUMERIC_MEASURES = [
    "current.temperature",
    "current.wind_speed",
    "current.wind_degree",
    "current.pressure",
    "current.precip",
    "current.humidity",
    "current.cloudcover",
    "current.feelslike",
    "current.uv_index",
    "current.visibility",
    "current.air_quality.co",
    "current.air_quality.no2",
    "current.air_quality.o3",
    "current.air_quality.so2",
    "current.air_quality.pm2_5",
    "current.air_quality.pm10",
    "current.air_quality.us-epa-index",
    "current.air_quality.gb-defra-index",
]


def leaf_column_name(path: str) -> str:
    """Column name for a document path: sections joined by underscores."""
    return path.replace(".", "_").replace("-", "_")
